"""Tests that check jobs on small datasets against hand-computed rows instead of reference SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from policyframe.catalog import JOBS
from tests.building import START, TICK, make_change, make_claim, day, write_tables
from tests.comparing import assert_same_rows, collect_rows


def make_claims_with_amounts(*amounts, **overrides):
    return [make_claim(claim_amount=amount, **overrides) for amount in amounts]


HOLDERS = {7: "Bo", 5: " BO,Cy,", 9: "cy", 2: "unknown,Di", 3: "unknown", None: "Bo,Di"}

STATUS_CHANGES = [
    *[make_change(1, "insert", claim_status="Pending")] * 2,
    make_change(2, claim_status="Pending"),
    make_change(6, "delete"),
    make_change(5, claim_status="Approved"),
    make_change(8, "insert", claim_status="Approved"),
    make_change(10, policy_id=2, claim_status="Pending"),
    make_change(12, policy_id=2, claim_status="Approved"),
    make_change(15, policy_id=2, claim_status=None),
    make_change(16, policy_id=None),
]

# Maps each job name to (input tables, expected rows).
EXAMPLES = {
    "claims_status_pivot": (
        {
            "claims": [
                *make_claims_with_amounts(100, 100, -30),
                *make_claims_with_amounts(None, claim_status="Pending"),
                *make_claims_with_amounts(7, claim_status="approved"),
                *make_claims_with_amounts(9, claim_status=None),
                *make_claims_with_amounts(5, claim_status="Rejected", policy_type=None),
            ]
        },
        [("Auto", 170, 0, 0, 7, 9), (None, 0, 0, 5, 0, 0)],
    ),
    "claims_subtotal_cube": (
        {
            "claims": [
                make_claim(),
                make_claim(recovery_amount=40),
                make_claim(claim_status=None, recovery_amount=None, premium=7),
            ]
        },
        [
            ("type_status", "Auto", "Approved", 2, 160, 100),
            ("type_status", "Auto", None, 1, None, 7),
            ("type", "Auto", None, 3, 160, 107),
            ("status", None, "Approved", 2, 160, 100),
            ("status", None, None, 1, None, 7),
            ("all", None, None, 3, 160, 107),
        ],
    ),
    "loss_ratio_by_type": (
        {
            "claims": [
                *make_claims_with_amounts(100, 200, None),
                make_claim(premium=0),
                make_claim(policy_type="Home"),
                make_claim(policy_type=None),
            ],
            "policy_rates": [
                ("Auto", 1),
                ("Auto", 2),
                ("Auto", 2),
                ("Home", 0),
                (None, 5),
            ],
        },
        [
            ("Auto", 2, 300, 100, 3.0, 2, 1.5),
            ("Home", 1, 100, 50, 2.0, 0, None),
            (None, 1, 100, 50, 2.0, None, None),
        ],
    ),
    "monthly_claim_trend": (
        {
            "claims": [
                *make_claims_with_amounts(
                    100, 100, reported_at=datetime(2023, 12, 31, 23, 59)
                ),
                *make_claims_with_amounts(None, reported_at=datetime(2024, 1, 1)),
                *make_claims_with_amounts(30, reported_at=datetime(2024, 3, 5)),
                *make_claims_with_amounts(999, reported_at=None),
            ]
        },
        [
            ("Auto", date(2023, 12, 1), 2, 200, None, 200),
            ("Auto", date(2024, 1, 1), 1, 0, -200, 200),
            ("Auto", date(2024, 3, 1), 1, 30, None, 230),
        ],
    ),
    "claim_running_sum": (
        {
            "claims": [
                *make_claims_with_amounts(None, 20, -5, 20),
                *make_claims_with_amounts(None, policy_type=None),
            ]
        },
        [
            ("Auto", 1, 20, 20),
            ("Auto", 2, 20, 40),
            ("Auto", 3, -5, 35),
            ("Auto", 4, None, 35),
            (None, 1, None, None),
        ],
    ),
    "loss_concentration": (
        {
            "claims": [
                *make_claims_with_amounts(50, 15, 15, 15, 4, 1, 0, -9, None),
                *make_claims_with_amounts(1, 1, 1, policy_type=None),
            ]
        },
        [("Auto", 6, 100, 1, 3, 4), (None, 3, 3, 2, 3, 3)],
    ),
    "risk_mix_by_type": (
        {"claims": make_claims_with_amounts(0, 499, 3000, 3001, None)},
        [
            ("Auto", "Low", "Low Risk", 2, 0.4, 0.5),
            ("Auto", "High", "Medium Risk", 1, 0.2, 5.0),
            ("Auto", "High", "High Risk", 1, 0.2, 5.0),
            ("Auto", "Unknown", "Pending", 1, 0.2, 0.0),
        ],
    ),
    "latest_claim_per_policy": (
        {
            "claims": [
                *make_claims_with_amounts(900),
                *make_claims_with_amounts(5, 6, None, reported_at=day(1)),
                *make_claims_with_amounts(999, reported_at=None),
                *(
                    make_claim(policy_id=2, customer_name=name)
                    for name in ("Zed", "ada", None)
                ),
                make_claim(policy_id=None),
            ]
        },
        [
            (1, "Auto", "Ada Quill", 6, 0, 50, "Approved", day(1), 5),
            (2, "Auto", "ada", 100, 0, 50, "Approved", START, 3),
        ],
    ),
    "duplicate_policy_rows": (
        {
            "claims": [
                *make_claims_with_amounts(7, 7, None),
                make_claim(policy_id=2),
                *make_claims_with_amounts(1, 1, policy_id=None),
            ]
        },
        [
            *[(1, "Auto", 7, 0, 50, "Approved", 7)] * 2,
            (1, "Auto", None, 0, 50, "Approved", None),
        ],
    ),
    "repeated_claim_rows": (
        {"claims": make_claims_with_amounts(7, 7, 7, 8, None, None)},
        [
            (1, "Auto", "Ada Quill", 7, 0, 50, "Approved", START, 7, 3, 14),
            (1, "Auto", "Ada Quill", None, 0, 50, "Approved", START, None, 2, None),
        ],
    ),
    "booked_net_mismatches": (
        {
            "claim_changes": [
                make_change(1, booked_net="100.0001"),
                *[make_change(2, booked_net="99.9998")] * 2,
                make_change(3, booked_net=100, recovery_amount=30, policy_id=None),
                make_change(4, booked_net=5, recovery_amount=None),
            ]
        },
        [
            (2, 1, 100, 0, Decimal("99.9998"), 100, Decimal("-0.0002")),
            (3, None, 100, 30, 100, 70, 30),
        ],
    ),
    "monthly_quality_scorecard": (
        {
            "claims": [
                make_claim(customer_name=None),
                make_claim(claim_amount=-1, premium=0),
                make_claim(claim_status=None, premium=None),
                make_claim(claim_status="Closed"),
                make_claim(reported_at=None),
            ]
        },
        [
            ("Auto", date(2023, 3, 1), 4, 1, 1, 1, 1, 1, 0.25),
            ("Auto", None, 1, 0, 0, 0, 0, 1, 1.0),
        ],
    ),
    "amount_drift_by_year": (
        {
            "claims": [
                *make_claims_with_amounts(
                    1, 2, 2, 7, None, reported_at=datetime(2020, 6, 1)
                ),
                *make_claims_with_amounts(
                    2, 3, 5, 7, 8, reported_at=datetime(2021, 6, 1)
                ),
                *make_claims_with_amounts(9, reported_at=datetime(2023, 6, 1)),
            ]
        },
        [("Auto", 2021, 5, 4, 5.0, 3.0, 3 / 4 - 1 / 5)],
    ),
    "amount_profile_by_type": (
        {
            "claims": [
                *make_claims_with_amounts(
                    1, 2, 4, 9, premium=None, recovery_amount=None
                ),
                *make_claims_with_amounts(None, recovery_amount=None),
            ]
        },
        [
            ("Auto", "claim_amount", 1, 4, 1, 1, 2, 4, 9, 9, 4.0, math.sqrt(38 / 3)),
            ("Auto", "premium", 4, 1, 50, 50, 50, 50, 50, 50, 50.0, None),
            ("Auto", "recovery_amount", 5, 0, *[None] * 8),
            ("Auto", "net_claim", 5, 0, *[None] * 8),
        ],
    ),
    "claim_amount_outliers": (
        {
            "claims": [
                *make_claims_with_amounts(*[0] * 15, 16, None),
                *make_claims_with_amounts(*[0] * 8, 9, policy_type="Home"),
                make_claim(policy_type=None),
            ]
        },
        [(1, "Auto", 16, 1.0, 4.0, 3.75)],
    ),
    "customer_exposure": (
        {
            "claims": [
                *make_claims_with_amounts(100, 100),
                make_claim(
                    customer_name=" ADA   quill ",
                    policy_id=None,
                    claim_amount=900,
                    recovery_amount=None,
                ),
                make_claim(customer_name="ÉVA", claim_amount=None),
                *(make_claim(customer_name=name) for name in (" Unknown", "  ", None)),
            ]
        },
        [("ada quill", 3, 1, 200, 900), ("Éva", 1, 1, None, None)],
    ),
    "resubmitted_claims": (
        {
            "claims": [
                *(
                    make_claim(reported_at=timestamp)
                    for timestamp in (
                        START,
                        START,
                        day(30),
                        day(50),
                        day(80) + TICK,
                        None,
                    )
                ),
                make_claim(reported_at=day(1), claim_amount=101),
                make_claim(reported_at=day(2), policy_id=2),
            ]
        },
        [(1, 100, day(30), START), (1, 100, day(50), day(30))],
    ),
    "double_claim_pairs": (
        {
            "claims": [
                *make_claims_with_amounts(100, 100, policy_id=2),
                make_claim(policy_id=1, reported_at=day(30)),
                make_claim(policy_id=1, reported_at=day(30) + TICK),
                make_claim(policy_id=3, customer_name="ada quill"),
                *(
                    make_claim(policy_id=policy_id, customer_name="UNKNOWN")
                    for policy_id in (4, 5)
                ),
            ]
        },
        [("Ada Quill", "Auto", 100, 1, day(30), 2, START)],
    ),
    "linked_policy_groups": (
        {
            "claims": [
                make_claim(policy_id=policy_id, customer_name=name)
                for policy_id, names in HOLDERS.items()
                for name in names.split(",")
            ]
        },
        [(5, 5, 3), (7, 5, 3), (9, 5, 3), (2, 2, 1), (3, 3, 1)],
    ),
    "claim_status_history": (
        {"claim_changes": STATUS_CHANGES},
        [
            (1, START, 1, "Pending", day(1), day(5)),
            (1, START, 2, "Approved", day(5), day(6)),
            (1, START, 3, "Approved", day(8), None),
            (2, START, 1, "Pending", day(10), day(12)),
            (2, START, 2, "Approved", day(12), day(15)),
            (2, START, 3, None, day(15), None),
        ],
    ),
    "claim_status_transitions": (
        {"claim_changes": STATUS_CHANGES},
        [
            ("Pending", "changed", "Approved", 2, 3.0),
            ("Approved", "deleted", None, 1, 1.0),
            ("Approved", "changed", None, 1, 3.0),
            ("Approved", "open", None, 1, None),
            (None, "open", None, 1, None),
        ],
    ),
    "reference_match_audit": (
        {
            "claims": [make_claim(), make_claim(), make_claim(policy_type=None)],
            "policy_rates": [("Auto", 1), ("Pet", 1)],
            "claim_handlers": [("auto", "Jo"), (None, "Jo")],
            "claim_statuses": [("Approved", "Auto"), ("Approved", "Home")],
        },
        [
            ("policy_rates", "Auto", 2, 1, "single"),
            ("policy_rates", "Pet", 0, 1, "unused"),
            ("policy_rates", None, 1, 0, "null_key"),
            ("claim_handlers", "Auto", 2, 0, "missing"),
            ("claim_handlers", "auto", 0, 1, "unused"),
            ("claim_handlers", None, 1, 1, "null_key"),
            ("claim_statuses", "Approved", 3, 2, "multiplies"),
        ],
    ),
    "recovery_imputation": (
        {
            "claims": [
                make_claim(claim_amount=10, recovery_amount=10),
                make_claim(claim_amount=20, recovery_amount=0),
                make_claim(claim_amount=20, recovery_amount=21),
                make_claim(claim_amount=10, recovery_amount=5, policy_type="Home"),
                *make_claims_with_amounts(100, 0, recovery_amount=None),
                make_claim(recovery_amount=None, policy_type="Pet"),
            ]
        },
        [
            (1, "Auto", 100, 100 / 500, 20.0, 80.0),
            (1, "Pet", 100, 150 / 600, 25.0, 75.0),
        ],
    ),
    "stream_claim_decisions": (
        {
            "claims": [
                *(
                    make_claim(policy_id=policy_id, claim_status="Pending")
                    for policy_id in (1, 1, 2, 3, None)
                ),
                make_claim(policy_id=4),
            ],
            "claim_changes": [
                make_change(1, claim_status="Pending"),
                make_change(2, "delete"),
                make_change(4, changed_at=day(9)),
                make_change(5, claim_status="Rejected"),
                make_change(6, policy_id=4),
                make_change(30, policy_id=2),
                make_change(31, policy_id=3),
            ],
        },
        [
            (1, START, 5, "Rejected", day(5)),
            (2, START, 30, "Approved", day(30)),
            (3, START, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a future for each selected job. Jobs run concurrently because one alone would leave most cores idle."""

    def run_job(name, data_dir):
        return collect_rows(
            JOBS[name](spark, write_tables(data_dir, EXAMPLES[name][0]))
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), EXAMPLES[name][1])
