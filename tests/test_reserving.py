"""Test loss development, reserves, loss layers and the claims backlog against hand-calculated results."""

from datetime import date, datetime

from policyframe.reserving import backlog, development, layers
from tests.building import make_change, make_claim, make_claims_df, make_df
from tests.comparing import assert_same_rows, collect_rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 10) for month in (1, 2, 3))


def developing_claims(spark):
    """Return claims and changes where January's claim grows 50% then 20%, February's grows 50% and March's is new."""
    amounts = {JANUARY: 100, FEBRUARY: 200, MARCH: 400}
    claims = [
        make_claim(reported_at=reported_at, claim_amount=amount)
        for reported_at, amount in amounts.items()
    ]
    changes = [
        make_change(1, reported_at=JANUARY, changed_at=FEBRUARY, claim_amount=150),
        make_change(2, reported_at=JANUARY, changed_at=MARCH, claim_amount=180),
        *[make_change(3, reported_at=FEBRUARY, changed_at=MARCH, claim_amount=300)] * 2,
    ]
    return make_claims_df(spark, claims), make_df(spark, "claim_changes", changes)


def test_loss_triangle_reports_incurred_as_of_each_development_month(spark):
    triangle = development.build_loss_triangle(*developing_claims(spark)).selectExpr(
        "month(report_month)", "development_month", "*"
    )
    assert {row[:2]: row.incurred_net for row in triangle.collect()} == {
        (1, 0): 100,
        (1, 1): 150,
        (1, 2): 180,
        (2, 0): 200,
        (2, 1): 300,
        (3, 0): 400,
    }


def test_last_development_month_includes_all_later_changes(spark):
    january = development.build_loss_triangle(
        *developing_claims(spark), months=1
    ).filter("month(report_month) = 1")
    assert_same_rows(
        collect_rows(january.select("development_month", "incurred_net")),
        [(0, 100), (1, 180)],
    )


def test_chain_ladder_projects_recent_months_from_historical_development(spark):
    assert_same_rows(
        collect_rows(
            development.chain_ladder(
                development.build_loss_triangle(*developing_claims(spark))
            )
        ),
        [
            ("Auto", date(2024, 1, 1), 2, 180, 1.0, 180.0, 0.0),
            ("Auto", date(2024, 2, 1), 1, 300, 1.2, 360.0, 60.0),
            ("Auto", date(2024, 3, 1), 0, 400, 1.8, 720.0, 320.0),
        ],
    )


def test_loss_triangle_zeroes_rejected_claims_and_normalizes_policy_types(spark):
    claims = [
        make_claim(policy_id=policy_id, reported_at=JANUARY) for policy_id in (1, 2, 3)
    ]
    claims += [make_claim(reported_at=FEBRUARY, policy_type="AUTO ", claim_amount=600)]
    changes = [
        make_change(1, reported_at=JANUARY, changed_at=FEBRUARY, claim_status="rejectd")
    ]
    input_dfs = make_claims_df(spark, claims), make_df(spark, "claim_changes", changes)
    assert_same_rows(
        collect_rows(
            development.chain_ladder(development.build_loss_triangle(*input_dfs))
        ),
        [
            ("Auto", date(2024, 1, 1), 1, 200, 1.0, 200.0, 0.0),
            ("Auto", date(2024, 2, 1), 0, 600, 2 / 3, 400.0, -200.0),
        ],
    )
    all_payable = development.build_loss_triangle(*input_dfs, costless_statuses=())
    assert sorted(row.incurred_net for row in all_payable.collect()) == [300, 300, 600]


def test_layers_sum_to_total_positive_losses(spark):
    payable = [
        make_claim(claim_amount=amount) for amount in (-5, None, 50, 100, 350, 1500)
    ]
    claims = make_claims_df(spark, [*payable, make_claim(claim_status="Withdrawn")])
    assert_same_rows(
        collect_rows(
            layers.losses_by_layer(claims, [1000, 100]).drop(
                "policy_type", "report_year"
            )
        ),
        [
            (0, 100, 4, 350, 0.175),
            (100, 1000, 2, 1150, 0.575),
            (1000, None, 1, 500, 0.25),
        ],
    )


def test_backlog_uses_latest_change_per_claim(spark):
    pending_fields = {"claim_status": "Pending", "reported_at": JANUARY}
    claims = [
        make_claim(policy_id=policy_id, **pending_fields) for policy_id in (1, 2, 3)
    ]
    claims += [
        make_claim(policy_id=4, reported_at=FEBRUARY),
        make_claim(claim_status="Pending", reported_at=None),
    ]
    changes = [
        make_change(1, policy_id=2, reported_at=JANUARY, claim_status="Approved"),
        make_change(2, "delete", policy_id=3, **pending_fields),
        make_change(
            3,
            policy_id=4,
            reported_at=FEBRUARY,
            changed_at=MARCH,
            claim_status="Pending",
            claim_amount=5000,
        ),
    ]
    actual = backlog.pending_by_age(
        make_claims_df(spark, claims), make_df(spark, "claim_changes", changes), [60]
    )
    assert_same_rows(
        collect_rows(actual),
        [("Auto", 60, 1, 0, 100), ("Auto", 0, 1, 1, 5000), ("Auto", None, 1, 0, 100)],
    )
