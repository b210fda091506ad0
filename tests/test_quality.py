"""Test violation sampling, data quality check configuration and quality gate outputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from policyframe.catalog import get_reference_sql
from policyframe.functions.rules import parse_list
from policyframe.quality import checks, gate, jobs, spelling
from tests.building import make_claim, make_claims_df
from tests.comparing import assert_same_rows, collect_rows, sql_rows


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_samples_contain_up_to_five_violations_per_rule(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    violations = sql_rows(data_dir, get_reference_sql(jobs.quality_violations))
    samples = collect_rows(jobs.quality_issue_samples(spark, data_dir))

    assert not Counter((rule, *values) for rule, _, *values in samples) - Counter(
        violations
    )
    failure_counts = Counter(row[0] for row in violations)
    expected_keys = [
        (rule, i + 1)
        for rule, count in failure_counts.items()
        for i in range(min(count, 5))
    ]
    assert sorted(row[:2] for row in samples) == sorted(expected_keys)


def test_parse_list_strips_whitespace_and_drops_empty_entries():
    assert parse_list("Approved, Pending,,Rejected , Closed") == (
        "Approved",
        "Pending",
        "Rejected",
        "Closed",
    )
    assert parse_list(" , ") == ()


def test_null_status_is_not_counted_as_unknown(spark):
    claims = make_claims_df(
        spark,
        [make_claim(claim_status=status) for status in (None, "Approved", "Closed")],
    )
    assert collect_rows(checks.count_unknown_statuses(claims, ["Closed"])) == [
        ("Approved", 1)
    ]
    assert sorted(collect_rows(checks.count_unknown_statuses(claims, []))) == [
        ("Approved", 1),
        ("Closed", 1),
    ]


def test_supplied_net_claim_is_validated_within_tolerance(spark):
    claims = make_claims_df(
        spark, [make_claim(policy_id=offset) for offset in (-2, -1, 0, 1, 2)]
    )
    perturbed = claims.withColumn("net_claim", F.expr("net_claim + policy_id * 0.0001"))
    failure_counts = {
        rule: count
        for rule, count in collect_rows(checks.build_failure_report(perturbed))
        if count
    }
    assert failure_counts == {"net_claim_mismatch": 2}


def test_quality_gate_writes_both_tables_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        make_claim(),
        make_claim(),
        make_claim(policy_id=None, premium=0, claim_status=""),
    ]
    clean, quarantine = gate.split_claims(make_claims_df(spark, rows), str(tmp_path))
    assert collect_rows(clean.select("policy_id", "net_claim")) == [(1, 100)] * 2
    assert quarantine.first().failed_rules == [
        "null_policy_id",
        "non_positive_premium",
        "invalid_status",
    ]

    clean, quarantine = gate.split_claims(
        make_claims_df(spark, rows[:1]), str(tmp_path)
    )
    assert (clean.count(), quarantine.count()) == (1, 0)


def test_only_misspellings_are_repaired(spark):
    spellings = [
        *[("Auto", "Approved")] * 2,
        ("AUTO ", "Aproved"),
        ("Autos", "pending\N{NO-BREAK SPACE}"),
        ("Boat\t", "Unapproved"),
        (None, ""),
    ]
    claims = make_claims_df(
        spark,
        [
            make_claim(policy_type=policy_type, claim_status=status)
            for policy_type, status in spellings
        ],
    )
    repaired = spelling.apply_repairs(claims, spelling.propose_repairs(claims))
    assert_same_rows(
        collect_rows(repaired.select("policy_type", "claim_status", "repaired")),
        [
            *[("Auto", "Approved", False)] * 2,
            ("Auto", "Approved", True),
            ("Autos", "Pending", True),
            ("Boat", "Unapproved", True),
            (None, "", False),
        ],
    )


def test_allowed_status_is_not_repaired_to_similar_status(spark):
    claims = make_claims_df(
        spark,
        [make_claim(claim_status=status) for status in ("Tier 1", "Tier 2", "tier 2")],
    )
    assert collect_rows(spelling.propose_repairs(claims, ["Tier 1", "Tier 2"])) == [
        ("claim_status", "tier 2", "Tier 2", 1)
    ]
