"""Test scoring boundaries, user-defined rules and rankings against known results."""

import operator
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from policyframe.functions.scoring import PythonRule, Scale, SparkRule
from policyframe.reports import jobs, ranking, scoring, surges, totals
from tests.building import (
    make_claim,
    make_claims_df,
    make_df_from_columns,
    day,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


def test_risk_scores_at_boundary_values(spark):
    expected = {
        None: ("Unknown", 0.0, "Pending"),
        "-0.01": ("Low", 0.0, "Low Risk"),
        "0.00": ("Low", 0.0, "Low Risk"),
        "0.01": ("Low", 1.0, "Low Risk"),
        "499.99": ("Low", 1.0, "Low Risk"),
        "500.00": ("Medium", 2.5, "Low Risk"),
        "1000.00": ("Medium", 2.5, "Low Risk"),
        "1000.01": ("Medium", 2.5, "Medium Risk"),
        "1499.99": ("Medium", 2.5, "Medium Risk"),
        "1500.00": ("Medium", 5.0, "Medium Risk"),
        "1999.99": ("Medium", 5.0, "Medium Risk"),
        "2000.00": ("High", 5.0, "Medium Risk"),
        "3000.00": ("High", 5.0, "Medium Risk"),
        "3000.01": ("High", 5.0, "High Risk"),
    }
    scored = scoring.risk_scores(
        make_claims_df(spark, [make_claim(claim_amount=amount) for amount in expected])
    )
    assert [row[-3:] for row in collect_rows(scored)] == list(expected.values())


def test_scoring_supports_custom_scales_and_python_rules(spark):
    rules = {
        "price": Scale(
            "premium",
            [(operator.le, 50, "cheap")],
            otherwise="dear",
            if_null="unpriced",
        ),
        "seen": PythonRule(
            lambda *values: repr(values), ["policy_id", "premium"], "string"
        ),
    }
    claims = make_claims_df(
        spark,
        [
            make_claim(policy_id=2**60 + 1, premium=50.01),
            make_claim(policy_id=None, premium=None),
        ],
    )
    assert collect_rows(scoring.score_claims(claims, rules).select(*rules)) == [
        ("dear", repr((2**60 + 1, Decimal("50.01")))),
        ("unpriced", "(None, None)"),
    ]


def test_window_report_handles_ties_and_nulls_in_double_column(spark):
    claims = make_df_from_columns(
        spark,
        policy_type=["A", "A", "A", "A", "B", None, None],
        claim_amount=[10.0, 20, 20, None, None, 5, 7],
    )
    assert_same_rows(
        collect_rows(ranking.window_report(claims)),
        [
            ("A", 20.0, 1, 1, 1, None, 20.0, 50.0, 50 / 3, 10 / 3),
            ("A", 20.0, 2, 1, 1, 20.0, 10.0, 50.0, 50 / 3, 10 / 3),
            ("A", 10.0, 3, 3, 2, 20.0, None, 50.0, 50 / 3, -20 / 3),
            ("A", None, 4, 4, 3, 10.0, None, 50.0, 50 / 3, None),
            ("B", None, 1, 1, 1, None, None, None, None, None),
            (None, 7.0, 1, 1, 1, None, 5.0, 12.0, 6.0, 1.0),
            (None, 5.0, 2, 2, 2, 7.0, None, 12.0, 6.0, -1.0),
        ],
    )


def test_totals_preserve_source_decimal_scale(spark):
    claims = make_claims_df(spark, [make_claim()] * 3).withColumn(
        "net_claim", F.lit(Decimal("0.0001"))
    )
    assert totals.type_totals(claims).first().total_net_claim == Decimal("0.0003")


def test_totals_job_registers_claims_view(spark, tiny_dir):
    session = spark.newSession()
    job_totals = jobs.policy_type_totals(session, tiny_dir).select(
        "policy_type", "total_net_claim"
    )
    sql_totals = session.sql(
        "SELECT policy_type, sum(net_claim) FROM claims GROUP BY 1"
    )
    assert_same_rows(collect_rows(sql_totals), collect_rows(job_totals))


def test_surge_detection_uses_same_weekday_baseline(spark):
    # One weekday always has high volume. Day 10 surges before there is enough history, and day 38 after.
    volumes = {
        offset: 40 if offset % 7 == 0 or offset in (10, 38) else 2
        for offset in range(45)
    }
    claims = [
        make_claim(reported_at=day(offset))
        for offset, volume in volumes.items()
        for _ in range(volume)
    ]
    assert collect_rows(surges.find_surge_days(make_claims_df(spark, claims))) == [
        ("Auto", day(38).date(), 40, 4000, 11.5)
    ]


def test_python_rule_accepts_timestamps_and_returns_nullable_decimals(spark):
    def double_if_march_at_2am(reported_at, amount):
        return (
            2 * amount
            if reported_at and (reported_at.month, reported_at.hour) == (3, 2)
            else None
        )

    rule = PythonRule(
        double_if_march_at_2am, ["reported_at", "claim_amount"], DecimalType(13, 2)
    )
    claims = make_claims_df(
        spark, [make_claim(claim_amount="9999999999.99"), make_claim(reported_at=None)]
    )
    scores = collect_rows(scoring.score_claims(claims, {"score": rule}).select("score"))
    assert_same_rows(scores, [(Decimal("19999999999.98"),), (None,)])


def test_python_rule_result_is_cast_to_declared_type(spark):
    def divide_by_three(amount):
        return None if amount is None else amount / 3

    return_types = ("double", "decimal(12,2)", "int", "string", "boolean")
    rules = {
        f"score_{i}": PythonRule(divide_by_three, ["claim_amount"], dtype)
        for i, dtype in enumerate(return_types)
    }
    claims = make_claims_df(
        spark, [make_claim(claim_amount=amount) for amount in (200, -7.5, None)]
    )
    assert collect_rows(scoring.score_claims(claims, rules).select(*rules)) == [
        (200 / 3, Decimal("66.67"), 67, str(Decimal(200) / 3), True),
        (-2.5, Decimal("-2.50"), -3, "-2.50", True),
        (None,) * 5,
    ]


def test_scoring_supports_udfs_and_column_expressions(spark, tmp_path):
    @F.pandas_udf("double")
    def subtract_recovery(claimed: pd.Series, recovered: pd.Series) -> pd.Series:
        return (claimed - recovered).astype(float)

    row_udf = F.udf(lambda a, b: float(a - b), "double")
    input_cols = ["claim_amount", "recovery_amount"]
    expression = (F.col("claim_amount") - F.col("recovery_amount")).cast("double")
    data_dir = write_tables(tmp_path, {"claims": [make_claim(recovery_amount=0.25)]})
    udf_rules = (
        PythonRule(operator.sub, input_cols, "double"),
        SparkRule(subtract_recovery, input_cols),
        row_udf(*input_cols),
    )
    for rule in (*udf_rules, expression):
        assert collect_rows(jobs.caller_rule_scoring(spark, data_dir, rule)) == [
            (1, 100, Decimal("0.25"), 99.75)
        ]
    assert "Python" not in get_physical_plan(
        jobs.caller_rule_scoring(spark, data_dir, expression)
    )


def test_portfolio_premium_total_reuses_exchange(spark, tiny_dir):
    result = jobs.policy_type_totals(spark, tiny_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)
