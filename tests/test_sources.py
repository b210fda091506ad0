"""Tests for loading claims from files, text extracts and JDBC sources."""

import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from policyframe.plans.run import run_claims
from policyframe.plans.settings import DATABASE_TABLES, Environment
from policyframe.sources.extracts import ingest_lines
from policyframe.sources.schemas import REQUIRED_CLAIM_COLUMNS, MissingColumnError
from policyframe.sources.tables import prepare_claims
from tests.building import (
    EXTRACT_LINES,
    HOT_POLICY_ID,
    TICK,
    make_claim,
    make_df_from_columns,
    make_df,
)
from tests.comparing import assert_same_rows, collect_rows

NOON = datetime(2023, 1, 10, 12)

# A third of these claims have a null timestamp, and another third share one policy and fall within the same second.
STORED_CLAIMS = [
    *(make_claim(policy_id=i, reported_at=None) for i in range(60)),
    *(
        make_claim(
            policy_id=HOT_POLICY_ID,
            claim_amount=i**3 / 100,
            reported_at=NOON + i * TICK,
        )
        for i in range(60)
    ),
    *(
        make_claim(policy_id=None, reported_at=NOON.replace(year=1990 + i))
        for i in range(55)
    ),
    *[
        make_claim(
            customer_name="Žofie 'Ø' " * 400,
            policy_type="",
            claim_status="Pending ",
            reported_at=NOON,
        )
    ]
    * 4,
    dict.fromkeys(make_claim()),
]


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the JDBC URL of an embedded Derby database, which runs inside Spark's JVM and needs no server."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:insurance;create=true"
    make_df(spark, "claims", STORED_CLAIMS).write.jdbc(url, "book.claims")
    make_df(spark, "claims", []).write.jdbc(url, "book.no_claims")
    make_df(spark, "claim_handlers", [("Auto", "Jo")] * 9).write.jdbc(
        url, "book.handlers"
    )
    return url


def test_missing_required_column_raises(spark):
    with pytest.raises(
        MissingColumnError, match=r"lacks \['premium'\]; it has \['policy_id'"
    ):
        prepare_claims(make_df(spark, "claims", []).drop("premium"))


def test_claim_columns_are_resolved_case_insensitively(spark):
    source_df = make_df(spark, "claims", []).select(*REQUIRED_CLAIM_COLUMNS)
    assert prepare_claims(
        source_df.toDF(*map(str.upper, source_df.columns))
    ).columns == [*source_df.columns, "net_claim"]


def test_malformed_lines_are_quarantined_with_text_and_reason(spark, tmp_path):
    lines = make_df(
        spark, "claim_extract", enumerate(line for line, _ in EXTRACT_LINES)
    )
    ingest_lines(lines, str(tmp_path))
    claims, quarantine = ingest_lines(lines, str(tmp_path))

    assert sorted(row.line_id for row in claims.collect()) == [0, 1, 2]
    expected = [
        (line_id, *case)
        for line_id, case in enumerate(EXTRACT_LINES)
        if case[1] != "loaded"
    ]
    assert_same_rows(collect_rows(quarantine), expected)


def test_jdbc_driver_is_configurable(spark, database_url):
    env_vars = {"JDBC_URL": database_url, "JDBC_DRIVER": "com.example.NoSuchClass"}
    with pytest.raises(Py4JJavaError, match="com.example.NoSuchClass"):
        Environment(env_vars).database(spark).read("book.handlers")


def test_full_run_handles_jdbc_source_with_different_column_names_and_types(
    spark, database_url
):
    tables = {
        "dbo.Claims": {
            "Policy_ID": ["P-1", "P-1", "P-2"],
            "Policy_Type": ["Auto", "Auto", "Home"],
            "Claim_Amount": [2500.5, 100.0, None],
            "Recovery_Amount": [500.0, 150.0, 0.0],
            "Premium": [300, 300, 0],
            "Claim_Status": ["Approved", "Open", "Pending"],
        },
        "dbo.PolicyRates": {"policy_type": ["Auto"], "Rate": [1.5]},
        "dbo.ClaimHandlers": {
            "policy_type": ["Auto", "Auto"],
            "HandlerName": ["Ira", "Jo"],
        },
        "dbo.ClaimStatus": {
            "PolicyType": ["Auto"],
            "Status": ["Approved"],
            "Amount": [7],
        },
    }
    for name, columns in tables.items():
        make_df_from_columns(spark, **columns).write.jdbc(database_url, name)
    environment = Environment(
        {"JDBC_URL": database_url, "EXPORT_OUTPUTS": "1", "FAST_MODE": "0"}
    )
    run = run_claims(environment.database(spark), environment.settings(DATABASE_TABLES))

    assert sorted(collect_rows(run["policy_type_totals"])) == [
        ("Auto", 1950.5, 2, 600),
        ("Home", None, 1, 600),
    ]
    failed_rules = {
        rule for rule, count in collect_rows(run["quality_check_report"]) if count
    }
    assert (
        failed_rules
        == {row.rule_name for row in run["quality_issue_samples"].collect()}
        and len(failed_rules) == 5
    )
    assert (
        dict(collect_rows(run["join_section_counts"]))["rates_handlers"]
        == run["enriched_claims_export"].count()
        == 5
    )
    assert collect_rows(run["status_pivot_export"]) == [("Auto", "Approved", 7)]
