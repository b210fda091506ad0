"""Tests for the full pipeline run and its settings."""

import io
import operator
from dataclasses import replace

import pytest

from policyframe.catalog import JOBS, get_reference_sql
from policyframe.functions.scoring import Scale
from policyframe.plans.jobs import claims_full_run
from policyframe.plans.run import run_claims
from policyframe.plans.sections import plan_steps
from policyframe.plans.settings import (
    DATABASE_TABLES,
    Environment,
    Settings,
    TableNames,
)
from policyframe.sources.schemas import MissingColumnError
from policyframe.sources.tables import ParquetFolder, load_claims
from policyframe.workspace import list_paths
from tests.building import make_claim, make_df_from_columns, write_tables
from tests.comparing import assert_matches_sql, collect_rows, sql_rows

SECTIONS = {
    "basic": ["policy_type_totals"],
    "window": ["claim_window_report"],
    "scoring": ["claim_risk_scoring"],
    "quality": ["quality_check_report", "quality_issue_samples", "invalid_claim_rows"],
    "profile": ["column_profile_report", "numeric_summary", "top_category_values"],
    "joins": [
        "claims_with_rates_inner",
        "claims_with_rates_left",
        "rates_handlers_join",
        "matching_claim_groups",
        "claims_with_type_summary",
    ],
    "export": ["enriched_claims_export", "status_pivot_export"],
}
ALL_RESULTS = [name for names in SECTIONS.values() for name in names]


def expected_size(data_dir, name):
    if name == "numeric_summary":
        return 5
    if name == "quality_issue_samples":
        per_rule_sql = f"SELECT least(count(*), 5) FROM ({get_reference_sql(JOBS['quality_violations'])}) GROUP BY rule_name"
        return sum(row_count for (row_count,) in sql_rows(data_dir, per_rule_sql))
    return len(sql_rows(data_dir, get_reference_sql(JOBS[name])))


def expected_summary(data_dir):
    steps = [(section, name) for section, names in SECTIONS.items() for name in names]
    return [
        (position, section, name, expected_size(data_dir, name))
        for position, (section, name) in enumerate(steps, 1)
    ]


def test_run_applies_settings_and_writes_no_output_by_default(
    spark, tiny_dir, tmp_path
):
    settings = Settings(
        sections=frozenset({"scoring", "joins", "join_variants"}),
        tables=TableNames(handlers="policy_handlers"),
        handler_key="policy_id",
        extra_scores={
            "dear": Scale(
                "premium", [(operator.gt, 1000, "yes")], otherwise="no", if_null="no"
            )
        },
        preview_rows=2,
        cache_claims=True,
        output_dir=str(tmp_path),
    )
    console = io.StringIO()
    run = run_claims(ParquetFolder(spark, tiny_dir), settings, console=console)

    assert_matches_sql(
        run["rates_handlers_join"],
        tiny_dir,
        get_reference_sql(JOBS["policy_handler_join"]),
    )
    assert run["claim_risk_scoring"].columns[-1] == "dear"
    previews = console.getvalue().strip().split("\n\n")
    assert [len(text.splitlines()) for text in previews] == [3 + 2] * len(run.results)
    assert not list(tmp_path.iterdir())

    [materialized_path, *_] = run["matching_claim_groups"].inputFiles()
    assert load_claims(
        ParquetFolder(spark, tiny_dir)
    ).storageLevel.useMemory and list_paths(spark, materialized_path)
    run.close()
    assert not load_claims(
        ParquetFolder(spark, tiny_dir)
    ).storageLevel.useMemory and not list_paths(spark, materialized_path)


def test_preview_rows_limits_previews_and_samples_per_rule(spark, sample_dir):
    console = io.StringIO()
    settings = Settings(
        sections=frozenset({"basic", "quality", "profile"}), preview_rows=2
    )
    with run_claims(ParquetFolder(spark, sample_dir), settings, console=console) as run:
        failed_rule_count = (
            run["quality_check_report"].filter("failed_count > 0").count()
        )
    preview_sizes = {
        lines[0]: len(lines) - 3
        for lines in map(str.splitlines, console.getvalue().strip().split("\n\n"))
    }
    assert (
        preview_sizes.pop("== quality: quality_issue_samples ==")
        == 2 * failed_rule_count
    )
    assert (
        next(iter(preview_sizes)) == "== basic: claims =="
        and list(preview_sizes.values()) == [2] * 7
    )


def test_profile_job_publishes_side_outputs_as_tables(spark, tiny_dir, tmp_path):
    JOBS["column_profile_report"](spark, tiny_dir, Settings(output_dir=str(tmp_path)))
    assert_matches_sql(
        spark.table("top_category_values"),
        tiny_dir,
        get_reference_sql(JOBS["top_category_values"]),
    )
    assert spark.read.parquet(str(tmp_path / "numeric_summary")).count() == 5


@pytest.mark.parametrize(
    ("variables", "expected"),
    [
        ({}, ALL_RESULTS),
        ({"RUN_JOINS": "0", "RUN_MULTIPLE_JOIN_ONLY": "1"}, ALL_RESULTS),
        (
            {"FAST_MODE": "off"},
            [*ALL_RESULTS[:-2], "join_section_counts", *ALL_RESULTS[-2:]],
        ),
        (
            {"RUN_ALL_SEQUENCE": "0", "RUN_JOINS": "0", "RUN_BASIC": "no"},
            ALL_RESULTS[1:9],
        ),
        (
            {"RUN_ALL_SEQUENCE": "0", "RUN_JOIN_DEMOS": "0", "RUN_PIVOT": ""},
            [*ALL_RESULTS[:9], ALL_RESULTS[14]],
        ),
        (
            {"RUN_ALL_SEQUENCE": "0", "RUN_MULTIPLE_JOIN_ONLY": "1"},
            ["rates_handlers_join"],
        ),
        (
            {"RUN_ALL_SEQUENCE": "0", "RUN_MULTIPLE_JOIN_ONLY": "1", "RUN_JOINS": "0"},
            [],
        ),
        (
            {
                "RUN_ALL_SEQUENCE": "0",
                "RUN_MULTIPLE_JOIN_ONLY": "1",
                "EXPORT_OUTPUTS": "1",
            },
            ["rates_handlers_join", "enriched_claims_export"],
        ),
    ],
)
def test_environment_flags_select_steps(spark, tiny_dir, variables, expected):
    source = ParquetFolder(spark, tiny_dir)
    steps = plan_steps(load_claims(source), source, Environment(variables).settings())
    assert [step.name for step in steps] == expected


def test_standalone_section_requires_only_its_own_tables_and_columns(spark, tmp_path):
    tables = {
        "claims": [make_claim()],
        "policy_rates": [("Auto", 1)],
        "claim_handlers": [],
    }
    data_dir = write_tables(tmp_path, tables)
    assert {
        row_count
        for _, row_count in collect_rows(JOBS["join_section_counts"](spark, data_dir))
    } == {1}

    # The pivot requires an amount column, but claims can still be joined and exported without one.
    make_df_from_columns(spark, status=["Approved"]).write.parquet(
        f"{data_dir}/claim_statuses.parquet"
    )
    assert JOBS["enriched_claims_export"](spark, data_dir).count() == 1


def test_invalid_join_key_fails_before_any_output(spark, tiny_dir):
    console = io.StringIO()
    with pytest.raises(MissingColumnError, match="premium"):
        run_claims(
            ParquetFolder(spark, tiny_dir),
            Settings(status_keys=("premium",)),
            console=console,
        )
    assert console.getvalue() == ""


def test_rejects_unknown_section():
    with pytest.raises(ValueError, match="windows"):
        Settings(sections=frozenset({"windows"}))


@pytest.mark.parametrize(
    "text", ["1", "true", " YES ", "y", "On", "0", "", "2", "enabled"]
)
def test_parses_boolean_flag_values(text):
    assert Environment({"EXPORT_OUTPUTS": text}).settings().export == (
        text not in ("0", "", "2", "enabled")
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [(" 7 ", 7), ("0", 0), ("seven", 5), ("", 5), ("2.5", 5), ("-1", 5)],
)
def test_invalid_integer_setting_falls_back_to_default(text, expected):
    assert Environment({"PREVIEW_ROWS": text}).settings().preview_rows == expected


def test_reads_table_names_and_join_keys_from_environment():
    assert Environment({}).settings() == Settings()
    variables = {
        "POLICY_RATES_TABLE": "dbo.Tariff",
        "CLAIM_STATUS_JOIN_KEY": "claim_status, policy_type",
    }
    settings = Environment(variables).settings(DATABASE_TABLES)
    assert settings.tables == replace(DATABASE_TABLES, rates="dbo.Tariff")
    assert settings.status_keys == ("claim_status", "policy_type")


def test_reads_jdbc_config_from_environment(spark):
    instance_db = Environment(
        {"SQL_SERVER_HOST": "db", "SQL_SERVER_INSTANCE": "CLAIMS"}
    ).database(spark)
    assert (
        instance_db.url.startswith("jdbc:sqlserver://db;instanceName=CLAIMS;")
        and "integratedSecurity=true" in instance_db.url
    )

    # Dummy credentials for this test.
    credentials = {"JDBC_USER": "analyst", "JDBC_PASSWORD": "not-a-real-password"}
    port_db = Environment(
        {"SQL_SERVER_INSTANCE": "", "SQL_SERVER_PORT": "1500", **credentials}
    ).database(spark)
    assert (
        port_db.url.startswith("jdbc:sqlserver://localhost:1500;")
        and "integratedSecurity=false" in port_db.url
    )
    assert port_db.properties["user"] == "analyst" and "password" not in repr(port_db)
