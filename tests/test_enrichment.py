"""Tests for conforming lookup tables, resolving column name collisions and exporting results."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from policyframe.enrichment import audit, handlers, jobs, joins, ledger
from policyframe.enrichment.lookups import (
    conform_handlers,
    conform_rates,
    conform_statuses,
    read_handlers,
    read_rates,
)
from policyframe.functions.counts import with_bigint_count
from policyframe.plans.jobs import enriched_claims_export
from policyframe.plans.settings import Settings, TableNames
from policyframe.sinks.parquet import export, export_partitioned
from policyframe.sources.schemas import MissingColumnError
from policyframe.sources.tables import read_claims
from tests.building import make_claim, make_claims_df, make_df_from_columns
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("spelling", ["rate_factor", "Rate", "rate", "rateFactor"])
def test_accepts_all_rate_column_aliases(spark, spelling):
    rates_df = make_df_from_columns(spark, policy_type=["Auto"], **{spelling: [2]})
    assert conform_rates(rates_df).columns == ["policy_type", "rate_factor"]


def test_first_alias_takes_precedence_when_columns_differ_only_in_case(spark):
    rates_df = make_df_from_columns(spark, policy_type=["Auto"], a=[1], b=[2]).toDF(
        "policy_type", "rate", "Rate"
    )
    assert conform_rates(rates_df).first().rate_factor == 2
    statuses_df = rates_df.toDF("Status", "Amount", "amount")
    assert collect_rows(
        conform_statuses(statuses_df).select("claim_status", "amount")
    ) == [("Auto", 2)]


def test_missing_name_and_description_columns_default_to_null_strings(spark):
    handlers_df = conform_handlers(make_df_from_columns(spark, policy_type=["Auto"]))
    assert handlers_df.dtypes[-1] == ("handler_name", "string") and collect_rows(
        handlers_df
    ) == [("Auto", None)]
    statuses_df = conform_statuses(
        make_df_from_columns(spark, PolicyType=["Auto"]), keys=["policy_type"]
    )
    assert statuses_df.dtypes == [
        ("policy_type", "string"),
        ("status_description", "string"),
    ]


@pytest.mark.parametrize(
    "conform",
    [conform_rates, conform_statuses, partial(conform_handlers, key="policy_id")],
)
def test_missing_rate_or_key_error_lists_available_columns(spark, conform):
    with pytest.raises(MissingColumnError, match=r"it has \['policy_type', 'RATE'\]"):
        conform(make_df_from_columns(spark, policy_type=["Auto"], RATE=[1]))


def test_raises_when_join_key_is_missing_from_claims(spark):
    lookup_df = make_df_from_columns(
        spark,
        policy_type=["Auto"],
        region=["North"],
        rate_factor=[1],
        handler_name=["Jo"],
    )
    with pytest.raises(MissingColumnError, match=r"claims table lacks \['region'\]"):
        joins.with_rates_and_handlers(
            make_claims_df(spark, [make_claim()]), lookup_df, lookup_df, "region"
        )


def test_conflicting_lookup_columns_are_prefixed(spark):
    claims_df = make_claims_df(spark, [make_claim()])
    lookup_df = make_df_from_columns(
        spark, policy_id=[1], Policy_Type=["Home"], premium=[9], handler_premium=[8]
    )
    added_columns_df = joins.attach(
        claims_df, lookup_df, ["policy_id"], "handler"
    ).drop(*claims_df.columns)
    assert added_columns_df.first().asDict() == {
        "handler_Policy_Type": "Home",
        "handler_premium_2": 9,
        "handler_premium": 8,
    }


def test_join_sizes_use_configured_handler_key(spark, awkward_dir):
    handlers_df = read_handlers(spark, awkward_dir, "policy_handlers", "policy_id")
    tables = (
        read_claims(spark, awkward_dir),
        read_rates(spark, awkward_dir),
        handlers_df,
    )
    sizes = dict(collect_rows(audit.compute_join_sizes(*tables, "policy_id")))
    assert (
        sizes["rates_handlers"] == jobs.policy_handler_join(spark, awkward_dir).count()
    )


def test_pair_count_beyond_bigint_range_is_exact_and_raises_on_cast(spark):
    claims_df = make_claims_df(spark, [make_claim()])
    ties_df = make_df_from_columns(
        spark,
        policy_type=["Auto"] * 2,
        claim_amount=[1, 2],
        tie_rows=[3 * 10**9, 10**12],
    )
    pair_counts_df = joins.count_self_join_matches(claims_df, ties_df).select(
        "pair_count"
    )
    assert collect_rows(pair_counts_df) == [(9 * 10**18,), (10**24,)]
    assert (
        dict(
            collect_rows(
                audit.compute_join_sizes(claims_df, claims_df, claims_df, ties=ties_df)
            )
        )["self_match"]
        == 10**24 + 9 * 10**18
    )
    with pytest.raises(
        PySparkException, match=f"pair_count is {10**24}, which is too large"
    ):
        with_bigint_count(pair_counts_df, "pair_count").collect()


def test_pivot_export_has_one_column_per_status(spark, tiny_dir, tmp_path):
    jobs.status_pivot_export(spark, tiny_dir, str(tmp_path))
    exported_df = spark.read.parquet(str(tmp_path / "pivot"))
    assert exported_df.columns == [
        "policy_type",
        "null",
        "Approved",
        "Closed",
        "Pending",
        "Rejected",
        "Reopened",
    ]


def test_export_writes_one_partition_per_value_and_rerun_drops_stale_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    partition_values = [
        None,
        "",
        "none",
        "Auto",
        "auto",
        "Auto ",
        "007",
        "7",
        "é/" * 300,
    ]
    exported_df = export_partitioned(
        make_df_from_columns(session, kind=partition_values), str(tmp_path), "kind"
    )
    assert_same_rows(collect_rows(exported_df), zip(partition_values))
    assert len(
        {partition_dir.name.lower() for partition_dir in tmp_path.glob("kind_folder=*")}
    ) == len(partition_values)

    assert collect_rows(
        export_partitioned(
            make_df_from_columns(session, kind=["Home"]), str(tmp_path), "kind"
        )
    ) == [("Home",)]


def test_rerun_after_failed_export_writes_each_row_exactly_once(spark, tmp_path):
    df = spark.range(0, 1000, 1, 20)
    with pytest.raises(PySparkException, match="stopped"):
        export(
            df.filter(F.isnull(F.assert_true(F.col("id") < 999, "stopped"))),
            str(tmp_path),
        )
    assert_same_rows(collect_rows(export(df, str(tmp_path))), zip(range(1000)))


def test_export_file_count_is_configurable(spark, tmp_path):
    assert export(spark.range(0, 100, 1, 8), str(tmp_path), files=2).count() == 100
    assert len(list(tmp_path.glob("*.parquet"))) == 2


def test_only_frequent_partition_values_get_one_file_per_task(spark, tmp_path):
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id % 1000 = 0, 'rare', 'common') AS kind"
    )
    assert export_partitioned(skewed_df, str(tmp_path), "kind").count() == 80_000
    file_counts = {
        kind: len(list(tmp_path.glob(f"kind_folder={kind}-*/*.parquet")))
        for kind in ("rare", "common")
    }
    assert file_counts == {"rare": 1, "common": 8}


def test_pivot_uses_configured_status_key(spark):
    statuses_df = make_df_from_columns(
        spark, policy_type=["Auto", "Auto"], stage=["new", "old"], amount=[1, 2]
    )
    assert ledger.status_pivot(statuses_df, "stage").first().asDict() == {
        "policy_type": "Auto",
        "new": 1,
        "old": 2,
    }


@pytest.mark.parametrize(
    "settings",
    [
        Settings(),
        Settings(status_keys=("claim_status", "policy_type")),
        Settings(
            tables=TableNames(handlers="policy_handlers"), handler_key="policy_id"
        ),
    ],
    ids=["default keys", "two status keys", "handlers by policy"],
)
def test_reconciliation_flags_only_missing_and_modified_rows(
    spark, tiny_dir, tmp_path, settings
):
    corrupted_df = (
        enriched_claims_export(spark, tiny_dir, settings)
        .filter("NOT (policy_type <=> 'Home' AND claim_status <=> 'Pending')")
        .withColumn("net_claim", F.expr("net_claim + if(policy_type = 'Pet', 0.01, 0)"))
    )
    export(corrupted_df, str(tmp_path / "joined"))
    totals_df = jobs.export_reconciliation(spark, tiny_dir, str(tmp_path), settings)
    assert {row.policy_type for row in totals_df.collect() if not row.reconciled} == {
        "Home",
        "Pet",
    }


def test_policy_with_many_handlers_avoids_join_explosion(spark):
    # Joining every claim to every handler would produce ten billion rows, far too many for a test run.
    size = 100_000
    claims_df = make_claims_df(spark, [make_claim(claim_status="Pending")]).withColumn(
        "net_claim", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    handlers_df = spark.range(size).selectExpr(
        "1 AS policy_id", "'Home' AS policy_type", "string(id) AS handler_name"
    )

    workload_df = (
        handlers.summarize_workload(claims_df, handlers_df, handlers_df)
        .groupBy("claim_count", "high_risk_count")
        .count()
    )
    assert collect_rows(workload_df) == [(size, size - 3000, size)]
    urgent_df = (
        handlers.get_urgent_claims(claims_df, handlers_df, handlers_df, count=2)
        .groupBy("position", "net_claim")
        .count()
    )
    assert sorted(collect_rows(urgent_df)) == [(1, size, size), (2, size - 1, size)]
