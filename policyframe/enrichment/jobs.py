"""Join and export jobs over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.enrichment import audit, handlers, joins, ledger
from policyframe.enrichment.lookups import (
    union_lookups,
    read_handlers,
    read_rates,
    read_statuses,
)
from policyframe.functions.counts import with_bigint_count
from policyframe.operators.sizes import repartition_if_small
from policyframe.plans.settings import DEFAULT_SETTINGS, Settings
from policyframe.sinks.parquet import export, export_partitioned
from policyframe.sources.tables import ParquetFolder, load_claims, read_claims
from policyframe.workspace import new_folder


def reference_tables_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate, handler and status tables with standardized column names and validated join keys."""
    return union_lookups(*_read_lookups(spark, data_dir))


def reference_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lookup tables for join keys that are missing, duplicated or unused."""
    return audit.check_key_coverage(
        read_claims(spark, data_dir), *_read_lookups(spark, data_dir)
    )


def claims_with_rates_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join claims to the rate table on policy type to add the rate factor."""
    return joins.with_rates(
        read_claims(spark, data_dir), read_rates(spark, data_dir), "inner"
    )


def claims_with_rates_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join claims to the rate table to add the rate factor where available."""
    return joins.with_rates(
        read_claims(spark, data_dir), read_rates(spark, data_dir), "left"
    )


def policy_handler_join(
    spark: SparkSession,
    data_dir: str,
    handler_table: str = "policy_handlers",
    handler_key: str = "policy_id",
) -> DataFrame:
    """Left join claims to their rates and to a large handler table keyed by policy."""
    handler_lookup = read_handlers(spark, data_dir, handler_table, handler_key)
    return joins.with_rates_and_handlers(
        read_claims(spark, data_dir),
        read_rates(spark, data_dir),
        handler_lookup,
        handler_key,
    )


def claims_with_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with its policy type's total net claim and average claim."""
    return joins.with_type_summary(read_claims(spark, data_dir))


def matching_claim_groups(
    spark: SparkSession, data_dir: str, wide_counts: bool = False
) -> DataFrame:
    """Count the claims and claim pairs that share each policy type and amount.

    Fails if ``pair_count`` overflows a bigint, unless ``wide_counts`` is set to return decimals.
    """
    groups = joins.count_self_join_matches(read_claims(spark, data_dir))
    return groups if wide_counts else with_bigint_count(groups, "pair_count")


def enriched_export_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export enriched claims partitioned by policy type, joining statuses on both status and type."""
    claims = read_claims(spark, data_dir)
    lookups = _read_lookups(spark, data_dir)
    enriched = joins.enrich(
        repartition_if_small(claims),
        *lookups,
        status_keys=["claim_status", "policy_type"],
    )
    path = f"{output_dir or new_folder(spark, 'export')}/joined_by_type"
    return export_partitioned(enriched, path, "policy_type", like=claims)


def export_reconciliation(
    spark: SparkSession,
    data_dir: str,
    export_dir: str = "",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile an export against control totals to detect missing or duplicated rows.

    ``export_dir`` is the output directory of a previous run, and ``settings`` specifies its tables and join keys.
    If ``export_dir`` is omitted, a new export is written and checked.
    """
    tables = settings.tables
    keys = (settings.handler_key, settings.status_keys)
    claims = load_claims(ParquetFolder(spark, data_dir), tables.claims)
    lookups = (
        read_rates(spark, data_dir, tables.rates),
        read_handlers(spark, data_dir, tables.handlers, settings.handler_key),
        read_statuses(spark, data_dir, tables.statuses, settings.status_keys),
    )
    if export_dir:
        exported = spark.read.parquet(f"{export_dir}/joined")
    else:
        exported = export(
            joins.enrich(repartition_if_small(claims), *lookups, *keys),
            f"{new_folder(spark, 'export')}/joined",
        )
    return audit.reconcile(exported, claims, *lookups, *keys)


def status_pivot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the status table's amounts pivoted by status, then read them back and return them unpivoted."""
    pivot = ledger.status_pivot(read_statuses(spark, data_dir))
    return ledger.unpivot_statuses(
        export(pivot, f"{output_dir or new_folder(spark, 'export')}/pivot")
    )


def handler_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the claim counts and total net amount assigned to each handler."""
    return handlers.summarize_workload(
        read_claims(spark, data_dir), *_read_staff(spark, data_dir)
    )


def handler_review_queue(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Build each handler's review queue from their most expensive pending high-risk claims."""
    return handlers.get_urgent_claims(
        read_claims(spark, data_dir), *_read_staff(spark, data_dir), count
    )


def _read_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_rates(spark, data_dir),
        read_handlers(spark, data_dir),
        read_statuses(spark, data_dir),
    )


def _read_staff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_handlers(
        spark, data_dir, "policy_handlers", "policy_id"
    ), read_handlers(spark, data_dir)
