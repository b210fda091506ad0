"""Change log jobs over a directory of Parquet tables. Reuse an ``output_dir`` to resume from a previous run."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.changes import conflicts, history, versions
from policyframe.changes.log import CLAIM_KEY
from policyframe.changes.store import ClaimStore
from policyframe.changes.totals import StoredTotals
from policyframe.sinks.parquet import export
from policyframe.sources.schemas import CLAIM_COLUMNS
from policyframe.sources.tables import read_changes, read_claims
from policyframe.workspace import new_folder


def claim_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the logged inserts, updates and deletes into the stored claims and return the merged table."""
    store = ClaimStore(spark, output_dir or new_folder(spark, "claim-store"))
    store.load(read_claims(spark, data_dir))
    store.merge(read_changes(spark, data_dir))
    store.release_replaced()
    return store.read().drop("change_id")


def type_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored totals per policy type from the change log and return initial and current values."""
    totals = StoredTotals(
        read_claims(spark, data_dir), output_dir or new_folder(spark, "type-totals")
    )
    totals.refresh(read_changes(spark, data_dir))
    return totals.compare_with_start()


def claim_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each claim's status periods and return the exported table."""
    periods = history.build_status_periods(read_changes(spark, data_dir))
    return export(
        periods, f"{output_dir or new_folder(spark, 'history')}/status_history"
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between claim statuses and compute the average days before each transition."""
    return history.summarize_transitions(read_changes(spark, data_dir))


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all claims for point-in-time queries."""
    columns = [name for name in (*CLAIM_COLUMNS, "net_claim") if name not in CLAIM_KEY]
    return versions.build_claim_versions(
        read_claims(spark, data_dir), read_changes(spark, data_dir), columns
    )


def change_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that have a null key, target a missing claim or multiple claims, or insert an existing one."""
    return conflicts.find_conflicts(
        read_claims(spark, data_dir), read_changes(spark, data_dir)
    )
