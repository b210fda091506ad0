"""Pivot and unpivot the status table's amounts by policy type."""

from pyspark.sql import DataFrame

from policyframe.operators.pivot import unpivot_sums, pivot_sums
from policyframe.sources.schemas import require_columns

PIVOT_COLUMNS = ("policy_type", "amount")


def status_pivot(statuses: DataFrame, status_key: str = "claim_status") -> DataFrame:
    """Sum amounts into one row per policy type and one column per ``status_key`` value, filling gaps with 0."""
    require_columns(statuses, [*PIVOT_COLUMNS, status_key], "status")
    amounts = statuses.select(
        *PIVOT_COLUMNS, statuses[status_key].alias("claim_status")
    )
    return pivot_sums(amounts, "policy_type", "claim_status", "amount")


def unpivot_statuses(pivoted: DataFrame) -> DataFrame:
    """Unpivot a ``status_pivot`` result to a fixed schema with one row per policy type and status."""
    return unpivot_sums(pivoted, "claim_status", "amount")
