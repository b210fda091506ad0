"""Claim status history and status transition statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.changes.log import CLAIM_KEY, get_ordered_changes, is_delete
from policyframe.functions.dates import MICROS_PER_DAY, epoch_micros
from policyframe.operators.ordered import scan_in_order


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Return one row per run of a claim's changes with the same status; ``valid_to`` is null for open periods.

    A delete closes a period without opening a new one. Null is treated as a regular status.
    """
    return _get_period_starts(changes).select(
        *CLAIM_KEY,
        (F.col("starts_before") + 1).cast("int").alias("period_no"),
        "state.claim_status",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )


def summarize_transitions(changes: DataFrame) -> DataFrame:
    """Count periods by status, next status and outcome (``changed``, ``deleted`` or still ``open``).

    ``avg_days`` is the mean period duration, and is null for open periods.
    """
    outcome = (
        F.when(F.isnull("next_changed_at"), "open")
        .when(F.isnull("next_state"), "deleted")
        .otherwise("changed")
    )
    duration_days = (
        epoch_micros("next_changed_at") - epoch_micros("changed_at")
    ) / MICROS_PER_DAY
    return (
        _get_period_starts(changes)
        .groupBy(
            F.col("state.claim_status").alias("from_status"),
            outcome.alias("ending"),
            F.col("next_state.claim_status").alias("to_status"),
        )
        .agg(F.count("*").alias("period_count"), F.avg(duration_days).alias("avg_days"))
    )


def _get_period_starts(changes: DataFrame) -> DataFrame:
    """Return each change that opens a period, with the timestamp and state of the change that closes it."""
    # A null state means that the claim does not exist: before its first change, and after a delete.
    with_state = changes.withColumn(
        "state", F.when(~is_delete(), F.struct("claim_status"))
    )
    transitions = (
        get_ordered_changes(with_state, ["changed_at", "state"], neighbours=["state"])
        .filter("state IS DISTINCT FROM previous_state")
        .drop("previous_state", "next_state")
        .withColumn("starts", F.isnotnull("state").cast("int"))
    )
    ordered = scan_in_order(
        transitions,
        CLAIM_KEY,
        "change_id",
        sums=["starts"],
        neighbours=["changed_at", "state"],
    )
    return ordered.filter("starts = 1")
