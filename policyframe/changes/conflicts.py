"""Detect changes that conflict with their target claims, for review before the change log is merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.changes.log import CLAIM_KEY, get_ordered_changes, has_key


def find_conflicts(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are invalid when applied in log order, with a ``conflict`` reason.

    The reason is ``null_key`` for a null in the claim key, ``already_exists`` for an insert of an
    existing claim, ``no_such_claim`` for an update or delete of a missing claim, and
    ``several_claims`` for an update or delete that matches more than one row.
    """
    output_cols = ["change_id", "change_type", *CLAIM_KEY]
    ordered = get_ordered_changes(changes, ["change_type"], neighbours=["change_type"])
    previous_type = F.col("previous_change_type")
    match_count = F.col("rows_met")

    # Both sides have one row per claim, so this join has no hot keys.
    claim_counts = (
        claims.filter(has_key()).groupBy(*CLAIM_KEY).agg(F.count("*").alias("rows_met"))
    )
    first_changes = (
        ordered.filter(previous_type.isNull())
        .join(claim_counts, list(CLAIM_KEY), "left")
        .fillna({"rows_met": 0})
    )
    later_changes = ordered.filter(previous_type.isNotNull()).withColumn(
        "rows_met", (previous_type != "delete").cast("long")
    )

    conflict = (
        F.when(
            F.col("change_type") == "insert", F.when(match_count > 0, "already_exists")
        )
        .when(match_count == 0, "no_such_claim")
        .when(match_count > 1, "several_claims")
    )
    conflicts = (
        first_changes.unionByName(later_changes)
        .select(*output_cols, conflict.alias("conflict"))
        .filter("conflict IS NOT NULL")
    )
    null_key_changes = (
        changes.filter(~has_key())
        .select(*output_cols, F.lit("null_key").alias("conflict"))
        .distinct()
    )
    return conflicts.unionByName(null_key_changes)
