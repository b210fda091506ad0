"""SCD Type 2 claim history: every version of a claim with its validity interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.changes.log import CLAIM_KEY, get_ordered_changes, is_delete
from policyframe.functions.money import net_claim
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize


def build_claim_versions(
    claims: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each claim's key and ``columns`` at the initial load and after each change.

    The initial version has a null ``change_id`` and is valid from ``reported_at``. Each version is valid until
    the claim's next change, and ``valid_to`` is null for the current one. A delete creates no new version.

    Timestamps may be out of log order. A change's effective time is clamped to be no earlier than ``reported_at``
    or any preceding change, so a claim's versions never overlap or end before they start.
    """
    effective_at = F.greatest("changed_at", "reported_at")
    events = changes.withColumns(
        {"net_claim": net_claim(), "deletes": is_delete(), "effective": effective_at}
    )
    ordered = get_ordered_changes(
        events,
        ["changed_at", "effective", "deletes", *columns],
        ["changed_at"],
        ["effective"],
    )
    ordered = materialize(ordered, "ordered-changes")

    first_changes = ordered.filter("previous_changed_at IS NULL").selectExpr(
        *CLAIM_KEY, "effective AS valid_to"
    )
    initial = join_summary(
        claims.select(*CLAIM_KEY, *columns), first_changes, CLAIM_KEY
    )
    valid_from = F.col("effective_peak")
    valid_to = F.when(
        F.isnotnull("next_changed_at"), F.greatest(valid_from, "next_changed_at")
    )
    changed = ordered.filter("NOT deletes").select(
        *CLAIM_KEY,
        "change_id",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        *columns
    )
    return changed.unionByName(
        initial.withColumn("valid_from", F.col("reported_at")), allowMissingColumns=True
    )
