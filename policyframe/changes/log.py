"""Change log helpers. Claims are keyed by policy and report time; the highest ``change_id`` is the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.ordered import deduplicate_events, scan_in_order
from policyframe.operators.selection import get_latest_per_key

CLAIM_KEY = ("policy_id", "reported_at")


def has_key() -> Column:
    """Return a predicate for rows whose claim key columns are all non-null."""
    return F.isnotnull("policy_id") & F.isnotnull("reported_at")


def is_delete() -> Column:
    """Return a predicate for deletes. All other changes contain the full after-image of the claim."""
    return F.col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each claim, regardless of out-of-order or duplicate delivery."""
    return get_latest_per_key(changes.filter(has_key()), CLAIM_KEY, "change_id")


def get_ordered_changes(
    changes: DataFrame,
    columns: Sequence[str],
    neighbours: Sequence[str],
    running_max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the claim key, ``change_id`` and ``columns`` of the deduplicated changes with non-null keys.

    Within each claim, columns in ``neighbours`` get lag and lead values as ``previous_<name>`` and ``next_<name>``,
    and columns in ``running_max_cols`` get a running maximum as ``<name>_peak``.
    """
    events = changes.filter(has_key()).select(*CLAIM_KEY, "change_id", *columns)
    deduplicated = deduplicate_events(events, CLAIM_KEY, F.col("change_id"))
    return scan_in_order(
        deduplicated,
        CLAIM_KEY,
        "change_id",
        neighbours=neighbours,
        peaks=running_max_cols,
    )
