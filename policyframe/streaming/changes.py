"""Streaming jobs for change events, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.changes.log import CLAIM_KEY, has_key, is_delete
from policyframe.changes.store import ClaimStore
from policyframe.functions.dates import days, month_number
from policyframe.streaming.runner import (
    COMPACT_AT_SHARE,
    COMPACT_EVERY_BATCHES,
    StreamJob,
    upsert_aggregate_stream,
)


def upsert_claim_changes(changes: DataFrame, output_dir: str) -> StreamJob:
    """Merge the changes into a new or existing ``ClaimStore`` in ``output_dir``.

    The merge is idempotent: a batch replayed after a restart has no new changes, so nothing is written.
    """
    store = ClaimStore(changes.sparkSession, output_dir)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        store.merge(batch, COMPACT_EVERY_BATCHES, COMPACT_AT_SHARE)

    return StreamJob(
        output_dir, changes.writeStream.foreachBatch(write_batch), store.read
    )


def first_decisions(
    claims: DataFrame, changes: DataFrame, output_dir: str, within_days: int = 30
) -> StreamJob:
    """Match each pending claim with its first approval or rejection within ``within_days`` of reporting, if any.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both streams are unioned
    into one aggregation whose state tracks, per claim, whether it was seen pending and its earliest decision.
    """
    pending = claims.filter(has_key() & (F.col("claim_status") == "Pending"))
    in_window = F.col("changed_at").between(
        F.col("reported_at"), F.col("reported_at") + days(within_days)
    )
    decisions = changes.filter(
        has_key()
        & ~is_delete()
        & F.col("claim_status").isin("Approved", "Rejected")
        & in_window
    )
    events = pending.select(*CLAIM_KEY, F.lit(True).alias("pending")).unionByName(
        decisions.select(
            *CLAIM_KEY,
            F.struct("changed_at", "change_id", "claim_status").alias("first")
        ),
        allowMissingColumns=True,
    )
    outcomes = (
        events.groupBy(*CLAIM_KEY)
        .agg(F.bool_or("pending").alias("pending"), F.min("first").alias("first"))
        .filter("pending")
        .selectExpr(
            *CLAIM_KEY,
            "first.change_id",
            "first.claim_status AS decision",
            "first.changed_at AS decided_at"
        )
    )
    return upsert_aggregate_stream(
        outcomes, CLAIM_KEY, output_dir, month_number("reported_at"), large_state=True
    )
