"""Utilities for streaming Parquet files and running checkpointed, restartable streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from policyframe.operators.skew import shuffle_partitions
from policyframe.session import get_unset_defaults, clone_session
from policyframe.sinks.upserts import UpsertTable
from policyframe.workspace import list_paths

BATCH_BYTES = 256 * 1024**3

# Compact once this many batches are pending, and only if they total this fraction of the bytes to be rewritten.
COMPACT_EVERY_BATCHES = 20
COMPACT_AT_SHARE = 0.25

# Each state store partition writes a file per batch, so use few partitions for small state.
SMALL_STATE_PARTITIONS = 8

# Per-policy or per-claim state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or folder as a stream, in micro-batches of up to roughly ``batch_bytes``.

    Files are picked up regardless of age.
    """
    if list_paths(spark, path, files_only=True):
        # The file source accepts a single file only in the form of a glob pattern.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query checkpointed in ``<folder>/checkpoint``, with a ``read`` callable for its result.

    Restarting with the same folder resumes from the checkpoint with exactly-once semantics.
    """

    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``; without one, process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.read()


def upsert_aggregate_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    partition_expr: Column | None = None,
    large_state: bool = False,
) -> StreamJob:
    """Upsert a streaming aggregation into ``<output_dir>/table``. Each batch writes only the rows it changed."""
    spark = agg_df.sparkSession
    schema = StructType([*agg_df.schema.fields, StructField("batch_id", LongType())])
    table = UpsertTable(
        spark, f"{output_dir}/table", schema, keys, "batch_id", partition_expr
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id + 1
        ):
            # This batch was written before a restart, but must still be evaluated to commit its state.
            batch.write.format("noop").mode("append").save()
        table.compact(COMPACT_EVERY_BATCHES, COMPACT_AT_SHARE)

    writer = _in_isolated_session(
        agg_df, _state_settings(spark, large_state)
    ).writeStream.outputMode("update")
    return StreamJob(
        output_dir,
        writer.foreachBatch(write_batch),
        lambda: table.read().drop("batch_id"),
    )


def _state_settings(spark: SparkSession, large_state: bool) -> Mapping[str, str]:
    if large_state:
        return get_unset_defaults(spark, LARGE_STATE_SETTINGS)
    return {
        "spark.sql.shuffle.partitions": str(
            min(SMALL_STATE_PARTITIONS, shuffle_partitions(spark))
        )
    }


def _in_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Move the stream to a cloned session via a global temp view, so its settings do not affect other jobs."""
    spark = stream.sparkSession
    view = f"stream_{uuid4().hex}"
    stream.createGlobalTempView(view)
    try:
        return clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
