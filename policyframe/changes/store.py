"""A stored claims table, updated incrementally from the change log to avoid full reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from policyframe.changes.log import CLAIM_KEY, has_key, is_delete
from policyframe.functions.dates import month_number
from policyframe.functions.money import net_claim
from policyframe.sinks.commits import CommitLog
from policyframe.sinks.upserts import UpsertTable
from policyframe.sources.schemas import CHANGES_SCHEMA, CLAIMS_SCHEMA
from policyframe.workspace import materialize, temporary_tables

# Deleted claims are kept as tombstones so that an older, late-arriving change cannot restore them.
_STORED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        *CLAIMS_SCHEMA.fields,
        StructField("deleted", BooleanType()),
    ]
)


class ClaimStore:
    """Stores claims in ``<base_dir>/claims``, partitioned by month, and invalid changes in ``<base_dir>/quarantine``.

    A claim's latest change replaces all rows with its key, so merges are idempotent and independent of
    delivery order. The month is derived from the key, so only partitions with new changes are rewritten.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = UpsertTable(
            spark,
            f"{base_dir}/claims",
            _STORED_SCHEMA,
            CLAIM_KEY,
            "change_id",
            month_number("reported_at"),
        )
        self._quarantine = CommitLog(spark, f"{base_dir}/quarantine", CHANGES_SCHEMA)

    def load(self, claims: DataFrame) -> None:
        """Load the initial claims snapshot. Does nothing if it is already loaded."""
        metadata_cols = {"change_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
        self._table.load(claims.withColumns(metadata_cols).to(_STORED_SCHEMA))

    def merge(
        self, changes: DataFrame, compact_every: int = 1, compact_at_ratio: float = 0.0
    ) -> None:
        """Merge the new changes in a batch. Nothing is written if there are none.

        With frequent small batches, compact the monthly partitions only periodically; see ``UpsertTable.compact``.
        """
        with temporary_tables():
            invalid = (
                changes.filter(~has_key())
                .distinct()
                .join(self._quarantine.read(), "change_id", "anti")
            )
            if not (invalid := materialize(invalid, "unusable-changes")).isEmpty():
                self._quarantine.write(self._quarantine.latest() + 1, invalid)

            valid = changes.filter(has_key()).withColumn("deleted", is_delete())
            if not (
                new_changes := self._table.news_among(valid.to(_STORED_SCHEMA))
            ).isEmpty():
                self._table.upsert(new_changes, self._table.next_number())
        self._table.compact(compact_every, compact_at_ratio)

    def read(self) -> DataFrame:
        """Return the current claims with ``net_claim`` and ``change_id`` (null for unchanged claims)."""
        return (
            self._table.read()
            .filter("NOT deleted")
            .drop("deleted")
            .withColumn("net_claim", net_claim())
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct changes that were quarantined for a null in their key."""
        return self._quarantine.read()

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded partitions and compacted batches, which can be deleted to free space."""
        return self._table.obsolete_folders()

    def release_replaced(self) -> None:
        """Delete obsolete directories written by this instance. This may invalidate earlier ``read`` results."""
        self._table.release_replaced()
