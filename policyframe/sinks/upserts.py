"""A merge-on-read table of plain Parquet files that supports upserts by key."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyframe.operators.joins import join_aggregates, join_summary
from policyframe.operators.selection import get_latest_per_key
from policyframe.operators.sizes import estimated_bytes
from policyframe.sinks.commits import CommitLog, folder_number
from policyframe.workspace import (
    list_paths,
    materialize,
    remove_own_folders,
    temporary_tables,
)

_PART = "part"


class UpsertTable:
    """A table that keeps the row with the highest ``sequence_col`` per key, regardless of arrival order.

    An upsert only appends to a log, so its cost depends only on the batch size. ``compact`` merges the log
    into the base data, rewriting only the affected partitions. Every operation is a single write-once
    commit: an interruption at any point leaves the table readable, and files are immutable.

    ``partition_expr`` derives a low-cardinality integer from the keys. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        sequence_col: str,
        partition_expr: Column | None = None,
    ) -> None:
        self._stored = CommitLog(spark, f"{path}/stored", schema)
        self._log = CommitLog(spark, f"{path}/log", schema)
        self._keys = list(keys)
        self._sequence = sequence_col
        self._partition = (
            F.lit(0) if partition_expr is None else partition_expr
        ).alias(_PART)

    def load(self, df: DataFrame) -> None:
        """Write the initial load, unless it already exists. Its rows have a null sequence, and keys may repeat."""
        if 0 not in self._stored.numbers() and self._log.numbers():
            raise ValueError("A table that has taken updates can no longer be loaded.")
        self._store(0, df)

    def upsert(self, df: DataFrame, commit_number: int) -> bool:
        """Append ``df`` to the log as ``commit_number`` (1-based), and return whether the commit was new."""
        return self._log.write(commit_number, df.select(*self._log.schema.names))

    def next_number(self) -> int:
        """Return the next commit number for the update log."""
        return max(self._log.latest(), 0) + 1

    def news_among(self, df: DataFrame) -> DataFrame:
        """Materialize the latest row per key in ``df``, keeping only rows an upsert would insert or update."""
        incoming = materialize(
            get_latest_per_key(df, self._keys, self._sequence), "offered-rows"
        )
        if not self._log.numbers():
            return incoming
        version = self._stored.latest()
        existing = self._read_stored(version, self._parts_of(incoming)).union(
            self._log.read(self._waiting(version))
        )
        updated = existing.select(*self._keys, self._sequence).dropna(
            subset=self._sequence
        )
        matched = join_summary(
            updated, incoming.select(*self._keys), self._keys, "semi"
        )
        max_seq = matched.groupBy(*self._keys).agg(F.max(self._sequence).alias("_held"))
        is_newer = F.isnull("_held") | (F.col(self._sequence) > F.col("_held"))
        return materialize(
            join_aggregates(incoming, max_seq, self._keys)
            .filter(is_newer)
            .drop("_held"),
            "new-rows",
        )

    def compact(self, min_commits: int = 1, min_size_ratio: float = 0.0) -> None:
        """Merge pending log commits into the base data once the compaction thresholds are met.

        Requires at least ``min_commits`` commits totaling at least ``min_size_ratio`` of the bytes to be rewritten.
        The ratio bounds write amplification regardless of table size. Readers of the previous version are
        unaffected; older versions are cleaned up.
        """
        version = self._stored.latest()
        pending_commits = self._waiting(version)
        if len(pending_commits) < min_commits:
            return
        updates = self._log.read(pending_commits)
        affected_base = self._read_stored(version, self._parts_of(updates))
        if estimated_bytes(updates) >= min_size_ratio * estimated_bytes(affected_base):
            self.release_replaced()
            with temporary_tables():
                self._store(pending_commits[-1], self._overlay(affected_base, updates))

    def read(self) -> DataFrame:
        """Return the current snapshot, with all logged updates applied."""
        version = self._stored.latest()
        base = self._read_stored(version)
        pending_commits = self._waiting(version)
        return (
            self._overlay(base, self._log.read(pending_commits))
            if pending_commits
            else base
        )

    def obsolete_folders(self) -> list[str]:
        """List folders that no future read or write needs. They can be deleted once in-flight reads finish."""
        return [folder for folder, _ in self._obsolete()]

    def release_replaced(self) -> None:
        """Delete obsolete folders written by this instance. Data from earlier runs is never deleted."""
        remove_own_folders(
            self._stored.spark,
            [folder for folder, is_owned in self._obsolete() if is_owned],
        )

    def _obsolete(self) -> Iterator[tuple[str, bool]]:
        """Yield each obsolete folder and whether this instance wrote it."""
        version = self._stored.latest()
        for folders in self._partition_folders(version).values():
            for folder in folders[:-1]:
                yield folder, folder_number(
                    folder.split("/")[-2]
                ) in self._stored.written
        for commit in self._log.numbers():
            if commit < version:
                yield self._log.folder(commit), commit in self._log.written

    def _parts_of(self, df: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def _waiting(self, version: int) -> list[int]:
        return [commit for commit in self._log.numbers() if commit > version]

    def _store(self, version: int, df: DataFrame) -> None:
        self._stored.write(
            version, df.select(*self._stored.schema.names, self._partition), _PART
        )

    def _read_stored(
        self, version: int, partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = self._partition_folders(version)
        return self._stored.read_folders(
            folders[p][-1] for p in folders if partitions is None or p in partitions
        )

    def _partition_folders(self, version: int) -> dict[int, list[str]]:
        """Map each partition to its folders in completed commits up to ``version``. The last folder is current."""
        completed_commits = {
            commit for commit in self._stored.numbers() if commit <= version
        }
        folders = list_paths(
            self._stored.spark, f"{self._stored.path}/commit=*/{_PART}=*"
        )
        folders_by_partition = defaultdict(list)
        for commit, partition, folder in sorted(
            (*map(folder_number, path.split("/")[-2:]), path) for path in folders
        ):
            if commit in completed_commits:
                folders_by_partition[partition].append(folder)
        return folders_by_partition

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        has_sequence = F.isnotnull(self._sequence)
        latest = get_latest_per_key(
            base.filter(has_sequence).unionByName(updates), self._keys, self._sequence
        )
        if 0 not in self._stored.numbers():
            return latest
        changed_keys = materialize(
            updates.select(*self._keys).distinct(), "changed-keys"
        )
        return join_summary(
            base.filter(~has_sequence), changed_keys, self._keys, "left_anti"
        ).unionByName(latest)
