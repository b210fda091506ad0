"""Idempotent writes using numbered, write-once Parquet directories."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from policyframe.sources.schemas import empty_table
from policyframe.workspace import list_paths


@dataclass(frozen=True)
class CommitLog:
    """A log of ``<path>/commit=<id>`` directories. A commit is complete only once its ``_SUCCESS`` marker exists.

    ``written`` tracks the ids of the commits written by this instance.
    """

    spark: SparkSession
    path: str
    schema: StructType
    written: set[int] = field(default_factory=set, init=False, compare=False)

    def folder(self, commit_id: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/commit={commit_id}"

    def numbers(self) -> list[int]:
        """Return the ids of completed commits in ascending order."""
        markers = list_paths(self.spark, f"{self.path}/commit=*/_SUCCESS")
        return sorted(folder_number(marker.split("/")[-2]) for marker in markers)

    def latest(self) -> int:
        """Return the id of the latest completed commit, or -1 if there is none."""
        return max(self.numbers(), default=-1)

    def write(
        self, commit_id: int, df: DataFrame, partition_by: str | None = None
    ) -> bool:
        """Write a commit unless it is already complete, and return whether it was written.

        Partial output from an interrupted attempt is overwritten.
        """
        if list_paths(self.spark, f"{self.folder(commit_id)}/_SUCCESS"):
            return False
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "partitionOverwriteMode": "static",
        }
        df.write.options(**options).parquet(
            self.folder(commit_id), mode="overwrite", partitionBy=partition_by
        )
        self.written.add(commit_id)
        return True

    def read(self, commit_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        return self.read_folders(
            map(self.folder, self.numbers() if commit_ids is None else commit_ids)
        )

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given commit directories or subdirectories. Return an empty DataFrame if ``paths`` is empty."""
        paths = list(paths)
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def folder_number(name: str) -> int:
    """Parse the integer from a directory name such as ``commit=7``."""
    return int(name.partition("=")[2])
