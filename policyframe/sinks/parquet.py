"""Parquet exports. Each overwrites its whole output folder, so a rerun leaves no partial or duplicate data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.skew import estimate_frequent_values

ROWS_PER_FILE = 20_000_000

# Values that occur in fewer than 1 in N rows are too rare to justify one output file per task.
RARE_VALUE_ONE_IN = 100


def export(
    df: DataFrame, path: str, partition_by: str | None = None, files: int | None = None
) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads the written data.

    Each task writes its own files without a shuffle, unless ``files`` requests a repartition.
    """
    writer = (df.repartition(files) if files else df).write
    writer = writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_partitioned(
    df: DataFrame, path: str, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Export ``df`` with one partition folder per value of the string column ``column``.

    Partitioning on the column itself would read empty strings back as null, and values that differ
    only in case would collide on some file systems. The column therefore stays in the files, and folders
    are named by ``partition_folder_name``; filter on ``<column>_folder`` for partition pruning.

    Frequent values are written without a shuffle. Rare values are rebalanced first, since otherwise every
    task would write a small file to each of their partitions. Frequencies are estimated from ``like``, if
    given: a DataFrame with a similar distribution that is cheaper to scan than ``df``.
    """
    value_hash = F.xxhash64(column)
    folder = f"{column}_folder"
    is_common = value_hash.isin(
        *estimate_frequent_values(
            df if like is None else like, value_hash, RARE_VALUE_ONE_IN
        )
    )
    rebalanced = df.filter(is_common).union(
        df.filter(~is_common).hint("rebalance", column)
    )
    return export(
        rebalanced.withColumn(folder, partition_folder_name(F.col(column))),
        path,
        partition_by=folder,
    ).drop(folder)


def partition_folder_name(value: Column) -> Column:
    """Build a readable, portable folder name from a sanitized prefix of the value and a hash for uniqueness."""
    prefix = F.left(F.regexp_replace(value, "[^A-Za-z0-9]", "_"), F.lit(40))
    return F.coalesce(
        F.concat(prefix, F.lit("-"), F.hex(F.xxhash64(value))), F.lit("none")
    )


def export_split(
    df: DataFrame, path: str, accept: Column
) -> tuple[DataFrame, DataFrame]:
    """Write the tables ``<path>/table=clean`` and ``<path>/table=quarantine``, and return both.

    A single job writes both, so the input is scanned once and every row goes to exactly one table.
    """
    routed = df.withColumn("table", F.when(accept, "clean").otherwise("quarantine"))
    written = export(routed, path, partition_by="table")
    is_clean = F.col("table") == "clean"
    return written.filter(is_clean).drop("table"), written.filter(~is_clean).drop(
        "table"
    )
