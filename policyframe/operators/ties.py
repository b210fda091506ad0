"""Ranking by amount, with ties (rows in a group that have the same amount) collapsed into one row.

There are far fewer distinct amounts than claims, and ties are counted before the shuffle, so ranks
and running sums are computed on a small table regardless of group or tie size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import amount_bucket
from policyframe.operators.ordered import SLICE, scan_in_order
from policyframe.operators.skew import shuffle_partitions

MIN_CHUNK_ROWS = 1024


def count_ties(df: DataFrame, group_by: Sequence[str], amount_col: str) -> DataFrame:
    """Return one row per group and distinct amount, with its row count in ``tie_rows``."""
    return df.groupBy(*group_by, amount_col).agg(F.count("*").alias("tie_rows"))


def rank_ties(
    ties_df: DataFrame, group_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Rank the output of ``count_ties`` by descending amount, nulls last.

    Alongside ``tie_rows``, ``tie_values`` counts non-null amounts, ``tie_sum`` sums them, and ``ties``
    is always 1. Each gets the ``_before`` and ``_total`` columns from ``scan_in_order``, and the
    amount gets ``previous_`` and ``next_`` columns.
    """
    amount = F.col(amount_col)
    row_count = F.col("tie_rows")
    metrics = {
        "tie_values": F.when(amount.isNotNull(), row_count),
        "tie_sum": amount * row_count,
        "ties": F.lit(1),
    }
    sliced_df = ties_df.withColumns({**metrics, SLICE: amount_bucket(amount)})
    return scan_in_order(
        sliced_df,
        group_by,
        amount_col,
        descending=True,
        sums=["tie_rows", *metrics],
        neighbours=[amount_col],
    )


def expand_ties(ties_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each tie, identified by ``keys``, into ``tie_rows`` rows with a 1-based ``copy_no``.

    Large ties are first split into chunks and repartitioned across all tasks. The partition count is
    explicit because AQE would otherwise coalesce partitions based on the small input size.
    """
    row_count = F.col("tie_rows")
    start = F.col("_piece_start")
    chunk_size = F.greatest(F.ceil(F.sqrt(row_count)), F.lit(MIN_CHUNK_ROWS))
    return (
        ties_df.withColumn(
            "_piece_start", F.explode(F.sequence(F.lit(1), row_count, chunk_size))
        )
        .repartition(shuffle_partitions(ties_df.sparkSession), *keys, start)
        .withColumn(
            "copy_no",
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, row_count))),
        )
        .drop("_piece_start")
    )
