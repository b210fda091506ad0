"""Top-N and latest-record selection per group, without sorting entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.operators.skew import salt


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark's window group limit keeps only ``n`` rows per group in each task before the shuffle, so a
    large group never lands in a single task. That optimization applies only up to a configured
    threshold; above it, a salted first pass reduces the rows instead.
    """

    def keep_top_n(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(df.withColumn("_salt", salt(df)), [*group_by, "_salt"]).drop(
            "_salt", rank_col
        )
    return keep_top_n(df, group_by)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sequence_col).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)
