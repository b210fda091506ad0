"""Group-level aggregates added to each row, for high-cardinality grouping keys.

With few groups, aggregating and broadcasting is cheaper. With many groups, joining the aggregate
back would shuffle the rows twice, and a plain window would send a hot key to a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.operators.joins import join_summary
from policyframe.operators.skew import find_hot_keys
from policyframe.workspace import materialize


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each aggregate, computed per ``key``. Null keys form their own group.

    Non-skewed keys use a window and are shuffled once. Hot keys use map-side aggregation, and
    their rows are joined to the small result.
    """
    window_cols = {
        name: agg_expr.over(Window.partitionBy(key))
        for name, agg_expr in aggregates.items()
    }
    key_hash = F.xxhash64(key)
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.withColumns(window_cols)

    is_hot = key_hash.isin(hot_keys)
    summary_df = (
        df.filter(is_hot)
        .groupBy(key)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    )
    joined_df = join_summary(
        df.filter(is_hot), materialize(summary_df, "hot-groups"), [key], "inner"
    )
    return df.filter(~is_hot).withColumns(window_cols).unionByName(joined_df)
