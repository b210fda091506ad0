"""Counts and sums over a trailing time window.

A sliding window frame is re-aggregated for every row, which is quadratic for a hot key, so this
module subtracts two running sums instead. Keys too large for one task are also partitioned by season,
a range of ``time mod span``. For example, with a one-year span and monthly seasons, the year before
10 March consists of the rest of last March, eleven full months, and the start of this March. A window
over all March rows covers the two partial months, and a small table of monthly totals covers the
full months. Every row is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.operators.joins import join_summary
from policyframe.operators.skew import (
    estimate_frequent_values,
    compute_range_boundaries,
    assign_range_ids,
    salt,
)
from policyframe.workspace import materialize


def trailing_totals(
    df: DataFrame, key: str, time_col: str, amount_col: str, span: int
) -> DataFrame:
    """Add ``prior_count`` and ``prior_amount`` per key over a trailing window of length ``span``.

    ``time_col`` is an integer column in the same unit as ``span``. Rows with the same timestamp are
    excluded from each other's windows. Both metrics are null if the key or timestamp is null.
    """
    metrics = {"prior_count": F.count("*"), "prior_amount": F.sum(amount_col)}
    has_nulls = F.isnull(key) | F.isnull(time_col)
    salted_df = df.withColumn("_salt", F.when(has_nulls, salt(df)))
    if hot_key_counts := estimate_frequent_values(df.filter(~has_nulls), F.col(key)):
        totals_df = _assign_time_buckets(
            salted_df, key, time_col, span, metrics, hot_key_counts
        )
    else:
        totals_df = salted_df.withColumns(
            _trailing_aggregates(metrics, [key, "_salt"], time_col, span)
        )
    return totals_df.select(
        *df.columns, *(F.when(~has_nulls, F.col(name)).alias(name) for name in metrics)
    )


def _assign_time_buckets(
    df: DataFrame,
    key: str,
    time_col: str,
    span: int,
    metrics: dict[str, Column],
    hot_key_counts: dict[object, float],
) -> DataFrame:
    """Compute trailing metrics, splitting hot keys into time buckets.

    Seasons hold roughly equal numbers of hot-key rows, and a bucket (``_slot``) is one season of one
    span. Both are null for other keys. A range boundary cannot split rows with the same timestamp, so
    each boundary value gets its own season. Its rows look back over full buckets only, so they do not
    need the row-level window and can be salted.
    """
    is_hot = F.col(key).isin(*hot_key_counts) & F.isnotnull(time_col)
    offset = F.when(is_hot, F.pmod(time_col, F.lit(span)))
    bounds = {
        int(bound)
        for bound in compute_range_boundaries(
            df, offset, expected_rows=sum(hot_key_counts.values())
        )
    }
    splits = bounds | {bound + 1 for bound in bounds}
    num_seasons = len(splits) + 1
    on_boundary = F.col("_on_cut")
    bucket_id = F.call_function(
        "div", F.col(time_col) - offset, F.lit(span)
    ) * num_seasons + F.col("_season")
    bucketed_df = assign_range_ids(df, offset, splits, "_season").withColumns(
        {"_slot": bucket_id, "_on_cut": offset.isin(*bounds)}
    )

    totals_df = (
        bucketed_df.filter(is_hot)
        .groupBy(key, "_slot", on_boundary)
        .agg(*(metrics[name].alias(name) for name in metrics))
    )
    sums = {name: F.sum(name) for name in metrics}
    span_sums, inner_sums = (
        _trailing_aggregates(sums, [key], "_slot", n)
        for n in (num_seasons, num_seasons - 1)
    )
    bucket_sums = {
        f"_{name}": F.when(on_boundary, span_sums[name]).otherwise(inner_sums[name])
        for name in metrics
    }
    totals_df = materialize(
        totals_df.withColumns(bucket_sums).select(key, "_slot", *bucket_sums),
        "season-totals",
    )

    partials = _trailing_aggregates(metrics, [key, "_season", "_salt"], time_col, span)
    windowed_df = bucketed_df.withColumn(
        "_salt", F.when(on_boundary, salt(df)).otherwise(F.col("_salt"))
    ).withColumns(partials)
    return join_summary(windowed_df, totals_df, [key, "_slot"]).withColumns(
        {
            name: F.when(on_boundary, 0).otherwise(F.col(name))
            + F.coalesce(f"_{name}", F.lit(0))
            for name in metrics
        }
    )


def _trailing_aggregates(
    metrics: dict[str, Column], group_by: list[str], order_by: str, lookback: int
) -> dict[str, Column]:
    """Compute each metric over the range frame ``[-lookback, -1]`` as the difference of two running totals."""
    window = Window.partitionBy(*group_by).orderBy(order_by)
    prior_frame = window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    return {
        name: F.coalesce(agg_expr.over(prior_frame), F.lit(0))
        - F.coalesce(agg_expr.over(expired_frame), F.lit(0))
        for name, agg_expr in metrics.items()
    }
