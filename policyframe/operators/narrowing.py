"""Exact order statistics for large groups, without a full sort or shuffle.

A percentile, or the point where a running sum reaches a threshold, falls in a narrow range of the
sort order. The first pass computes a small per-slice aggregate to identify the candidate slices.
The second pass sorts only those slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.operators.joins import join_summary
from policyframe.operators.ordered import SLICE, running_sums
from policyframe.workspace import materialize


def scan_candidate_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    slice_number: Column,
    sums: Mapping[str, Column],
    may_hold_answer: Column,
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct ``order_by`` value in the candidate slices.

    Each entry in ``sums`` produces ``<name>`` (the sum for that value), ``<name>_before`` (the sum over
    all preceding rows in the group) and ``<name>_total``. Slices have the same three columns, and
    ``may_hold_answer`` is a predicate on them that selects the candidates. It may use windows over the group.

    ``slice_number`` must be non-null and non-decreasing in the ``order_by`` columns.
    """
    direction = F.desc if descending else F.asc
    keys = [*group_by, SLICE]
    sliced_df = rows.select(
        *group_by,
        *order_by,
        slice_number.alias(SLICE),
        *(sums[name].alias(name) for name in sums),
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]

    group_window = Window.partitionBy(*group_by).orderBy(direction(SLICE))
    slice_totals_df = (
        sliced_df.groupBy(*keys)
        .agg(*sum_exprs)
        .withColumns(running_sums(group_window, list(sums)))
    )
    candidates_df = (
        slice_totals_df.withColumn("_chosen", may_hold_answer)
        .filter("_chosen")
        .drop("_chosen", *sums)
    )
    candidates_df = materialize(candidates_df, "chosen-slices")

    agg_df = (
        join_summary(sliced_df, candidates_df, keys, "left_semi")
        .groupBy(*keys, *order_by)
        .agg(*sum_exprs)
    )
    slice_window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    agg_df = agg_df.withColumns(
        {
            f"_{name}_within": F.sum(name).over(slice_window) - F.col(name)
            for name in sums
        }
    )
    return (
        join_summary(agg_df, candidates_df, keys)
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before") + F.col(f"_{name}_within")
                for name in sums
            }
        )
        .drop(SLICE, *(f"_{name}_within" for name in sums))
    )


def select_rows_at_ranks(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_number: Column,
    ranks_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows at the given ranks in each group, as ordered by the ``order_by`` columns.

    ``ranks_fn`` maps a group's row count to an array of 1-based ranks. The result has the ``group_by``
    and ``order_by`` columns, ``group_rows``, and ``place_no``, the 1-based index into that array.
    """

    def has_rank(rank: Column) -> Column:
        return rank.between(
            F.col("rows_before") + 1, F.col("rows_before") + F.col("rows")
        )

    ranks = ranks_fn(F.col("rows_total"))
    candidates_df = scan_candidate_slices(
        rows,
        group_by,
        order_by,
        slice_number=slice_number,
        sums={"rows": F.lit(1)},
        may_hold_answer=F.exists(ranks, has_rank),
    )
    return (
        candidates_df.select("*", F.posexplode(ranks).alias("_index", "_place"))
        .filter(has_rank(F.col("_place")))
        .select(
            *group_by,
            *order_by,
            F.col("rows_total").alias("group_rows"),
            (F.col("_index") + 1).alias("place_no"),
        )
    )
