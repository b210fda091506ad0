"""Running sums and lag/lead values for groups that are too large for one task.

A plain window sorts each group in a single task. Here each group is split into slices of consecutive
rows, and each slice is a separate window partition. State from the rest of the group is computed
from per-slice aggregates and prepended to each slice as a boundary row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from policyframe.operators.skew import (
    estimate_frequent_values,
    compute_range_boundaries,
    assign_range_ids,
)

SLICE = "_slice"
_IS_BOUNDARY_ROW = "_opener"


def scan_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    *,
    descending: bool = False,
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Add window columns over each group sorted by ``order_by``, which must be unique within a group.

    Each column in ``sums`` gets ``<name>_before`` (the sum over preceding rows) and ``<name>_total``
    (the group total). Each column in ``neighbours`` gets ``previous_<name>`` and ``next_<name>``.
    Each column in ``peaks`` gets ``<name>_peak`` (the running maximum, including the current row).
    Unused output columns are pruned and never computed.

    Groups are split by the ``SLICE`` column, which must be non-decreasing in ``order_by``. If that
    column is missing, or null for an entire group, the group is processed as one window partition.
    """
    direction = F.desc if descending else F.asc
    if SLICE not in df.columns:
        window = Window.partitionBy(*group_by).orderBy(direction(order_by))
        return df.withColumns(
            running_sums(window, sums)
            | _lag_lead_columns(window, neighbours)
            | _running_max_columns(window, peaks)
        )

    window = Window.partitionBy(SLICE, *group_by).orderBy(
        F.desc(_IS_BOUNDARY_ROW), direction(order_by)
    )
    columns = (
        running_sums(window, sums)
        | _lag_lead_columns(window, neighbours)
        | _running_max_columns(window, peaks)
    )

    def boundary_value(name: str) -> Column:
        return F.first(name).over(_preceding_frame(window))

    # Only unsliced groups have no boundary row to read their totals from.
    may_be_unsliced = df.schema[SLICE].nullable
    for total in (f"{name}_total" for name in sums):
        columns[total] = (
            F.coalesce(boundary_value(total), columns[total])
            if may_be_unsliced
            else boundary_value(total)
        )
    is_last_in_slice = F.lead(F.lit(True)).over(window).isNull()
    for lead_col in (f"next_{name}" for name in neighbours):
        columns[lead_col] = F.when(
            is_last_in_slice, boundary_value(lead_col)
        ).otherwise(columns[lead_col])

    boundary_df = _build_boundary_rows(
        df, group_by, order_by, descending, sums, neighbours, peaks
    )
    windowed_df = df.unionByName(boundary_df, allowMissingColumns=True).withColumns(
        columns
    )
    return windowed_df.filter(F.isnull(_IS_BOUNDARY_ROW)).drop(_IS_BOUNDARY_ROW)


def deduplicate_events(
    events_df: DataFrame, group_by: Sequence[str], sort_key: Column
) -> DataFrame:
    """Deduplicate ``events_df`` and partition it for ``scan_in_order`` on the numeric ``sort_key``.

    This suits tables with many small groups, since only hot groups are sliced. If there are none,
    deduplication and all subsequent scans share a single shuffle.
    """
    key_hash = F.xxhash64(*group_by)
    hot_key_counts = estimate_frequent_values(events_df, key_hash)
    if not hot_key_counts:
        return events_df.repartition(*group_by).distinct()
    hot_sort_key = F.when(key_hash.isin(*hot_key_counts), sort_key)
    boundaries = compute_range_boundaries(
        events_df, hot_sort_key, expected_rows=sum(hot_key_counts.values())
    )
    return assign_range_ids(events_df.distinct(), hot_sort_key, boundaries, SLICE)


def running_sums(window: WindowSpec, names: Sequence[str]) -> dict[str, Column]:
    """Build ``<name>_before`` and ``<name>_total`` over an ordered window whose partitions each fit in one task."""
    columns = {}
    for name in names:
        columns[f"{name}_before"] = F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        )
        columns[f"{name}_total"] = F.sum(name).over(_unbounded_frame(window))
    return columns


def _lag_lead_columns(window: WindowSpec, names: Sequence[str]) -> dict[str, Column]:
    columns = {}
    for name in names:
        columns[f"previous_{name}"] = F.lag(name).over(window)
        columns[f"next_{name}"] = F.lead(name).over(window)
    return columns


def _running_max_columns(window: WindowSpec, names: Sequence[str]) -> dict[str, Column]:
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {f"{name}_peak": F.max(name).over(running_frame) for name in names}


def _build_boundary_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    descending: bool,
    sums: Sequence[str],
    neighbours: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Build one row per slice with the preceding slices' state, group totals and the next slice's first values."""
    first_by, last_by = (F.max_by, F.min_by) if descending else (F.min_by, F.max_by)
    slices = df.filter(F.isnotnull(SLICE)).groupBy(*group_by, SLICE)
    summary_df = slices.agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in peaks),
        *(first_by(name, order_by).alias(f"first_{name}") for name in neighbours),
        *(last_by(name, order_by).alias(f"last_{name}") for name in neighbours),
    )
    group_window = Window.partitionBy(*group_by).orderBy(
        F.desc(SLICE) if descending else F.asc(SLICE)
    )
    return summary_df.select(
        *group_by,
        SLICE,
        F.lit(True).alias(_IS_BOUNDARY_ROW),
        *(
            F.sum(name).over(_preceding_frame(group_window)).alias(name)
            for name in sums
        ),
        *(
            F.sum(name).over(_unbounded_frame(group_window)).alias(f"{name}_total")
            for name in sums
        ),
        *(
            F.max(name).over(_preceding_frame(group_window)).alias(name)
            for name in peaks
        ),
        *(F.lag(f"last_{name}").over(group_window).alias(name) for name in neighbours),
        *(
            F.lead(f"first_{name}").over(group_window).alias(f"next_{name}")
            for name in neighbours
        ),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
