"""Shared helpers for near-duplicate search: splitting skewed cells and computing connected components.

A search indexes each ``member`` in one ``cell``, where ``resident`` is true, and assigns it cells to probe. Within a
cell, probe rows are compared with indexed rows. The number of links can be quadratic, so a cell emits only a
spanning forest that connects the same members.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.components import merge_overlapping_sets
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

TILE_ROWS = 8192

_SAMPLES_PER_TILE = 64


def split_skewed_cells(assignments: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Add a ``tile`` column so that each pair of indexed and probe rows in a cell shares exactly one tile.

    Both sides of a skewed cell are salted into buckets of about ``tile_rows``, and each bucket is replicated once per
    bucket of the other side. Skew is detected by sampling, which never affects which pairs are compared.
    """
    one_in = max(1, tile_rows // _SAMPLES_PER_TILE)
    is_indexed = F.col("resident")

    def count_buckets(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) * one_in / tile_rows), F.lit(1))

    sample = assignments.filter(
        F.pmod(F.xxhash64(F.lit("load"), "member"), F.lit(one_in)) == 0
    )
    bucket_counts = sample.groupBy("cell").agg(
        count_buckets(is_indexed).alias("resident_parts"),
        count_buckets(~is_indexed).alias("visitor_parts"),
    )
    skewed_cells = materialize(
        bucket_counts.filter("resident_parts * visitor_parts > 1"), "crowded-cells"
    )

    indexed_buckets = F.coalesce("resident_parts", F.lit(1))
    probe_buckets = F.coalesce("visitor_parts", F.lit(1))
    salt = F.pmod(
        F.xxhash64("member"),
        F.when(is_indexed, indexed_buckets).otherwise(probe_buckets),
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_indexed, probe_buckets).otherwise(indexed_buckets) - 1
    )
    other_salt = F.col("other_part")
    tile = F.when(is_indexed, salt * probe_buckets + other_salt).otherwise(
        other_salt * probe_buckets + salt
    )
    replicated = join_summary(assignments, skewed_cells, ["cell"]).withColumn(
        "other_part", F.explode(other_salts)
    )
    return replicated.select(*assignments.columns, tile.alias("tile"))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return ``roots``, which maps each node to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_component_ids(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``members``: the minimum ``first_id`` in each member's connected component.

    IDs may be duplicated or null, so ``group`` also identifies each component by a representative member.
    ``forest`` has the columns ``member`` and ``label``, where each label is itself a member with that label.
    """
    labels = merge_overlapping_sets(forest.select("member", "label").distinct())
    labelled = members.join(labels, "member", "left").withColumn(
        "group", F.coalesce("label", "member")
    )
    labelled = materialize(labelled, "labelled-members")
    min_ids = (
        labelled.filter("label IS NOT NULL")
        .groupBy("group")
        .agg(F.min("first_id").alias("least_id"))
    )
    joined = join_summary(labelled, materialize(min_ids, "component-ids"), ["group"])
    return joined.select(
        *members.columns,
        "group",
        F.coalesce("least_id", "first_id").alias("component_id"),
    )
