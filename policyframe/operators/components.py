"""Connected components by iterative graph contraction.

Sets that share a member are merged. Each level assigns every member to one of its sets, leaving
a smaller graph of the sets that still overlap. Choosing the representative sets at random shrinks
that graph by a constant factor on average, so even a long chain takes only a logarithmic
number of levels (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

EDGES_PER_TASK = 1_000_000


def merge_overlapping_sets(
    memberships_df: DataFrame, overlaps_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Reduce integer (``member``, ``label``) pairs to one row per member, labelled by connected component.

    Two members get the same label if and only if a chain of shared labels connects them.
    Null labels create no edges, and a member with only null labels keeps a null label.
    """
    memberships_df = materialize(memberships_df, "memberships")
    bounds_df = memberships_df.groupBy("member").agg(
        F.min("label").alias("least"), F.max("label").alias("most")
    )
    bounds_df = materialize(bounds_df, "members")
    labels_df = bounds_df.select("member", F.col("least").alias("label"))

    shared_df = join_summary(
        memberships_df,
        bounds_df.where("least < most").drop("most"),
        ["member"],
        "inner",
    )
    overlaps_df = materialize(
        shared_df.where("least < label").select("least", "label").distinct(), "overlaps"
    )
    num_tasks = math.ceil(overlaps_df.count() / overlaps_per_task)
    if num_tasks == 0:
        return labels_df

    merged_df = _label_local_components(overlaps_df, num_tasks, seed=level)
    if num_tasks > 1:
        merged_df = merge_overlapping_sets(merged_df, overlaps_per_task, level + 1)
    joined_df = join_summary(
        labels_df,
        materialize(merged_df.toDF("label", "merged_label"), "merged-sets"),
        ["label"],
    )
    return joined_df.select(
        "member", F.coalesce("merged_label", "label").alias("label")
    )


def _label_local_components(
    overlaps_df: DataFrame, num_tasks: int, seed: int
) -> DataFrame:
    """Partition the edges evenly and label each node with its connected component within the partition.

    Range partitioning on (source, target) co-locates a node's edges but can still split high-degree nodes.
    """

    # Nested so that it is pickled by value and executors do not need the library installed.
    def label_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        edges_pdf = pd.concat(pdfs)
        endpoints = edges_pdf[["source", "target"]].to_numpy().ravel()
        hashes = edges_pdf[["source_draw", "target_draw"]].to_numpy().ravel()
        # Index nodes in hash order, so each component's lowest index is a random representative.
        nodes = pd.Index(pd.unique(endpoints[np.argsort(hashes)]))
        source, target = nodes.get_indexer(endpoints).reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[source] != root[target]).any():
            # Union-find: link each edge's higher root to its lower root, then apply path compression.
            low, high = np.sort([root[source], root[target]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"member": nodes, "label": nodes[root]})

    edges_df = overlaps_df.toDF("source", "target")
    return (
        edges_df.union(edges_df.select("target", "source"))
        .repartitionByRange(num_tasks, "source", "target")
        .withColumns(
            {
                f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("source", "target")
            }
        )
        .mapInPandas(label_nodes, "member long, label long")
    )
