"""Find near-duplicate vectors with an inverted multi-index and verify them by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell and probes the nearby
cells. Cells are shuffled in strips (contiguous groups within one grid row), so a vector is sent to a strip once no
matter how many of its cells it probes. Each vector dimension has its own index, unless it is too rare to need one.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.batches import chunk_by_weight
from policyframe.llm.documents import bounded_sample
from policyframe.llm.linking import (
    TILE_ROWS,
    union_roots,
    assign_component_ids,
    split_skewed_cells,
)
from policyframe.llm.multi_index import MultiIndex
from policyframe.operators.joins import join_summary
from policyframe.sources.schemas import empty_table
from policyframe.workspace import materialize

THRESHOLD = 0.93

_VECTORS_PER_CELL = 32
_SAMPLES_PER_CENTROID = 16
_CELLS_PER_GROUP = 32
_MIN_VECTORS_FOR_INDEX = 1024
_ELEMENTS_PER_BATCH = 1 << 20
_CONTENT_HASH_COLUMNS = ("content_high", "content_low")
_LINKS_SCHEMA = "member long, label long, links long"

_log = logging.getLogger(__name__)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = 0.98,
    max_sample: int = 32_768,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per (``vec_id``, ``embedding``, ``label``) row.

    Vectors with the same label and dimension are linked if they form a candidate pair and their cosine similarity, in
    double precision, is at least ``threshold``. The search probes enough cells to reach ``target_recall`` for pairs at
    exactly that similarity; closer pairs are missed less often, and identical ones never. Codebooks are fitted on at
    most ``max_sample`` vectors per dimension, and all vectors are indexed; those of a rare dimension are compared by
    brute force within their label and dimension. ``component_id`` is the minimum ``vec_id`` in the connected
    component, and that row is marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. Duplicate rows link to each other. A null ``vec_id`` is never chosen as a component ID and is not kept.
    """
    if not 0 < threshold < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            f"Need a threshold and a recall between 0 and 1, not {threshold} and {target_recall}."
        )
    hashed = _with_scope_and_hash(embeddings)
    by_content = hashed.dropna(subset=_CONTENT_HASH_COLUMNS).groupBy(
        *_CONTENT_HASH_COLUMNS, "scope", "embedding"
    )
    distinct = by_content.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    # Materialize the member IDs before any shuffle uses them, so a task retry cannot change them.
    distinct = materialize(
        distinct.withColumn("member", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    links = materialize(
        _search_neighbors(distinct, threshold, target_recall, max_sample, tile_rows),
        "vector-links",
    )
    degrees = links.groupBy("member").agg(F.sum("links").alias("links"))
    members = distinct.drop("scope", "embedding").join(degrees, "member", "left")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    components = materialize(
        assign_component_ids(members, links).select(
            *_CONTENT_HASH_COLUMNS, n_links, "component_id"
        ),
        "vector-groups",
    )

    component_id = F.coalesce("component_id", "vec_id")
    return join_summary(
        hashed.select("vec_id", *_CONTENT_HASH_COLUMNS),
        components,
        _CONTENT_HASH_COLUMNS,
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = THRESHOLD,
    one_in: int = 50,
) -> float:
    """Estimate the recall of ``results`` from ``find_near_duplicate_vectors``. Return 1 if there are no true links.

    Every row whose ``vec_id`` is divisible by ``one_in`` is compared, in blocks, with all rows of its label.
    """
    is_query = F.col("vec_id") % one_in == 0
    rows = (
        _with_scope_and_hash(embeddings)
        .dropna(subset=_CONTENT_HASH_COLUMNS)
        .withColumn("member", F.xxhash64("vec_id", *_CONTENT_HASH_COLUMNS))
    )
    rows = rows.select("vec_id", "embedding", "member", F.col("scope").alias("cell"))
    queries = rows.filter(is_query).withColumn("resident", F.lit(True))
    tiles = split_skewed_cells(queries.union(rows.withColumn("resident", F.lit(False))))

    def count_pairs(tile: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(tile["embedding"].combine_chunks())
        query_mask = tile["resident"].to_numpy()
        pairs = _find_similar_pairs(
            vectors, np.flatnonzero(~query_mask), np.flatnonzero(query_mask), threshold
        )
        return pa.table({"pairs": [sum(len(left) for left, _ in pairs)]})

    (n_pairs,) = (
        tiles.groupBy("cell", "tile")
        .applyInArrow(count_pairs, "pairs long")
        .agg(F.sum("pairs"))
        .first()
    )
    (found_links,) = results.filter(is_query).agg(F.sum("n_links")).first()
    true_links = (n_pairs or 0) - queries.count()
    return found_links / true_links if true_links else 1.0


def _with_scope_and_hash(embeddings: DataFrame) -> DataFrame:
    """Add a ``scope`` blocking key (label, dimension) and a 128-bit hash of label and vector, null for invalid rows."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
    hash_cols = [
        F.when(is_valid, F.xxhash64(F.lit(name), "label", vector)).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    ]
    return embeddings.select(
        "vec_id", vector, F.xxhash64("label", F.size(vector)).alias("scope"), *hash_cols
    )


def _search_neighbors(
    distinct: DataFrame,
    threshold: float,
    recall: float,
    max_sample: int,
    tile_rows: int,
) -> DataFrame:
    """Return each tile's linked members with their component ``label`` and link count within that tile."""
    indexes = _fit_indexes(distinct, threshold, recall, max_sample)
    if not indexes:
        return empty_table(distinct.sparkSession, _LINKS_SCHEMA)

    @F.arrow_udf("array<struct<strip: long, cells: long, resident: boolean>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        chunks = []
        for dim in np.unique(dims).tolist():
            # Fall back to a single-cell grid, which compares all pairs of vectors within a scope.
            index, n_probes = indexes.get(dim) or (
                MultiIndex.fit(np.zeros((1, dim)), side=1),
                1,
            )
            rows = np.flatnonzero(dims == dim)
            batches = chunk_by_weight(
                np.full(len(rows), index.dimension + n_probes), _ELEMENTS_PER_BATCH
            )
            chunks += [
                _assign_probe_cells(vectors.take(rows[batch]), index, n_probes)
                for batch in batches
            ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    routed = distinct.select("member", "content_high", "copies", "embedding", "scope")
    routed = materialize(
        routed.withColumn("stops", assign_cells("embedding")), "vector-itineraries"
    )
    assignments = routed.select("*", F.inline("stops")).withColumn(
        "cell", F.xxhash64("scope", "strip")
    )
    tiles = split_skewed_cells(assignments.drop("stops", "strip"), tile_rows)

    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    return tiles.groupBy("scope", "cell", "tile").applyInArrow(link, _LINKS_SCHEMA)


def _fit_indexes(
    distinct: DataFrame, threshold: float, recall: float, max_sample: int
) -> dict[int, tuple[MultiIndex, int]]:
    """Fit an index and choose its probe count for the most common dimension, and for any other with large scopes."""
    scope_counts = distinct.groupBy(
        "scope", F.size("embedding").alias("length")
    ).count()
    dim_stats = scope_counts.groupBy("length").agg(
        F.sum("count").alias("vectors"), F.sum(F.col("count") ** 2).alias("pairs")
    )
    indexes = {}
    for dim, n_vectors, n_pairs in sorted(
        dim_stats.collect(), key=lambda row: (-row.vectors, row.length)
    ):
        if indexes and n_pairs / n_vectors < _MIN_VECTORS_FOR_INDEX:
            continue
        # Size the grid for the average vector's scope, since vectors are only compared within a scope.
        side = math.ceil(math.sqrt(n_pairs / n_vectors / _VECTORS_PER_CELL))
        same_dim = distinct.filter(F.size("embedding") == dim).select(
            "content_high", "embedding"
        )
        sampled_rows = bounded_sample(same_dim, "content_high", max_sample)
        sample = _normalize_vectors(
            sampled_rows.toArrow()["embedding"].combine_chunks()
        )
        index = MultiIndex.fit(
            sample, min(side, math.ceil(len(sample) / _SAMPLES_PER_CENTROID))
        )
        n_probes = index.probes_for_recall(sample, threshold, recall)
        _log.info(
            "Each vector of length %d visits %d of %d cells",
            dim,
            n_probes,
            index.side**2,
        )
        indexes[dim] = index, n_probes
    return indexes


def _assign_probe_cells(
    vectors: pa.Array, index: MultiIndex, n_probes: int
) -> pa.Array:
    """Return the strip each vector is indexed in and the strips it probes, each with a ``cells`` bitmask."""
    probed = index.nearest_cells(_normalize_vectors(vectors), n_probes)
    row, column = np.divmod(np.c_[probed[:, 0], np.sort(probed, axis=1)], index.side)
    strip = row * index.side + column // _CELLS_PER_GROUP
    bit = 1 << column % _CELLS_PER_GROUP

    is_group_start = np.ones(strip.shape, bool)
    is_group_start[:, 2:] = strip[:, 2:] != strip[:, 1:-1]
    starts = np.flatnonzero(is_group_start)
    fields = [
        strip.ravel()[starts],
        np.bitwise_or.reduceat(bit.ravel(), starts),
        starts % strip.shape[1] == 0,
    ]
    offsets = np.r_[0, np.cumsum(is_group_start.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["strip", "cells", "resident"])
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's probe and indexed rows. The probe row must have the lower hash, so no pair counts twice."""
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    members, hashes, copies, cell_masks, is_indexed = (
        tile[name].to_numpy()
        for name in ("member", "content_high", "copies", "cells", "resident")
    )
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for cell_bit in np.unique(cell_masks[is_indexed]):
        in_cell = cell_masks & cell_bit != 0
        probe_rows = np.flatnonzero(in_cell & ~is_indexed)
        indexed_rows = np.flatnonzero(in_cell & is_indexed)
        for left, right in _find_similar_pairs(
            vectors, probe_rows, indexed_rows, threshold
        ):
            is_ordered = hashes[left] < hashes[right]
            left, right = left[is_ordered], right[is_ordered]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_roots(roots, left, right)
    has_links = degrees > 0
    return pa.table(
        {
            "member": members[has_links],
            "label": members[roots[has_links]],
            "links": degrees[has_links],
        }
    )


def _find_similar_pairs(
    vectors: np.ndarray,
    probe_rows: np.ndarray,
    indexed_rows: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, indexed) row pairs with a cosine similarity of at least ``threshold``."""
    indexed_matrix = vectors[indexed_rows].T
    for batch in np.array_split(
        probe_rows, 1 + len(probe_rows) * len(indexed_rows) // _ELEMENTS_PER_BATCH
    ):
        left, right = np.nonzero(vectors[batch] @ indexed_matrix >= threshold)
        yield batch[left], indexed_rows[right]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as a matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring very large or small elements.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
