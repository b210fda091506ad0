"""Test multi-index probe order, near-duplicate recall and the cosine similarity threshold."""

import math

import numpy as np
import pyarrow as pa
import pytest

from policyframe.llm.embeddings import measure_recall, find_near_duplicate_vectors
from policyframe.llm.multi_index import MultiIndex
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import find_connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def table(spark, rows):
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return df.selectExpr("*", "0 AS scope", "0 AS member", "0 AS n_links", "0 AS kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency(vectors, labels):
    return (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def make_embedding_rows(vectors, labels):
    return zip(range(len(labels)), vectors.tolist(), labels.tolist())


def test_nearest_cells_are_sorted_by_ascending_distance():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 7)))
    index = MultiIndex.fit(vectors, side=5)
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    cells_by_distance = (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    )
    for n_probes in (1, 3, 25, 99):
        assert (
            index.nearest_cells(vectors, n_probes) == cells_by_distance[:, :n_probes]
        ).all()


def test_recalls_pairs_just_above_threshold_and_excludes_pairs_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    vectors = np.concatenate(
        [
            base_vectors,
            5 * rotate_vectors(base_vectors, 0.9301, rng),
            rotate_vectors(base_vectors, 0.9299, rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    embeddings_df = table(spark, make_embedding_rows(vectors, labels))
    result_df = find_near_duplicate_vectors(embeddings_df)

    n_links = np.array(sorted(collect_rows(result_df)))[:, 1]
    expected = reference_adjacency(vectors, labels).sum(axis=1)
    assert (n_links <= expected).all() and n_links.sum() >= 0.95 * expected.sum()
    assert measure_recall(embeddings_df, result_df, one_in=5) == pytest.approx(
        n_links[::5].sum() / expected[::5].sum()
    )


def test_finds_pairs_of_each_dimension_when_leading_components_differ(spark):
    rng = np.random.default_rng(3)

    def make_pairs(count, dim):
        head, tail = (
            l2_normalize(rng.normal(size=(count, size))) for size in (8, dim - 8)
        )
        return np.r_[np.c_[0.18 * head, tail], np.c_[-0.18 * head, tail]]

    most_common = l2_normalize(rng.normal(size=(2000, 8)))
    frequent = make_pairs(700, 40)
    rare = make_pairs(50, 48)
    vectors = [
        vector for group in (most_common, frequent, rare) for vector in group.tolist()
    ]
    rows = [
        (vec_id, vectors[vec_id], 0)
        for vec_id in rng.permutation(len(vectors)).tolist()
    ]
    n_links = np.array(
        sorted(collect_rows(find_near_duplicate_vectors(table(spark, rows))))
    )[:, 1]

    n_links_by_dim = np.split(n_links, np.cumsum([len(most_common), len(frequent)]))
    for group, actual, min_recall in zip(
        (most_common, frequent, rare), n_links_by_dim, (0.95, 0.95, 1)
    ):
        expected = reference_adjacency(group, np.zeros(len(group))).sum(axis=1)
        assert (
            actual <= expected
        ).all() and actual.sum() >= min_recall * expected.sum() > 0


def test_tiling_large_duplicate_cluster_preserves_all_links(at_scale):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 24)))
    angles = np.arange(8)[:, None] * 0.3
    chain = np.c_[np.cos(angles), np.sin(angles), np.zeros((8, 22))]
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[[0] * 80],
            rotate_vectors(base_vectors[[0] * 120], 0.9999, rng),
            chain,
        ]
    )
    labels = (np.arange(len(vectors)) % 50 == 20).astype(int)
    result_df = find_near_duplicate_vectors(
        table(at_scale, make_embedding_rows(vectors, labels)),
        target_recall=1.0,
        tile_rows=16,
    )

    adjacency = reference_adjacency(vectors, labels)
    components = find_connected_components(
        range(len(labels)), lambda i, j: adjacency[i, j]
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), min(component), vec_id == min(component))
        for component in components
        for vec_id in component
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_isolates_invalid_vectors_and_links_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1.0], 1),
        *[(31, [1.0, 0.0], 1)] * 2,
        (None, [1e-300, 0.0], 1),
    ]
    rows += [(40, [1.0, 0.0, 0.0], 1), (41, [1.0, 0.0, 0.1], 1), (None, None, None)]
    linked = [
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
        (None, 3, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(table(spark, rows))),
        [*singletons, *linked, (None, 0, None, False)],
    )
