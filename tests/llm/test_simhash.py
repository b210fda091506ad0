"""Tests for SimHash fingerprints and anchor-based grouping against a brute-force, all-pairs reference."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from policyframe.llm import simhash
from policyframe.llm.covering import Block, choose_optimal_blocks, split_into_blocks
from policyframe.llm.linking import split_skewed_cells
from tests.building import make_df_from_columns
from tests.comparing import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    find_connected_components,
    make_corpus_df,
    make_docs,
    generate_text,
    count_occurrences,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_groups(fingerprints, max_distance=4):
    def is_within_distance(left, right):
        return ((left ^ right) % 2**64).bit_count() <= max_distance

    component_ids = {}
    for component in find_connected_components(
        {value for _, value in fingerprints}, is_within_distance
    ):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def test_near_duplicate_groups_match_brute_force_reference(spark):
    base = generate_text(1, 3000)
    texts = [
        base,
        base.upper(),
        base + " added",
        "changed " + base[20:],
        generate_text(2, 3000),
        "a b c d e",
        "É",
        "é",
    ]
    docs = [
        *make_docs(texts),
        Doc(20, f"{LONG_TEXT} {generate_text(3, 70_000)}"),
        *EDGE_CASE_DOCS,
    ]
    actual = count_occurrences(
        simhash.find_near_duplicate_groups(make_corpus_df(spark, docs)),
        "doc_id",
        "fingerprint",
        "component_id",
    )

    assert actual == reference_groups(
        [(doc.doc_id, reference_fingerprint(doc.text)) for doc in docs]
    )
    component_ids = {doc_id: component_id for doc_id, _, component_id in actual}
    assert [component_ids[doc_id] for doc_id in (1, 2, 3, 4, 7, 9002, 9003, 9004)] == [
        0,
        0,
        0,
        4,
        7,
        9001,
        9001,
        9004,
    ]


@pytest.mark.parametrize(
    ("max_distance", "blocks", "tile_rows"), [(4, 2, 8192), (4, 3, 4), (7, None, 8192)]
)
def test_links_exactly_the_pairs_within_max_distance(
    at_scale, max_distance, blocks, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    values = [flip_random_bits(0, rng.randint(0, 3)) for _ in range(60)]
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(3):
            values.append(
                flip_random_bits(values[-1], max_distance + (rng.random() < 0.3))
            )
    fingerprints = list(enumerate(map(signed, values)))
    fingerprints_df = make_df_from_columns(
        at_scale, doc_id=range(len(values)), fingerprint=list(map(signed, values))
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, blocks, tile_rows
    )
    assert count_occurrences(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == reference_groups(fingerprints, max_distance)


def test_block_maps_each_value_to_exactly_the_anchors_within_radius(spark):
    block = Block(shift=0, width=9, threshold=1)
    value = F.col("id")
    rows = collect_rows(
        spark.range(2**9).select(
            value, block.flip_to_home(value), block.flips_to_anchors(value)
        )
    )
    anchors = {bits ^ home_mask for bits, home_mask, _ in rows}
    assert len(anchors) == 2**9 // 8 and all(
        home_mask.bit_count() <= 1 for _, home_mask, _ in rows
    )
    for bits, _, masks in rows:
        assert sorted(bits ^ mask for mask in masks) == [
            anchor for anchor in sorted(anchors) if (anchor ^ bits).bit_count() <= 2
        ]


@pytest.mark.parametrize("max_distance", range(10))
def test_blocks_are_disjoint_and_satisfy_pigeonhole_bound(max_distance):
    for num_blocks in (2, 3, 4):
        blocks = split_into_blocks(max_distance, num_blocks)
        covered_bits = [
            bit
            for block in blocks
            for bit in range(block.shift, block.shift + block.width)
        ]
        assert len(covered_bits) == len(set(covered_bits)) and max(covered_bits) < 64
        assert sum(block.threshold + 1 for block in blocks) == max_distance + 1


def test_large_corpus_uses_wider_blocks():
    assert [
        len(choose_optimal_blocks(4, num_fingerprints))
        for num_fingerprints in (10**6, 10**10)
    ] == [3, 2]


def test_skewed_cell_is_split_into_tiles_covering_each_pair_once(at_scale):
    cells_df = at_scale.range(900).selectExpr(
        "if(id < 600, 0, id) AS cell", "id % 3 = 0 AS resident", "id AS member"
    )
    tiles = split_skewed_cells(cells_df, tile_rows=50).groupBy("cell", "tile")
    agg_exprs = (
        F.collect_list(F.when(F.expr(condition), F.col("member")))
        for condition in ("resident", "NOT resident")
    )
    tiles = [row[2:] for row in collect_rows(tiles.agg(*agg_exprs))]
    assert (
        max(len(residents) + len(non_residents) for residents, non_residents in tiles)
        < 150
    )
    pair_counts = Counter(
        (left, right)
        for residents, non_residents in tiles
        for left in residents
        for right in non_residents
    )
    assert len(pair_counts) == 200 * 400 and set(pair_counts.values()) == {1}


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(at_scale):
    duplicate_text = generate_text(1, 50)
    docs_df = make_corpus_df(
        at_scale,
        [
            *[Doc(5, duplicate_text)] * 40,
            Doc(None, duplicate_text),
            Doc(7, duplicate_text),
            *EDGE_CASE_DOCS,
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [5, 9001, 9004, 9005, 9006, 9006, None, -(2**63), 2**63 - 1]
    assert count_occurrences(deduplicated_df, "doc_id") == Counter(zip(expected_ids))
