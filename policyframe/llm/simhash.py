"""Near-duplicate detection with SimHash, bucketing fingerprints by the anchors (codewords) of a covering code."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.llm.batches import chunk_by_weight, apply_text_udf
from policyframe.llm.covering import (
    FINGERPRINT_BITS,
    Block,
    choose_optimal_blocks,
    split_into_blocks,
)
from policyframe.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    select_one_per_key,
    exclude_by_keys,
)
from policyframe.llm.linking import (
    TILE_ROWS,
    union_roots,
    assign_component_ids,
    split_skewed_cells,
)
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
_COMPARISONS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` (a long), ``group`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. The search is exact, so no link is missed.

    Null or blank text has fingerprint zero, which is linked like any other. Duplicate rows are preserved.
    Null ids are ignored when choosing ``component_id``, so it is null only if every member's ``doc_id`` is null.
    ``group`` is one of the component's fingerprints, and identifies the component even if ids are not unique.
    """
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(*key_columns(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``group`` and ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``n_blocks`` and ``tile_rows`` only affect performance. By default, the lowest-cost block layout is used.
    """
    distinct = fingerprints.groupBy(F.col("fingerprint").alias("member")).agg(
        F.min("doc_id").alias("first_id")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    blocks = (
        split_into_blocks(max_distance, n_blocks)
        if n_blocks
        else choose_optimal_blocks(max_distance, distinct.count())
    )
    spanning_forest = (
        split_skewed_cells(_assign_anchors(distinct, blocks), tile_rows)
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile", F.desc("resident"))
        .mapInArrow(
            partial(_link_at_anchors, max_distance=max_distance),
            "member long, label long",
        )
    )
    groups = assign_component_ids(distinct, spanning_forest).select(
        F.col("member").alias("fingerprint"), "group", "component_id"
    )
    return join_summary(
        fingerprints, materialize(groups, "fingerprint-groups"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash. If that row has exact
    duplicates, only one copy is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    members = materialize(
        groups.groupBy("group", *DOCUMENT_KEY).agg(F.count("*").alias("repeats")),
        "group-members",
    )

    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)
    leaders = members.groupBy("group").agg(
        F.min(sort_key).alias("leader"), F.sum("repeats").alias("size")
    )
    duplicates = join_summary(
        members,
        materialize(leaders.filter("size > 1"), "group-leaders"),
        ["group"],
        "inner",
    )
    is_leader = sort_key.eqNullSafe(F.col("leader"))
    is_repeated = F.col("repeats") > 1

    unique_docs = exclude_by_keys(docs, duplicates.filter(~is_leader | is_repeated))
    repeated_leaders = duplicates.filter(is_leader & is_repeated)
    return (
        unique_docs
        if repeated_leaders.isEmpty()
        else unique_docs.union(select_one_per_key(docs, repeated_leaders))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint, setting each bit that is set in more than half of the shingle hashes.

    Because ``text`` is bytes, lowercasing and whitespace splitting only apply to ASCII characters.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _assign_anchors(fingerprints: DataFrame, blocks: list[Block]) -> DataFrame:
    """For each block, index every fingerprint at its home anchor (``resident``) and probe all anchors in range."""
    member, assignments = F.col("member"), []
    for block_idx, block in enumerate(blocks):
        cell = block.bits(member).bitwiseXOR(F.col("flips")) * len(blocks) + block_idx
        for is_indexed, flips in (
            (True, block.flip_to_home(member)),
            (False, F.explode(block.flips_to_anchors(member))),
        ):
            with_flips = fingerprints.select(member, flips.alias("flips"))
            assignments.append(
                with_flips.select(
                    cell.alias("cell"), F.lit(is_indexed).alias("resident"), member
                )
            )
    return reduce(DataFrame.union, assignments)


def _link_at_anchors(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's indexed rows, which must be sorted first, and emit a spanning forest."""
    for batch, tile_starts in _rebatch_by_tile(batches):
        members = batch["member"].to_numpy()
        is_indexed = batch["resident"].to_numpy(zero_copy_only=False)
        probes = np.flatnonzero(~is_indexed)
        tile = np.searchsorted(tile_starts, probes, side="right") - 1
        first_candidate = tile_starts[tile]
        n_candidates = np.add.reduceat(is_indexed, tile_starts, dtype=np.int64)[tile]

        roots = np.arange(len(members))
        for chunk in chunk_by_weight(n_candidates, _COMPARISONS_PER_BATCH):
            counts = n_candidates[chunk]
            probe_idx = np.repeat(probes[chunk], counts)
            candidate_idx = np.arange(len(probe_idx)) + np.repeat(
                first_candidate[chunk] - (np.cumsum(counts) - counts), counts
            )
            distance = np.bitwise_count(
                (members[probe_idx] ^ members[candidate_idx]).view(np.uint64)
            )
            is_match = (distance > 0) & (distance <= max_distance)
            roots = union_roots(roots, probe_idx[is_match], candidate_idx[is_match])

        non_singleton = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"member": members[non_singleton], "label": members[roots[non_singleton]]}
        )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches so that no tile spans two batches, and yield each with its tiles' start offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        cell = rows["cell"].to_numpy()
        tile = rows["tile"].to_numpy()
        tile_starts = np.flatnonzero(
            np.r_[True, (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1])]
        )
        pending = rows[tile_starts[-1] :]
        if len(tile_starts) > 1:
            yield rows[: tile_starts[-1]], tile_starts[:-1]
    if pending is not None:
        yield pending, np.array([0])
