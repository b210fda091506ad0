"""Test that sequence packing keeps each token exactly once, follows harmonic size classes and adds little padding."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from policyframe.llm.packing import (
    Piece,
    fill_bins,
    pack_documents,
    piece_lengths,
    unpack_pieces,
)
from policyframe.llm.tokenizing import default_tokenizer_file
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_corpus_df, make_docs, generate_text

DOCS = [
    *make_docs(generate_text(seed, seed % 200) for seed in range(400)),
    *EDGE_CASE_DOCS,
]


def pack_test_docs(docs_df):
    return pack_documents(
        docs_df, default_tokenizer_file(), end_id=1, capacity=256, max_slack=4, pad_id=7
    )


def test_every_token_appears_in_exactly_one_piece(spark, plain_ids):
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in unpack_pieces(
            pack_test_docs(make_corpus_df(spark, DOCS))
        ).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc.doc_id, [*plain_ids(doc.text), 1]) for doc in DOCS]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )


def test_sequences_are_contiguous_with_low_padding_overhead(spark):
    sequences = pack_test_docs(make_corpus_df(spark, DOCS[:400])).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, n_tokens, input_ids, pieces in sequences:
        boundaries = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [
            *(piece.offset for piece in pieces),
            n_tokens,
        ] == boundaries and n_tokens <= 256
        padding = np.frombuffer(input_ids, "<u4")[n_tokens:].tolist()
        assert padding == (
            [] if n_tokens in (1, 2, 4, 8, 16, 32, 64, 128) else [7] * (256 - n_tokens)
        )
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 256 * len(
        sequences
    )


def test_packing_avoids_shuffle_and_ignores_row_order_within_partition(spark):
    rows = [doc[:2] for doc in DOCS[:50]]
    forward_df, reversed_df = (
        pack_test_docs(
            spark.createDataFrame(input_rows, ["doc_id", "text"]).coalesce(1)
        )
        for input_rows in (rows, rows[::-1])
    )
    assert "Exchange" not in get_physical_plan(forward_df) and collect_rows(
        forward_df
    ) == collect_rows(reversed_df)


def test_class_k_bin_closes_at_k_pieces():
    lengths = [7] * 3 + [5, 6] * 4 + [4] * 6 + [3] * 8 + [1] * 12
    random.Random(0).shuffle(lengths)
    pieces = [Piece(0, 0, length, length, b"") for length in [*lengths, 5, 4, 3, 3]]
    *closed_bins, first_leftover, second_leftover = (
        [piece.length for piece in bin_pieces] for bin_pieces in fill_bins(pieces, 12)
    )
    assert all(
        {12 // length for length in bin_lengths} == {len(bin_lengths)}
        for bin_lengths in closed_bins
    )
    assert sorted(sum(closed_bins, [])) == sorted(lengths) and (
        first_leftover,
        second_leftover,
    ) == ([5, 4, 3], [3])


@pytest.mark.parametrize("max_slack", [0, 32, 2048])
def test_piece_lengths_are_within_max_slack_of_slot_size(max_slack):
    for n_tokens in range(1, 5000):
        lengths = list(piece_lengths(n_tokens, 2048, max_slack))
        assert sum(lengths) == n_tokens
        assert all(2048 // (2048 // length) - length <= max_slack for length in lengths)
    assert list(piece_lengths(5596, 2048, max_slack))[:3] == [
        2048,
        2048,
        1500 if max_slack == 2048 else 1024,
    ]
