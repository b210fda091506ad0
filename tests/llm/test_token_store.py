"""Tests that token IDs match the reference tokenizer, round-trip through the store and support random access."""

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from policyframe.llm.addressable_codes import CHUNK_WIDTHS, CodeReader, encode
from policyframe.llm.token_store import (
    read_documents,
    read_tokens_at,
    write_token_store,
)
from policyframe.llm.tokenizing import RememberingTokenizer, default_tokenizer_file
from tests.building import make_df_from_columns
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, make_corpus_df, generate_text

DOCS = [*(Doc(i * 37 % 101, generate_text(i, i)) for i in range(101)), *EDGE_CASE_DOCS]


def make_code_reader(encoded, read_sizes=None):
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return CodeReader(read_at)


@pytest.mark.parametrize(
    ("vocabulary", "memory"),
    [
        ("byte_bpe_50k.json", 10**7),
        ("byte_bpe_50k.json", 100),
        ("word_bpe_49k.json", 10**7),
    ],
)
def test_cached_tokenization_matches_full_text_tokenization(vocabulary, memory):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    caching_tokenizer = RememberingTokenizer(tokenizer, memory)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r..,,'!_{@a7Zéß×÷\x00\x7f\x85\xa0　日́\U0001f600",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for batch_size in (1, 400, 400, 400):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(40)))
                for _ in range(batch_size - 1)
            ),
        ]
        token_ids, end_offsets = caching_tokenizer.encode(
            pa.array(["skipped", *texts])[1:]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets)
        ] == [*expected, []]


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8,) * 4, (1, 2, 4, 8, 1, 8, 8)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_encoded_values_round_trip_by_index_and_range(widths, count):
    rng = random.Random(count)
    values = [
        rng.choice([0, 255, 256, 2**32 - 1, rng.getrandbits(rng.randint(1, 32))])
        for _ in range(count)
    ]
    reader = make_code_reader(encode(np.array(values, np.uint32), widths))
    assert (
        [reader[index] for index in range(len(reader))]
        == reader.values(0, count).tolist()
        == values
    )
    for _ in range(20):
        start, stop = sorted(rng.choices(range(count + 1), k=2))
        assert reader.values(start, stop).tolist() == values[start:stop]
    with pytest.raises(IndexError):
        reader[count]


def test_point_lookup_reads_few_bytes_and_small_values_encode_compactly():
    values = np.random.default_rng(0).geometric(0.002, 1_000_000).astype(np.uint32)
    values[-7], read_sizes = 50_000, []
    encoded = encode(values)
    assert make_code_reader(encoded, read_sizes)[len(values) - 7] == 50_000
    assert sum(read_sizes) < 256 and len(encoded) < 1.6 * len(values)


def test_rejects_chunk_widths_not_summing_to_32_bits():
    with pytest.raises(ValueError, match="add up to 32"):
        encode(np.array([1], np.uint32), (8, 8))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store with several files, each containing several segments, and return its path."""
    session = spark.newSession()
    store_dir = tmp_path_factory.mktemp("tokens") / "the store"
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    write_token_store(
        make_corpus_df(session, DOCS),
        str(store_dir),
        default_tokenizer_file(),
        end_id=2,
    )
    # Simulate a truncated file left by a task that failed mid-write.
    (store_dir / "codes" / "0000001-lost.dac").write_bytes(b"PFTOKS01 cut short")
    return store_dir


@pytest.fixture(scope="module")
def stored(spark, store):
    rows = collect_rows(read_documents(spark, str(store)).orderBy("start"))
    return [
        (*metadata, tuple(np.frombuffer(token_bytes, "<u4").tolist()))
        for *metadata, token_bytes in rows
    ]


def test_documents_round_trip_in_doc_id_order(store, stored, plain_ids):
    doc_ids, starts, lengths, token_ids = zip(*stored)
    assert_same_rows(
        zip(doc_ids, token_ids),
        [(doc.doc_id, (*plain_ids(doc.text), 2)) for doc in DOCS],
    )
    assert list(doc_ids) == [
        *sorted(doc.doc_id for doc in DOCS if doc.doc_id is not None),
        None,
        None,
    ]
    assert lengths == tuple(map(len, token_ids)) and starts == tuple(
        accumulate(lengths[:-1], initial=0)
    )
    assert len(list(store.glob("codes/*.dac"))) > 4


def test_reads_tokens_by_position(spark, store, stored):
    all_tokens = [token for *_, token_ids in stored for token in token_ids]
    valid_positions = [
        *(start for _, start, _, _ in stored),
        *range(0, len(all_tokens), 997),
        len(all_tokens) - 1,
    ]
    tokens_df = read_tokens_at(
        make_df_from_columns(
            spark, position=[*valid_positions, None, -1, len(all_tokens)]
        ),
        str(store),
    )
    assert_same_rows(
        collect_rows(tokens_df),
        [(position, all_tokens[position]) for position in valid_positions],
    )


def test_existing_store_is_not_overwritten(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_corpus_df(spark, DOCS), str(store), default_tokenizer_file(), end_id=2
        )
