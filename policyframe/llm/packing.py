"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece has size class ``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1`` do not. A sequence of that
class is closed as soon as it has ``k`` pieces. This does not depend on the lengths of other pieces, so each task
packs its own partition with one open sequence per class, and no tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policyframe.llm.documents import sanitized_text
from policyframe.llm.tokenizing import DocumentEncoder

CAPACITY = 2048
MAX_SLACK = 32

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 20
_SEQUENCES_SCHEMA = """
    n_tokens long, input_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class Piece(NamedTuple):
    """A slice of ``length`` token ids, stored as bytes, from ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of up to ``capacity`` tokens.

    Every token is packed exactly once. Each row has a unique ``sequence_id``, ``n_tokens`` (excluding padding),
    ``input_ids`` as ``<u4`` bytes, and its contiguous ``pieces`` (``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``offset``). ``input_ids`` is padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.

    ``max_slack`` is the maximum padding a single piece may cause; see ``piece_lengths``. Setting it to ``capacity``
    avoids splitting any document that fits in a sequence, at the cost of much more padding.

    Null or empty text is encoded as just ``end_id``, and duplicate rows are all packed. The output is deterministic
    for a given partitioning, regardless of row order, so task retries produce the same result.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            f"Need a positive capacity and a slack of zero or more, not {capacity} and {max_slack}."
        )
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(encoder.encode(batches), capacity, max_slack)
        sequences = map(
            partial(_assemble_sequence, capacity=capacity, pad_id=pad_id),
            fill_bins(pieces, capacity),
        )
        while batch_rows := list(
            islice(sequences, max(1, _TOKENS_PER_BATCH // capacity))
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with its ``sequence_id`` and token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    byte_offset, n_bytes = (
        (F.col(name) * _TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    return pieces.withColumn(
        "ids", F.substring("input_ids", byte_offset + 1, n_bytes)
    ).drop("input_ids")


def piece_lengths(n_tokens: int, capacity: int, max_slack: int) -> Iterator[int]:
    """Yield the lengths to split a document into: full sequences first, then pieces that nearly fill their slots.

    If a remainder of size class ``k`` is more than ``max_slack`` short of its slot size, ``capacity // k``, a piece
    that exactly fills a slot of the next class is split off. The same rule then applies to the new remainder.
    """
    while n_tokens:
        size_class = capacity // n_tokens
        within_slack = size_class and capacity // size_class - n_tokens <= max_slack
        length = n_tokens if within_slack else capacity // (size_class + 1)
        yield length
        n_tokens -= length


def fill_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield bins of ``k`` pieces of size class ``k``, then repack any open bins with first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    remaining = sorted(
        (piece for pieces in open_bins.values() for piece in pieces),
        key=lambda piece: -piece.length,
    )
    while remaining:
        current_bin = []
        deferred = []
        free_space = capacity
        for piece in remaining:
            if piece.length <= free_space:
                current_bin.append(piece)
                free_space -= piece.length
            else:
                deferred.append(piece)
        yield current_bin
        remaining = deferred


def _split_documents(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    capacity: int,
    max_slack: int,
) -> Iterator[Piece]:
    for doc_ids, all_ids, ends in encoded_batches:
        for doc_id, ids in zip(
            doc_ids.to_pylist(),
            np.split(all_ids.astype(_TOKEN_ID_DTYPE, copy=False), ends[:-1]),
            strict=True,
        ):
            start = 0
            for length in piece_lengths(len(ids), capacity, max_slack):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    len(ids),
                    ids[start : start + length].tobytes(),
                )
                start += length


def _assemble_sequence(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    return {
        "n_tokens": n_tokens,
        "input_ids": b"".join(piece.ids for piece in pieces)
        + pad_id.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little") * padding,
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ],
    }
