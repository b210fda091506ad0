"""Arrow and NumPy helpers for batch processing on executors."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from policyframe.llm.documents import sanitized_text

# Intermediate arrays are tens of times larger than the input text, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 20
SPACE = ord(" ")


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing it chunks of complete, non-null texts."""

    @F.arrow_udf(result_type)
    def from_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return from_text(sanitized_text())


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` bytes each, without splitting any text.

    Releases unused Arrow memory after each chunk; the pool would otherwise retain its peak for the worker's lifetime.
    """
    for chunk in chunk_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts as lowercase code points, replacing everything except letters and marks with spaces.

    Returns ``(code_points, bounds)``, where text ``i`` lies between the spaces at ``bounds[i]`` and ``bounds[i + 1]``.
    """
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.full(unique_code_points[-1] + 1, SPACE, "<u4")
    for character in map(chr, unique_code_points):
        if unicodedata.category(character)[0] in "LM":
            lookup_table[ord(character)] = ord(character.lower()[0])
    return lookup_table.take(code_points), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )
