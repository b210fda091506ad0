"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and words repeat heavily in a corpus. Texts are therefore split
into spans at those boundaries, and only spans missing from the worker's cache are sent to the library. The ids are
identical to those from encoding the whole text, which is the fallback for all other tokenizer types.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from policyframe.llm.batches import iter_text_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_SPANS_PER_CALL = 512
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]*$"

# Byte-level vocabularies map visible bytes to their Latin-1 characters and the rest, in order, to U+0100 onward.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = [
    chr(256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
]


def default_tokenizer_file() -> str:
    """Return the path to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class DocumentEncoder:
    """Tokenizes documents on executors. The tokenizer file is read once and broadcast, so only the driver needs it."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, flattened token ids and end offsets for each chunk of (``doc_id``, ``text``) rows.

        The only special token added is ``end_id``, which is appended to every document.
        """
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, ends = self._tokenizer().encode(batch["text"][chunk])
                yield batch["doc_id"][chunk], np.insert(
                    ids, ends, self._end_id
                ), ends + np.arange(1, len(ends) + 1)

    def _tokenizer(self) -> "RememberingTokenizer":
        """Return the worker's tokenizer, caching it in the broadcast value so it is reused across tasks."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = RememberingTokenizer(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["tokenizer"]


class RememberingTokenizer:
    """A tokenizer with a size-bounded cache of token ids per text span. Entries are never evicted."""

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = _CACHE_BYTES) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._room = cache_bytes
        self._by_stretch = _is_plain_byte_level_bpe(tokenizer)
        self._stretches = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the end offset of each text."""
        if not self._by_stretch:
            encoded = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            id_lists = pa.array(encoded, self._ids.type)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
        spans, ends = _split_at_word_boundaries(texts)
        dict_encoded = spans.dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[ends]

    def _recall(self, unique_spans: pa.Array) -> pa.ListArray:
        """Return token ids per span, encoding cache misses. Hashes the input, as it is smaller than the cache."""
        input_indices = (
            pc.index_in(self._stretches, unique_spans).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        positions = np.full(len(unique_spans), -1)
        positions[input_indices[hits]] = hits

        misses = np.flatnonzero(positions < 0)
        is_word = pc.match_substring_regex(
            unique_spans.take(misses), _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = unique_spans.take(misses[is_word])
        non_words = unique_spans.take(misses[~is_word])
        positions[np.r_[misses[is_word], misses[~is_word]]] = len(
            self._ids
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._merge_words(words),
                *self._encode_apart(non_words.to_pylist()),
            ]
        )
        if self._stretches.nbytes + self._ids.nbytes < self._room:
            self._stretches, self._ids = (
                pa.concat_arrays([self._stretches, words, non_words]),
                ids,
            )
        return ids.take(positions)

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        """Encode single words directly with the BPE model. They need no pre-tokenization, so this is much faster."""
        byte_level_text = (
            "\n".join(words.to_pylist())
            .encode()
            .decode("latin-1")
            .translate(_BYTE_ALPHABET)
        )
        tokenize = self._tokenizer.model.tokenize
        separator = _BYTE_ALPHABET[ord("\n")]
        ids = [
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split(separator)
            if word
        ]
        return pa.array(ids, self._ids.type)

    def _encode_apart(self, spans: list[str]) -> Iterator[pa.ListArray]:
        for start in range(0, len(spans), _SPANS_PER_CALL):
            batch = spans[start : start + _SPANS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            ).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE, whose ids are unaffected by ``_split_at_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.match(_SINGLE_WORD_PATTERN, token.content) for token in added_tokens
        )
        and all(
            len(_split_at_word_boundaries(pa.array([token.content]))[0]) == 1
            for token in added_tokens
        )
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of spans and return it with the end offset of each text.

    Splits occur where the byte-level regex starts a new word regardless of context: between a visible ASCII
    character and a space, and between a Latin letter and a space, line feed, comma or full stop.
    """
    texts = texts.cast(pa.string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = texts.buffers()[2][bounds[0] : bounds[-1]]
    data = np.frombuffer(content, np.uint8)
    bounds = bounds - bounds[0]

    is_space = data == ord(" ")
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_delimiter = (
        is_space | (data == ord("\n")) | (data == ord(",")) | (data == ord("."))
    )
    lowered = data | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    # In UTF-8, 0xC3 is the lead byte of the Latin-1 accented letters, but also of the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowered[1:] != "÷".encode()[1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & is_visible[:-1] | is_delimiter[1:] & is_letter[:-1]
    )
    is_boundary[bounds] = True

    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), content
    )
    return spans, np.searchsorted(offsets, bounds[1:])
