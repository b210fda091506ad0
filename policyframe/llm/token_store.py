"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbors.

A store is a directory. ``codes/`` has one file per write task. In file name order, these hold the documents sorted
by ascending ``doc_id``. Each file is a series of segments of a few megabytes, with this little-endian layout:

    the 8-byte magic ``PFTOKS01``, then the document count n as a 64-bit integer
    n document ids, then the documents' n token end offsets, as 64-bit integers
    an n-byte null mask, set to 1 where the document id is null
    the tokens as directly addressable codes

``segments/`` is a Parquet index of each segment's location and token range. It is written last and lists only files
from successful tasks, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.llm.addressable_codes import (
    CHUNK_WIDTHS,
    CodeReader,
    check_widths,
    encode,
)
from policyframe.llm.documents import sanitized_text
from policyframe.llm.tokenizing import DocumentEncoder
from policyframe.operators.joins import join_lookup
from policyframe.operators.skew import shuffle_partitions
from policyframe.workspace import list_paths, materialize, qualified_uri

MAGIC = b"PFTOKS01"

_INT64_DTYPE = np.dtype("<i8")
_TOKENS_PER_BUCKET = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new store to ``path``, which must be accessible to Arrow.

    Null or empty text is encoded as just ``end_id``. Rows are sorted by ``doc_id`` (nulls last), then by text hash,
    and duplicate rows are all stored. Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    check_widths(widths)
    if list_paths(spark, f"{path}/segments"):
        raise FileExistsError(f"{path} already holds a token store.")

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    # Include the source partition id so that even identical rows can be spread across tasks.
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    encoder = DocumentEncoder(spark, tokenizer_file, end_id)
    write_partition = partial(
        _write_file, uri=qualified_uri(spark, path), encoder=encoder, widths=widths
    )
    written = sorted_docs.mapInArrow(
        write_partition, "part long, file string, offset long, start long, tokens long"
    )
    segments = materialize(written, "token-segments")

    token_counts = dict(segments.groupBy("part").sum("tokens").collect())
    part_offsets = accumulate(
        (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
        initial=0,
    )
    part_start = F.from_json(F.lit(str(list(part_offsets))), "array<long>")[
        F.col("part")
    ]
    segments.withColumn("start", F.col("start") + part_start).drop(
        "part"
    ).write.parquet(f"{path}/segments")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (``<u4`` bytes)."""
    segments = spark.read.parquet(f"{path}/segments").repartition(
        shuffle_partitions(spark)
    )
    read_partition = partial(_read_segments, uri=qualified_uri(spark, path))
    return segments.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each global ``position`` in a store. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    position = F.col("position")
    buckets = F.expr(
        f"sequence(start div {_TOKENS_PER_BUCKET}, (start + tokens - 1) div {_TOKENS_PER_BUCKET})"
    )
    segments = spark.read.parquet(f"{path}/segments").withColumn(
        "bucket", F.explode(buckets)
    )
    requested = positions.select(
        position.cast("long"),
        F.expr(f"position div {_TOKENS_PER_BUCKET}").alias("bucket"),
    )
    matched = join_lookup(requested, segments, ["bucket"], "inner").filter(
        "position BETWEEN start AND start + tokens - 1"
    )
    read_partition = partial(_read_single_tokens, uri=qualified_uri(spark, path))
    return matched.sortWithinPartitions(position).mapInArrow(
        read_partition, "position long, token_id long"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: DocumentEncoder,
    widths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Write this partition's documents to a file unique to the task attempt, and yield the segment metadata."""
    encoded_batches = encoder.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    part = TaskContext.get().partitionId()
    name = f"{part:07d}-{uuid4().hex}.dac"
    segments = []
    start = 0
    filesystem, path = FileSystem.from_uri(uri)
    filesystem.create_dir(f"{path}/codes")
    with filesystem.open_output_stream(f"{path}/codes/{name}") as file:
        for doc_ids, ids, ends in chain([first_batch], encoded_batches):
            segments.append(
                {
                    "part": part,
                    "file": name,
                    "offset": file.tell(),
                    "start": start,
                    "tokens": len(ids),
                }
            )
            doc_table = np.concatenate(
                [[len(ends)], doc_ids.fill_null(0).to_numpy(), ends], dtype=_INT64_DTYPE
            )
            null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
            file.write(b"".join([MAGIC, doc_table, null_mask, encode(ids, widths)]))
            start += len(ids)
    yield pa.RecordBatch.from_pylist(segments)


class _Segment:
    """Reader for one segment of an open token store file."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        header = file.read_at(len(MAGIC) + _INT64_DTYPE.itemsize, offset)
        if not header.startswith(MAGIC):
            raise ValueError(f"No segment of a token store starts at byte {offset}.")
        self._file = file
        self._table_at = offset + len(header)
        self._documents = int.from_bytes(header[len(MAGIC) :], "little")
        self._table_bytes = self._documents * (2 * _INT64_DTYPE.itemsize + 1)
        self.tokens = CodeReader(file.read_at, self._table_at + self._table_bytes)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token end offsets."""
        doc_table = self._file.read_at(self._table_bytes, self._table_at)
        doc_ids, ends = np.frombuffer(
            doc_table, _INT64_DTYPE, 2 * self._documents
        ).reshape(2, -1)
        return (
            pa.array(doc_ids, mask=np.frombuffer(doc_table[-self._documents :], bool)),
            ends,
        )


def _read_segments(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(uri)
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/codes/{row['file']}") as file:
            segment = _Segment(file, row["offset"])
            (doc_ids, ends), ids = segment.documents(), segment.tokens.values(
                0, len(segment.tokens)
            )
        lengths = np.diff(ends, prepend=0)
        token_bytes = pa.array(
            [doc_tokens.tobytes() for doc_tokens in np.split(ids, ends[:-1])],
            pa.binary(),
        )
        starts = row["start"] + ends - lengths
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": token_bytes,
            }
        )


def _read_single_tokens(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(uri)
    for batch in batches:
        ids = []
        for (name, offset), rows in groupby(
            batch.to_pylist(), itemgetter("file", "offset")
        ):
            with filesystem.open_input_file(f"{path}/codes/{name}") as file:
                tokens = _Segment(file, offset).tokens
                ids += [tokens[row["position"] - row["start"]] for row in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(ids, pa.int64())}
        )
