"""Document keys, and helpers for joining operator results back to documents.

Operators work on narrow tables of hashes and positions. The document text is only joined in at the last step, so
it is shuffled at most once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.joins import join_aggregates

# The hash distinguishes different texts with duplicate or null IDs.
DOCUMENT_KEY = ("doc_id", "text_hash")


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY`` for a document."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing the unique column ``key``, independently of partitioning."""
    sample_hash = F.xxhash64(F.lit("sample"), key)
    # Prefilter so that each task does not send a full ``max_rows`` rows to the global limit.
    return (
        df.filter(F.pmod(sample_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``keys``, keeping all columns."""
    return _join_findings(docs, keys.select(*DOCUMENT_KEY).distinct(), "anti").select(
        "document.*"
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOCUMENT_KEY`` in ``keys``, keeping all columns."""
    return (
        _join_findings(docs, keys.select(*DOCUMENT_KEY).distinct(), "semi")
        .dropDuplicates(list(DOCUMENT_KEY))
        .select("document.*")
    )


def rewrite_texts(
    docs: DataFrame,
    edits: DataFrame,
    apply_edits: Callable[[Column, Column], Column],
    tally: str,
) -> DataFrame:
    """Return all documents, setting the text to ``apply_edits(text, edits)`` where the key has an ``edits`` array.

    The column named by ``tally`` is added or overwritten with each document's edit count.
    """
    text = F.col("document.text")
    edits_col = F.col("edits")
    rewritten = F.when(edits_col.isNull(), text).otherwise(apply_edits(text, edits_col))
    edit_count = F.coalesce(F.array_size(edits_col), F.lit(0)).cast("long")
    document = (
        F.col("document").withField("text", rewritten).withField(tally, edit_count)
    )
    return (
        _join_findings(docs, edits, "left")
        .select(document.alias("document"))
        .select("document.*")
    )


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join the documents, each wrapped in the struct ``document``, to a table with one row per key.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text, and
    adaptive query execution splits partitions skewed by heavily duplicated rows.
    """
    wrapped = docs.select(F.struct("*").alias("document"), *key_columns())
    return join_aggregates(wrapped, findings.hint("shuffle_hash"), DOCUMENT_KEY, how)
