"""Find benchmark passages in a corpus with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles with their offsets. A passage that contains ``k`` of a
window's ``n`` shingles must contain one of the ``n - k + 1`` rarest, so only that prefix is joined with the corpus
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).

The corpus is scanned once to count shingle frequencies and again to probe for matches. Neither pass shuffles its text.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    sanitized_text,
    exclude_by_keys,
)
from policyframe.operators.joins import join_lookup, join_summary
from policyframe.workspace import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATED_ONE_IN = 20

# Matches runs of ASCII letters, digits and any non-ASCII characters. Assumes A-Z are already lowercased.
# The JVM matches this many times faster than the equivalent negated character class.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Each row has at most four numeric columns, so this is roughly 150 MB.
BROADCAST_ROWS = 3_000_000


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    contaminated_one_in: int = CONTAMINATED_ONE_IN,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Find the passages that each row of ``docs`` shares with the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. It matches any equal-length
    passage with at least the fraction ``containment`` of its shingles at the same offsets (by default, an exact match).

    The output columns are ``doc_id``, ``text_hash``, ``n_words``, the matches as word ``spans`` (``start``,
    ``length``), the distinct ``item_ids`` as sorted strings, ``n_hit`` for the number of words inside any span, and
    ``contaminated``: true if ``n_hit`` is positive and covers at least one in ``contaminated_one_in`` words.

    Null text has no words, and an item without words has no windows. An item with a null ID can match but is omitted
    from ``item_ids``. Duplicate documents each get an output row, and duplicate items count once.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"Containment is a share above 0 and up to 1, not {containment}."
        )
    windows = materialize(
        _build_windows(benchmark, window_words, containment), "benchmark-windows"
    )
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [SHINGLE_WORDS]
    shingles = _build_document_shingles(docs, widths)

    prefixes = materialize(
        _select_prefix_shingles(windows, shingles, broadcast_rows), "window-prefixes"
    )
    # Split the prefixes into batches if they exceed the broadcast limit. Each batch costs another corpus scan.
    num_batches = max(1, math.ceil(prefixes.count() / broadcast_rows))
    batch_id = F.pmod("window", F.lit(num_batches))
    probed = [
        materialize(
            _probe_prefixes(shingles, prefixes.filter(batch_id == i)), "candidates"
        )
        for i in range(num_batches)
    ]

    candidates = reduce(DataFrame.union, probed).filter(F.isnotnull("window"))
    verified = join_lookup(
        candidates, windows.drop("length"), ["window"], "inner"
    ).filter(_meets_containment_threshold())
    span = F.struct("start", F.size("passage").alias("length"))
    hits = verified.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    documents = probed[0].filter(F.isnull("window")).select(*DOCUMENT_KEY, "n_words")
    report = join_summary(documents, materialize(hits, "benchmark-hits"), DOCUMENT_KEY)
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    hit_positions = F.flatten(
        F.transform(
            "spans", lambda span: F.sequence(span.start, span.start + span.length - 1)
        )
    )
    n_hit = F.col("n_hit")
    report = report.withColumn(
        "n_hit", F.size(F.array_distinct(hit_positions)).cast("long")
    )
    return report.withColumn(
        "contaminated", (n_hit > 0) & (n_hit * contaminated_one_in >= F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlap`` flags as contaminated under ``options``, keeping all columns."""
    return exclude_by_keys(
        docs, find_benchmark_overlap(docs, benchmark, **options).filter("contaminated")
    )


def _build_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Build each item's distinct windows, with the shingle ``width`` and the ``required`` number of shingle matches."""
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    windows = exploded.select(
        "item_id", F.slice("words", F.col("start"), window_words).alias("words")
    ).distinct()

    length = F.size("words")
    width = F.least(length, F.lit(SHINGLE_WORDS))
    required = F.ceil(F.round((length - width + 1) * containment, 9)).cast("int")
    return windows.withColumns(
        {
            "window": F.xxhash64("words"),
            "length": length,
            "width": width,
            "required": required,
        }
    )


def _build_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a ``shingle`` per width and ``position`` (null past the end) and one ``closing`` sentinel per document."""
    position = F.col("position")
    width = F.col("width")
    n_words = F.size("words")
    tokenized = docs.select(*key_columns(), _words().alias("words"))
    tokenized = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(0), n_words))
    )
    tokenized = tokenized.withColumn(
        "width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
    )
    shingle = F.when(position + width <= n_words, _shingle_hash(position, width))
    return tokenized.withColumns(
        {"shingle": shingle, "closing": (position == n_words) & (width == widths[0])}
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Select each window's rarest shingles, one of which every match must contain. Omit those not in the corpus."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    tokens = windows.withColumn("offset", offsets).withColumn(
        "shingle", _shingle_hash(F.col("offset"), F.col("width"))
    )
    tokens = tokens.select(
        "window", "length", "required", "offset", "shingle"
    ).distinct()
    tokens = materialize(tokens, "window-shingles")

    vocabulary = tokens.select("shingle").distinct()
    occurrences = shingles.select("shingle")
    if vocabulary.count() <= broadcast_rows:
        frequencies = (
            occurrences.join(F.broadcast(vocabulary), "shingle", "semi")
            .groupBy("shingle")
            .count()
        )
    else:
        frequencies = (
            occurrences.groupBy("shingle")
            .count()
            .join(vocabulary.hint("merge"), "shingle", "semi")
        )
    token_counts = join_summary(
        tokens, materialize(frequencies, "shingle-frequencies"), ["shingle"]
    )

    by_frequency = F.sort_array(
        F.collect_list(
            F.struct(F.zeroifnull("count").alias("uses"), "shingle", "offset")
        )
    )
    ordered = token_counts.groupBy("window", "length", "required").agg(
        by_frequency.alias("tokens")
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - F.col("required") + 1)
    return (
        ordered.select("window", "length", F.inline(prefix))
        .filter("uses > 0")
        .drop("uses")
    )


def _probe_prefixes(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the window-aligned ``passage`` for each prefix match, plus one row with a null window per document."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    n_words = F.size("words")
    long_enough = n_words >= length
    in_bounds = start.between(0, n_words - length)
    tokens = F.broadcast(prefixes.withColumnRenamed("shingle", "token"))
    matched = shingles.join(
        tokens, (F.col("shingle") == F.col("token")) & long_enough & in_bounds, "left"
    )
    return matched.filter(F.isnotnull("window") | F.col("closing")).select(
        *DOCUMENT_KEY,
        n_words.cast("long").alias("n_words"),
        "window",
        start.alias("start"),
        F.slice("words", start + 1, length).alias("passage"),
    )


def _meets_containment_threshold() -> Column:
    """Check that ``passage`` has the required number of the window's shingles, comparing words rather than hashes."""
    width = F.col("width")
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    matches = F.filter(
        starts,
        lambda start: F.slice("passage", start, width)
        == F.slice("words", start, width),
    )
    return (F.col("passage") == F.col("words")) | (F.size(matches) >= F.col("required"))


def _shingle_hash(position: Column, width: Column) -> Column:
    return F.xxhash64(
        *(
            F.when(width > offset, F.get("words", position + offset))
            for offset in range(SHINGLE_WORDS)
        )
    )


def _words() -> Column:
    text = sanitized_text()
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(ascii_lowercased)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
