"""Remove boilerplate lines shared across many sites, using only built-in DataFrame functions.

Boilerplate is identified by distinct site count rather than frequency, so a line repeated a million times on one site
is kept. Counts are estimated with HyperLogLog sketches, so even a line found on every site needs only a few kilobytes.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm.documents import DOCUMENT_KEY, key_columns, rewrite_texts
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

MIN_SITES = 10
SKETCH_BITS = 12

_WHITESPACE = " \t\r\f\v"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    tally: str = "lines_removed",
    spare_copied_pages: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, keeping all rows and columns.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Every occurrence is removed and counted
    in the ``tally`` column, so a text may become empty. Blank lines, null texts, and the order and content of all
    other lines are preserved.

    A page copied by many sites would have all of its lines removed. With ``spare_copied_pages``, a document is treated
    as a copy if boilerplate lines make up more than half of its bytes. A line is kept in the copies if they account
    for more than half of the documents containing it, and is always removed from other documents. This preserves the
    body of each copy for near-duplicate detection.

    Documents with a null site are cleaned but don't affect site counts. Duplicate rows are kept and counted once.
    """
    lines = materialize(hash_lines(docs, site), "lines")
    common = (
        count_sites_per_line(lines, min_sites, sketch_bits)
        .filter(F.col("sites") >= min_sites)
        .select("line_hash")
    )
    lines_to_remove = join_summary(
        lines.drop("site"), materialize(common, "boilerplate"), ["line_hash"], "semi"
    )
    if spare_copied_pages:
        lines_to_remove = _exclude_copied_bodies(lines_to_remove)
    edits = lines_to_remove.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("number").alias("edits")
    )
    return rewrite_texts(docs, edits, _remove_lines, tally)


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line with its document key, line ``number``, ``line_hash`` and hashed ``site``.

    ``line_bytes`` and ``text_bytes`` are the sizes of the line and its document, each including a trailing line feed.
    """
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    text_bytes, line_bytes = (
        (F.octet_length(name) + 1).alias(f"{name}_bytes") for name in ("text", "line")
    )
    lines = docs.select(
        *key_columns(), site_hash, text_bytes, F.split("text", "\n").alias("lines")
    )
    lines = lines.select(
        *DOCUMENT_KEY,
        "site",
        "text_bytes",
        F.posexplode_outer("lines").alias("number", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    line_hash = F.xxhash64(trimmed).alias("line_hash")
    return lines.filter(trimmed != "").select(
        *DOCUMENT_KEY, "number", line_hash, "site", line_bytes, "text_bytes"
    )


def count_sites_per_line(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``exact`` for lines from ``hash_lines`` that may reach ``min_sites`` sites.

    Each task builds sketches of ``2 ** sketch_bits`` registers, which the aggregation merges. Estimates within
    six standard errors plus one site of ``min_sites`` are replaced with an exact distinct count.
    """
    error_factor = 1 + _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialize(
        estimates.filter(F.col("sites") >= min_sites / error_factor - 1),
        "line-estimates",
    )

    is_borderline = F.col("sites") <= min_sites * error_factor + 1
    borderline = join_summary(
        lines.select("line_hash", "site"),
        candidates.filter(is_borderline),
        ["line_hash"],
        "semi",
    )
    counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites"), F.lit(True).alias("exact")
    )
    return counts.union(
        candidates.filter(~is_borderline).withColumn("exact", F.lit(False))
    )


def _exclude_copied_bodies(boilerplate_lines: DataFrame) -> DataFrame:
    """Filter out occurrences in copied pages when most documents containing the line are copies."""
    is_copy = 2 * F.sum("line_bytes").over(Window.partitionBy(*DOCUMENT_KEY)) > F.col(
        "text_bytes"
    )
    flagged = boilerplate_lines.distinct().select(
        *DOCUMENT_KEY, "number", "line_hash", is_copy.alias("is_copy")
    )
    occurrences = materialize(flagged, "widespread-lines")
    doc_lines = occurrences.drop("number").distinct()
    classified = doc_lines.groupBy("line_hash").agg(
        (2 * F.count_if("is_copy") > F.count("*")).alias("is_body")
    )
    bodies = materialize(
        classified.filter("is_body").select("line_hash", F.lit(True).alias("is_copy")),
        "copied-lines",
    )
    return join_summary(occurrences, bodies, ["line_hash", "is_copy"], "anti")


def _remove_lines(text: Column, numbers: Column) -> Column:
    """Remove the lines at the zero-based indices in ``numbers``.

    Wrapping the lines in a single-element array splits the text once rather than once per retained line.
    """

    def join_remaining_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
