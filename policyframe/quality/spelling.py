"""Standardize misspelled policy types and statuses so they match join keys and pass validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.rules import ALLOWED_STATUSES
from policyframe.operators.joins import join_summary

REPAIRED_COLUMNS = ("policy_type", "claim_status")

# Whitespace characters to trim from both ends of a value.
PADDING = " \t\N{NO-BREAK SPACE}"


def propose_repairs(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Map each nonstandard policy type or status (``found_value``) to its ``standard_value``, with row counts.

    Values that differ only in case and surrounding whitespace map to their most common variant, trimmed.
    A status within edit distance 1 of an allowed status maps to that status instead.
    """
    value_counts = (
        claims.groupBy(*REPAIRED_COLUMNS)
        .count()
        .unpivot("count", list(REPAIRED_COLUMNS), "column_name", "found_value")
        .groupBy("column_name", "found_value")
        .agg(F.sum("count").alias("row_count"))
    )
    status_match = F.when(
        F.col("column_name") == "claim_status",
        match_standard_spelling("found_value", allowed_statuses),
    )
    most_common = most_common_spelling("found_value", "row_count", "column_name")
    standard = F.coalesce(status_match, most_common).alias("standard_value")
    return value_counts.select(
        "column_name", "found_value", standard, "row_count"
    ).filter("found_value <> standard_value")


def apply_repairs(claims: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the materialized output of ``propose_repairs`` and flag changed claims as ``repaired``."""
    claims = claims.withColumn("repaired", F.lit(False))
    for column in REPAIRED_COLUMNS:
        lookup = repairs.filter(F.col("column_name") == column).select(
            F.col("found_value").alias(column), "standard_value"
        )
        updates = {
            column: F.coalesce("standard_value", column),
            "repaired": F.col("repaired") | F.isnotnull("standard_value"),
        }
        claims = (
            join_summary(claims, lookup, [column])
            .withColumns(updates)
            .drop("standard_value")
        )
    return claims


def most_common_spelling(value_col: str, count_col: str, *group_cols: str) -> Column:
    """Return each value's most common case or whitespace variant, trimmed. Expects a table of value counts."""
    trimmed = F.btrim(value_col, F.lit(PADDING))
    # Each window partition contains only the variants of one value, regardless of claim volume.
    return F.first(trimmed).over(
        Window.partitionBy(*group_cols, F.lower(trimmed)).orderBy(
            F.desc(count_col), value_col
        )
    )


def match_standard_spelling(value_col: str, standard_values: Sequence[str]) -> Column:
    """Return the first standard value that matches, ignoring case and surrounding whitespace.

    Falls back to the first value at edit distance 1, or null if there is none.
    """
    normalized = F.lower(F.btrim(value_col, F.lit(PADDING)))
    distances = {
        value: F.levenshtein(normalized, F.lit(value.lower()))
        for value in standard_values
    }
    matches = [
        F.when(distances[value] == distance, value)
        for distance in (0, 1)
        for value in standard_values
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))
