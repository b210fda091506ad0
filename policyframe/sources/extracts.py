"""Ingestion of text extracts: pipe-delimited, unquoted lines containing the eight claim columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import net_claim
from policyframe.sinks.parquet import export_split
from policyframe.sources.schemas import CLAIM_COLUMNS, CLAIMS_SCHEMA

# Required formats for typed fields, keyed by the outcome assigned when validation fails.
FIELD_FORMATS = {
    "bad_id": (["policy_id"], r"[0-9]{1,18}"),
    "bad_amount": (
        ["claim_amount", "recovery_amount", "premium"],
        r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    ),
    "bad_time": (
        ["reported_at"],
        r"(?!0000)[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,6})?",
    ),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into an ``outcome`` and, for ``loaded`` lines, typed columns and ``net_claim``.

    The other outcomes are ``header``, ``field_count`` and the keys of ``FIELD_FORMATS``, checked in
    that order. Fields are trimmed, and empty fields become null.
    """
    field_exprs = {
        name: F.nullif(F.trim(F.get("_fields", index)), F.lit(""))
        for index, name in enumerate(CLAIM_COLUMNS)
    }
    split_lines = lines.withColumn("_fields", F.split("raw_line", r"\|")).withColumns(
        field_exprs
    )

    outcome = F.when(F.col("policy_id") == "policy_id", "header")
    outcome = outcome.when(F.size("_fields") != len(CLAIM_COLUMNS), "field_count")
    for reason, (columns, pattern) in FIELD_FORMATS.items():
        outcome = outcome.when(
            reduce(or_, (_is_malformed(name, pattern) for name in columns)), reason
        )

    is_loaded = F.col("outcome") == "loaded"
    return (
        split_lines.withColumn("outcome", outcome.otherwise("loaded"))
        .withColumns(
            {name: F.when(is_loaded, _cast_field(name)) for name in CLAIM_COLUMNS}
        )
        .select(
            *lines.columns, "outcome", *CLAIM_COLUMNS, net_claim().alias("net_claim")
        )
    )


def ingest_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed claims and the quarantined lines under ``<output_dir>/extract``, and return both.

    Quarantined lines keep their raw text, with the rejection reason in ``outcome``. A rerun overwrites both tables.
    """
    is_loaded = F.col("outcome") == "loaded"
    parsed = parse_lines(lines).withColumn(
        "raw_line", F.when(~is_loaded, F.col("raw_line"))
    )
    claims, quarantine = export_split(parsed, f"{output_dir}/extract", accept=is_loaded)
    return claims.drop("raw_line"), quarantine.select(*lines.columns, "outcome")


def _cast_field(name: str) -> Column:
    return F.col(name).try_cast(CLAIMS_SCHEMA[name].dataType)


def _is_malformed(name: str, pattern: str) -> Column:
    """Flag non-null values that fail the pattern or the cast. Only the cast catches dates such as February 30."""
    value = F.col(name)
    return value.isNotNull() & (
        ~value.rlike(rf"\A{pattern}\z") | _cast_field(name).isNull()
    )
