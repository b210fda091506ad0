"""Streaming jobs over a folder of Parquet tables.

Each job processes all available files and returns the current result. Rerunning with the same
``output_dir`` resumes from the checkpoint and processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policyframe.enrichment.lookups import read_handlers, read_rates
from policyframe.functions.rules import ALLOWED_STATUSES
from policyframe.sources.schemas import CHANGES_SCHEMA, CLAIMS_SCHEMA
from policyframe.sources.tables import ParquetFolder, prepare_claims
from policyframe.streaming import changes, claims
from policyframe.streaming.runner import read_stream
from policyframe.workspace import new_folder


def stream_type_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain row counts, net claim totals and premium totals per policy type as claims arrive."""
    return claims.type_totals(
        _claims(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_daily_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily claim volumes per policy type, updating past days as late claims arrive."""
    return claims.daily_volume(
        _claims(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_duplicate_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect duplicate policy IDs, regardless of the time between occurrences."""
    return claims.track_duplicate_policies(
        _claims(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES,
) -> DataFrame:
    """Validate incoming claims, maintain running failure counts, and quarantine invalid rows."""
    return claims.quality_monitor(
        _claims(spark, data_dir), _folder(spark, output_dir), allowed_statuses
    ).catch_up()


def stream_scored_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming claims, enrich them with rates and handlers, and append them to an export."""
    rates = read_rates(spark, data_dir)
    handlers = read_handlers(spark, data_dir)
    return claims.scored_export(
        _claims(spark, data_dir), rates, handlers, _folder(spark, output_dir)
    ).catch_up()


def stream_changes_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change stream into a table of current claims, handling late and redelivered changes."""
    return changes.upsert_claim_changes(
        _read_change_stream(spark, data_dir), _folder(spark, output_dir)
    ).catch_up()


def stream_claim_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match pending claims with their first decision, which is null if none was made within 30 days."""
    streams = _claims(spark, data_dir), _read_change_stream(spark, data_dir)
    return changes.first_decisions(*streams, _folder(spark, output_dir)).catch_up()


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_claims(
        read_stream(spark, ParquetFolder(spark, data_dir).path("claims"), CLAIMS_SCHEMA)
    )


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, ParquetFolder(spark, data_dir).path("claim_changes"), CHANGES_SCHEMA
    )


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_folder(spark, "stream")
