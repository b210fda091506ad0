"""Ingestion jobs over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.sources.extracts import ingest_lines
from policyframe.sources.tables import read_claims, read_table
from policyframe.workspace import new_folder


def claims_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all claims unchanged and add ``net_claim``. This is the base dataset for all other jobs."""
    return read_claims(spark, data_dir)


def claim_extract_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text extracts into a typed table, quarantine malformed lines, and return each line's outcome."""
    lines = read_table(spark, data_dir, "claim_extract").select("line_id", "raw_line")
    claims, quarantine = ingest_lines(lines, output_dir or new_folder(spark, "ingest"))
    return claims.unionByName(quarantine.drop("raw_line"), allowMissingColumns=True)
