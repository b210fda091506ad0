"""Data quality jobs over a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policyframe.functions.rules import ALLOWED_STATUSES, parse_list
from policyframe.quality import checks, duplicates, gate, spelling
from policyframe.sources.tables import read_changes, read_claims
from policyframe.workspace import materialize, new_folder

Statuses = Sequence[str]


def quality_violations(
    spark: SparkSession, data_dir: str, allowed_statuses: Statuses = ALLOWED_STATUSES
) -> DataFrame:
    """Return the violations behind the quality counts, one row per claim and failed rule."""
    return checks.find_violations(read_claims(spark, data_dir), allowed_statuses)


def quality_issue_samples(
    spark: SparkSession,
    data_dir: str,
    allowed_statuses: Statuses = ALLOWED_STATUSES,
    count: int = 5,
) -> DataFrame:
    """Return up to ``count`` sample claims for each failed rule."""
    return checks.sample_violations(
        read_claims(spark, data_dir), allowed_statuses, count
    )


def invalid_claim_rows(
    spark: SparkSession, data_dir: str, allowed_statuses: Statuses = ALLOWED_STATUSES
) -> DataFrame:
    """Return claims whose recovery exceeds the claim amount or whose status is not allowed."""
    return checks.find_invalid_claims(read_claims(spark, data_dir), allowed_statuses)


def status_domain_check(
    spark: SparkSession,
    data_dir: str,
    allowed_statuses: str = "Approved, Pending, Rejected, Closed",
) -> DataFrame:
    """Count claims for each status not in the comma-separated ``allowed_statuses``."""
    return checks.count_unknown_statuses(
        read_claims(spark, data_dir), parse_list(allowed_statuses)
    )


def booked_net_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records whose manually booked net amount differs from claim minus recovery."""
    return checks.find_booking_mismatches(read_changes(spark, data_dir))


def monthly_quality_scorecard(
    spark: SparkSession, data_dir: str, allowed_statuses: Statuses = ALLOWED_STATUSES
) -> DataFrame:
    """Summarize rule failures by policy type and month to help trace invalid rows."""
    return checks.monthly_scorecard(read_claims(spark, data_dir), allowed_statuses)


def duplicate_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate policy ids with their row counts."""
    return duplicates.find_duplicate_ids(read_claims(spark, data_dir))


def duplicate_policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims with a duplicate policy id."""
    return duplicates.find_duplicate_rows(
        read_claims(spark, data_dir).select(*checks.ISSUE_COLUMNS)
    )


def repeated_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate claims and the amount by which they overstate the net total."""
    return duplicates.find_exact_duplicates(read_claims(spark, data_dir))


def latest_claim_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently reported claim for each policy."""
    return duplicates.get_latest_per_policy(read_claims(spark, data_dir))


def spelling_repairs(
    spark: SparkSession, data_dir: str, allowed_statuses: Statuses = ALLOWED_STATUSES
) -> DataFrame:
    """Return misspelled policy types and statuses with their standard spellings and claim counts."""
    return spelling.propose_repairs(read_claims(spark, data_dir), allowed_statuses)


def standardized_claims(
    spark: SparkSession, data_dir: str, allowed_statuses: Statuses = ALLOWED_STATUSES
) -> DataFrame:
    """Standardize each claim's policy type and status to reduce unmatched join keys and failed checks."""
    claims = read_claims(spark, data_dir)
    return spelling.apply_repairs(
        claims,
        materialize(spelling.propose_repairs(claims, allowed_statuses), "repairs"),
    )


def clean_claims_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed_statuses: Statuses = ALLOWED_STATUSES,
) -> DataFrame:
    """Write valid claims to a clean table, quarantine the rest, and return both counts per policy type."""
    target_dir = output_dir or new_folder(spark, "gate")
    return gate.gate_summary(
        *gate.split_claims(read_claims(spark, data_dir), target_dir, allowed_statuses)
    )
