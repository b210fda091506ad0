"""Investigation jobs that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.investigation import customers, history, repeats, sampling
from policyframe.sources.schemas import CLAIM_COLUMNS
from policyframe.sources.tables import read_claims


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims, policies and net amount per normalized customer name."""
    return customers.summarize_exposure(read_claims(spark, data_dir))


def linked_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies connected through shared customers, so related claims can be reviewed together."""
    return customers.find_linked_policies(read_claims(spark, data_dir))


def policy_claim_history(
    spark: SparkSession, data_dir: str, within_days: int = 365
) -> DataFrame:
    """For each claim, count and sum the policy's prior claims in a lookback window (365 days by default)."""
    claims = read_claims(spark, data_dir)
    return history.with_prior_claims(
        claims.select("policy_id", "reported_at", "claim_amount"), within_days
    )


def resubmitted_claims(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find amounts claimed again on the same policy within a time window (30 days by default)."""
    return repeats.find_resubmissions(read_claims(spark, data_dir), within_days)


def double_claim_pairs(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find cross-policy claim pairs with the same customer, type and amount in a time window (30 days by default)."""
    return repeats.find_cross_policy_duplicates(
        read_claims(spark, data_dir), within_days
    )


def audit_sample_by_type(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of claims, stratified by policy type."""
    return sampling.sample_by_type(
        read_claims(spark, data_dir).select(*CLAIM_COLUMNS), size, seed
    )
