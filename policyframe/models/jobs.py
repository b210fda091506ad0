"""Modelling jobs that read from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policyframe.models import (
    anomalies,
    rating,
    recovery,
    rejection,
    segments,
    severity,
)
from policyframe.models.linear import split_by_time
from policyframe.sources.schemas import CLAIM_COLUMNS
from policyframe.sources.tables import read_claims

TRAINING_CUTOFF = "2024-07-01"


def claim_rejection_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on decided claims reported before ``cutoff`` and predict the rejection probability of later claims."""
    train_df, test_df = split_by_time(read_claims(spark, data_dir), cutoff)
    scored = rejection.score(test_df, rejection.fit(train_df))
    return scored.select(
        "policy_id", "reported_at", "claim_amount", "claim_status", "reject_probability"
    )


def rejection_model_calibration(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate the rejection model's calibration on held-out claims."""
    return rejection.compute_calibration(claim_rejection_model(spark, data_dir, cutoff))


def claim_severity_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on claims reported before ``cutoff`` and predict each later claim's typical amount ahead of assessment."""
    train_df, test_df = split_by_time(read_claims(spark, data_dir), cutoff)
    scored = severity.score(
        test_df, severity.fit(train_df, base_year=date.fromisoformat(cutoff).year)
    )
    return scored.select(
        "policy_id",
        "policy_type",
        "premium",
        "reported_at",
        "claim_amount",
        "predicted_amount",
    )


def recovery_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing recoveries with a regression per policy type so that net amounts can be estimated."""
    return recovery.impute(read_claims(spark, data_dir))


def balanced_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rating factors that model expected net claims as a policy type factor times a premium band factor."""
    return rating.fit_rating_factors(read_claims(spark, data_dir))


def claim_segments(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster claims by amount, premium and recovery share, returning segments alongside the fixed size categories."""
    claims = read_claims(spark, data_dir).select(
        "policy_id", "claim_amount", "recovery_amount", "premium"
    )
    return segments.segment_claims(claims, count, seed)


def claim_anomaly_model(
    spark: SparkSession, data_dir: str, least_score: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Find and rank claims that pass all data quality rules but are outliers for their policy type."""
    return anomalies.find_anomalous_claims(
        read_claims(spark, data_dir).select(*CLAIM_COLUMNS), least_score
    )
