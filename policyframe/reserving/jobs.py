"""Reserving jobs over a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policyframe.reserving import backlog, development, layers
from policyframe.reserving.cost import NON_PAYABLE_STATUSES
from policyframe.sources.tables import read_changes, read_claims


def claim_development_triangle(
    spark: SparkSession,
    data_dir: str,
    months: int = 12,
    costless_statuses: Sequence[str] = NON_PAYABLE_STATUSES,
) -> DataFrame:
    """Build the monthly net loss development triangle, accounting for revisions and rejections."""
    return development.build_loss_triangle(
        read_claims(spark, data_dir),
        read_changes(spark, data_dir),
        months,
        costless_statuses,
    )


def chain_ladder_reserves(
    spark: SparkSession,
    data_dir: str,
    months: int = 12,
    costless_statuses: Sequence[str] = NON_PAYABLE_STATUSES,
) -> DataFrame:
    """Estimate ultimate losses and reserves for each monthly cohort using the chain-ladder method."""
    return development.chain_ladder(
        claim_development_triangle(spark, data_dir, months, costless_statuses)
    )


def large_loss_layers(
    spark: SparkSession,
    data_dir: str,
    attachment_points: Sequence[int] = layers.ATTACHMENT_POINTS,
    costless_statuses: Sequence[str] = NON_PAYABLE_STATUSES,
) -> DataFrame:
    """Allocate each policy type's annual net loss to reinsurance layers."""
    return layers.losses_by_layer(
        read_claims(spark, data_dir), attachment_points, costless_statuses
    )


def pending_backlog_aging(
    spark: SparkSession, data_dir: str, age_bands: Sequence[int] = backlog.AGE_BANDS
) -> DataFrame:
    """Return pending claim counts and net amounts by policy type and age band."""
    return backlog.pending_by_age(
        read_claims(spark, data_dir), read_changes(spark, data_dir), age_bands
    )
