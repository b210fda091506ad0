"""Trailing-window aggregates over each policy's prior claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.dates import MICROS_PER_DAY, epoch_micros
from policyframe.functions.money import widen_precision
from policyframe.operators.trailing import trailing_totals


def with_prior_claims(claims: DataFrame, within_days: int = 365) -> DataFrame:
    """Add the count and total amount of the policy's strictly earlier claims within the lookback window."""
    with_micros = claims.withColumn("_micros", epoch_micros("reported_at"))
    totals = trailing_totals(
        with_micros,
        "policy_id",
        "_micros",
        "claim_amount",
        within_days * MICROS_PER_DAY,
    )
    return totals.select(
        *claims.columns,
        "prior_count",
        widen_precision(F.col("prior_amount")).alias("prior_amount")
    )
