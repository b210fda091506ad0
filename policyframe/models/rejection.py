"""Predict claim rejection with logistic regression on policy type, claim amount, premium and recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import clamp
from policyframe.models.linear import (
    BINOMIAL,
    LinearModel,
    fit_linear,
    quantize,
    log_premium,
)

# Clamp the log claim-to-premium ratio to +/-4, a factor of about 55 in either direction.
_MAX_ABS_SIZE = 4


def fit(claims: DataFrame) -> LinearModel | None:
    """Fit the model on approved and rejected claims, or return None if there are none."""
    return fit_linear(
        _filter_decided(claims),
        _rejection_label(),
        BINOMIAL,
        _build_features(),
        ["size_for_premium", "unsized"],
    )


def score(claims: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add a non-null ``reject_probability`` column, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return claims.withColumn("reject_probability", F.lit(0.5))
    scored = model.add_score(claims, "_log_odds")
    return scored.withColumn(
        "reject_probability", BINOMIAL.mean(F.col("_log_odds"))
    ).drop("_log_odds")


def compute_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute predicted and observed rejection rates for decided claims in each ``reject_probability`` band."""
    band = F.least(F.floor(F.col("reject_probability") * bands), F.lit(bands - 1))
    return (
        _filter_decided(scored)
        .groupBy((band / bands).alias("probability_from"))
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("reject_probability").alias("predicted_share"),
            F.avg(_rejection_label()).alias("rejected_share"),
        )
    )


def _build_features() -> dict[str, Column]:
    # Amounts under one currency unit are placeholders, so treat them as missing.
    has_valid_amounts = (F.col("claim_amount") >= 1) & (F.col("premium") > 0)
    log_claim_to_premium = clamp(
        F.log("claim_amount") - F.log("premium"), -_MAX_ABS_SIZE, _MAX_ABS_SIZE
    )
    return {
        "size_for_premium": F.when(
            has_valid_amounts, quantize(log_claim_to_premium, 0.1)
        ).otherwise(0),
        "log_premium": F.when(
            has_valid_amounts, quantize(log_premium(), 0.5)
        ).otherwise(0),
        "recovered": F.coalesce(
            (F.col("recovery_amount") > 0).cast("double"), F.lit(0.5)
        ),
        "unsized": F.when(has_valid_amounts, 0).otherwise(1),
    }


def _filter_decided(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("claim_status").isin("Approved", "Rejected"))


def _rejection_label() -> Column:
    return (F.col("claim_status") == "Rejected").cast("int")
