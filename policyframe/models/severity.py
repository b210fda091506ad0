"""Claim severity model: regression of log claim amount on type, premium and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import clamp
from policyframe.models.linear import (
    GAUSSIAN,
    LinearModel,
    fit_linear,
    quantize,
    log_premium,
)

# Do not extrapolate the trend beyond this many years from the base year.
_MAX_TREND_YEARS = 10

# Predictions are clamped to the valid range for an amount.
_SMALLEST, _LARGEST = 0.01, 1e10


def fit(claims: DataFrame, base_year: int) -> LinearModel | None:
    """Fit the model on claims with a report date and a positive amount. Return None if there are none.

    Each line of business gets its own inflation rate, relative to ``base_year``.
    """
    train_df = claims.filter("claim_amount > 0 AND reported_at IS NOT NULL")
    return fit_linear(
        train_df,
        F.log("claim_amount"),
        GAUSSIAN,
        _build_features(base_year),
        ["no_premium", "years"],
    )


def score(claims: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``predicted_amount``, the conditional median claim amount. It is null only if ``model`` is None."""
    if model is None:
        return claims.withColumn("predicted_amount", F.lit(None).cast("double"))
    amount = clamp(F.exp("_log_amount"), _SMALLEST, _LARGEST)
    return (
        model.add_score(claims, "_log_amount")
        .withColumn("predicted_amount", amount)
        .drop("_log_amount")
    )


def _build_features(base_year: int) -> dict[str, Column]:
    has_premium = F.col("premium") > 0
    years = F.year("reported_at") - base_year + (F.month("reported_at") - 1) / 12
    return {
        "log_premium": F.when(has_premium, quantize(log_premium(), 0.1)).otherwise(0),
        "no_premium": F.when(has_premium, 0).otherwise(1),
        "years": clamp(F.zeroifnull(years), -_MAX_TREND_YEARS, _MAX_TREND_YEARS),
    }
