"""Outlier detection and sigma-clipped averages of claim amounts per policy type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import mean, ratio
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

# Prevents floating-point error from turning a value exactly at the threshold into an outlier.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


def find_outliers(claims: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return claims more than ``deviations`` standard deviations from their policy type's mean."""
    stats_df = (
        claims.groupBy("policy_type")
        .agg(
            mean("claim_amount").alias("avg_claim"),
            F.stddev_samp("claim_amount").alias("stddev_claim"),
            (F.min("claim_amount") < F.max("claim_amount")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
    amounts_df = claims.select("policy_id", "policy_type", "claim_amount")
    return (
        join_summary(
            amounts_df, materialize(stats_df, "type-spread"), ["policy_type"], "inner"
        )
        .withColumn(
            "z_score",
            F.expr("try_divide(double(claim_amount) - avg_claim, stddev_claim)"),
        )
        .filter(F.abs("z_score") > deviations * _THRESHOLD_TOLERANCE_FACTOR)
    )


def clipped_averages(
    claims: DataFrame, deviations: float = 3.0, passes: int = 5
) -> DataFrame:
    """Compute the average claim per policy type after removing outliers by iterative sigma clipping.

    Claims are read once; all passes use the distinct amounts and their counts. The retained amounts
    always form a contiguous range, so the state between passes is one row per policy type.
    """
    non_null_df = claims.filter("claim_amount IS NOT NULL")
    amount_counts_df = materialize(
        non_null_df.groupBy("policy_type", "claim_amount").count(), "distinct-amounts"
    )

    amount = F.col("claim_amount")
    abs_deviation = F.abs(
        (amount - F.col("centre")).cast("double") - F.col("off_centre")
    )
    is_inlier = F.coalesce(
        abs_deviation
        <= F.col("stddev_claim") * (deviations * _THRESHOLD_TOLERANCE_FACTOR),
        F.lit(True),
    )
    is_retained = amount.between(F.col("min_kept"), F.col("max_kept")) & is_inlier

    stats_df = _compute_clipping_stats(amount_counts_df.withColumn("kept", F.lit(True)))
    for _ in range(passes):
        joined_df = join_summary(
            amount_counts_df, materialize(stats_df, "kept-amounts"), ["policy_type"]
        )
        stats_df = _compute_clipping_stats(joined_df.withColumn("kept", is_retained))
    return stats_df.drop("centre", "off_centre")


def _compute_clipping_stats(amount_counts_df: DataFrame) -> DataFrame:
    """Compute statistics of the retained amounts for each policy type.

    The mean is also returned as ``centre`` (rounded to cents) plus the residual ``off_centre``. Deviations
    from ``centre`` and their squares are exact decimals, which avoids catastrophic cancellation in doubles.
    """

    def mask_clipped(value: Column) -> Column:
        return F.when(F.col("kept"), value)

    amount = F.col("claim_amount")
    frequency = F.col("count")
    sums_df = amount_counts_df.groupBy("policy_type").agg(
        F.sum(frequency).alias("value_count"),
        F.sum(mask_clipped(frequency)).alias("kept_count"),
        F.min(mask_clipped(amount)).alias("min_kept"),
        F.max(mask_clipped(amount)).alias("max_kept"),
        F.sum(mask_clipped(amount * frequency)).alias("total"),
        F.sum(mask_clipped(amount * amount * frequency)).alias("squares"),
    )
    count, total = F.col("kept_count"), F.col("total")
    rounded_mean = F.round(total / count, 2)
    residual = ratio(total - count * rounded_mean, count)
    sum_squared_deviations = (
        F.col("squares") - rounded_mean * (2 * total - count * rounded_mean)
    ).cast("double")
    return sums_df.withColumns(
        {
            "avg_claim": ratio(total, count),
            "stddev_claim": F.sqrt(
                F.try_divide(sum_squared_deviations - count * residual**2, count - 1)
            ),
            "centre": rounded_mean,
            "off_centre": residual,
        }
    ).drop("total", "squares")
