"""Detect spikes in daily claim volume, such as after a storm."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.money import total_or_zero

# Poisson noise alone almost never exceeds the mean by this many standard deviations.
NOISE_THRESHOLD_STDDEVS = 6


def find_surge_days(
    claims: DataFrame, weeks: int = 4, surge_factor: float = 2.0
) -> DataFrame:
    """Find days when a policy type's claim count exceeds ``surge_factor`` times its baseline and the noise threshold.

    Claim volume is much lower on weekends, so the baseline (``usual_count``) is the mean for the same weekday
    over the preceding ``weeks``. A policy type is evaluated only once it has that much history.
    """
    daily = (
        claims.filter("reported_at IS NOT NULL")
        .groupBy("policy_type", F.to_date("reported_at").alias("report_date"))
        .agg(
            F.count("*").alias("claim_count"),
            total_or_zero("net_claim").alias("total_net_claim"),
        )
    )
    # Each window partition has at most one row per day, regardless of claim volume.
    day = F.unix_date("report_date")
    count = F.col("claim_count")
    baseline = F.col("usual_count")
    weekday_window = Window.partitionBy(
        "policy_type", F.weekday("report_date")
    ).orderBy(day)
    with_baseline = daily.withColumns(
        {
            "usual_count": F.zeroifnull(
                F.sum(count).over(weekday_window.rangeBetween(-7 * weeks, -1))
            )
            / weeks,
            "has_history": day - F.min(day).over(Window.partitionBy("policy_type"))
            >= 7 * weeks,
        }
    )
    exceeds_noise = count - baseline > NOISE_THRESHOLD_STDDEVS * F.sqrt(baseline + 1)
    return with_baseline.filter(
        F.col("has_history") & (count > surge_factor * baseline) & exceeds_noise
    ).drop("has_history")
