"""Exact distribution statistics for amounts within each policy type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.money import amount_bucket, mean, ratio
from policyframe.operators.joins import join_aggregates
from policyframe.operators.narrowing import scan_candidate_slices, select_rows_at_ranks

MONEY_COLUMNS = ("claim_amount", "recovery_amount", "premium", "net_claim")


def amount_profile(
    claims: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute counts, min, max, percentiles, mean and sample standard deviation per money column and policy type.

    Uses the nearest-rank method: percentile p is the smallest value with at least p% of the values at or below it.
    """
    group_keys = ["policy_type", "column_name"]
    unpivoted_df = claims.unpivot(
        "policy_type", list(MONEY_COLUMNS), "column_name", "value"
    )
    value = F.col("value")

    def compute_ranks(group_size: Column) -> Column:
        return F.array(
            *(
                F.call_function("div", group_size * percent + 99, F.lit(100))
                for percent in percentiles
            )
        )

    percentile_columns = [f"p{percent}" for percent in percentiles]
    ranked_df = select_rows_at_ranks(
        unpivoted_df.filter(value.isNotNull()),
        group_keys,
        ["value"],
        amount_bucket(value),
        compute_ranks,
    )
    percentiles_df = ranked_df.groupBy(*group_keys).agg(
        *(
            F.max(F.when(F.col("place_no") == index, value)).alias(name)
            for index, name in enumerate(percentile_columns, 1)
        )
    )
    return join_aggregates(_compute_moments(claims), percentiles_df, group_keys).select(
        *group_keys,
        "null_count",
        "value_count",
        "min_value",
        *percentile_columns,
        "max_value",
        "mean",
        "stddev",
    )


def yearly_drift(claims: DataFrame) -> DataFrame:
    """Compute the year-over-year Kolmogorov-Smirnov distance of claim amounts for each policy type.

    This is the maximum gap between the two years' empirical CDFs. An amount bucket is scanned in
    detail only if the upper bound on its gap reaches the largest gap at any bucket boundary.
    """
    group_keys = ["policy_type", "report_year"]
    # Each claim is in two comparisons: in the current sample for its own year, and in the baseline for the next.
    stacked_df = claims.filter(
        "claim_amount IS NOT NULL AND reported_at IS NOT NULL"
    ).selectExpr(
        "policy_type",
        "claim_amount",
        "stack(2, year(reported_at), true, year(reported_at) + 1, false) AS (report_year, is_newer)",
    )
    sum_exprs = {}
    for sample, in_sample in (
        ("newer", F.col("is_newer")),
        ("older", ~F.col("is_newer")),
    ):
        sum_exprs |= {
            sample: in_sample.cast("int"),
            f"{sample}_amount": F.when(in_sample, F.col("claim_amount")),
        }

    def compute_cdf_bounds(sample: str) -> tuple[Column, Column]:
        preceding_count = F.col(f"{sample}_before")
        total = F.col(f"{sample}_total")
        return ratio(preceding_count, total), ratio(
            preceding_count + F.col(sample), total
        )

    (newer_start, newer_end), (older_start, older_end) = compute_cdf_bounds(
        "newer"
    ), compute_cdf_bounds("older")
    cdf_gap = F.abs(newer_end - older_end)
    gap_upper_bound = F.greatest(newer_end - older_start, older_end - newer_start)
    candidates_df = scan_candidate_slices(
        stacked_df,
        group_keys,
        ["claim_amount"],
        slice_number=amount_bucket(F.col("claim_amount"), fineness=8),
        sums=sum_exprs,
        may_hold_answer=gap_upper_bound
        >= F.max(cdf_gap).over(Window.partitionBy(*group_keys)),
    )
    return candidates_df.groupBy(*group_keys).agg(
        F.max("newer_total").alias("claim_count"),
        F.max("older_total").alias("previous_count"),
        F.max(ratio(F.col("newer_amount_total"), F.col("newer_total"))).alias(
            "avg_claim"
        ),
        F.max(ratio(F.col("older_amount_total"), F.col("older_total"))).alias(
            "previous_avg_claim"
        ),
        F.max(cdf_gap).alias("drift"),
    )


def _compute_moments(claims: DataFrame) -> DataFrame:
    """Compute the statistics that require no sorting, with one row per policy type and money column."""

    def build_stats_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            mean(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
        )

    stats_df = claims.groupBy("policy_type").agg(
        F.array(*map(build_stats_struct, MONEY_COLUMNS)).alias("columns")
    )
    return stats_df.select("policy_type", F.inline("columns"))
