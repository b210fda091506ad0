"""Approximate statistics from fixed-size sketches, for tables where exact computation is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.dates import month_start
from policyframe.functions.names import hashable_columns
from policyframe.operators.joins import join_summary
from policyframe.operators.skew import limit_sketch_partitions
from policyframe.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch of non-null values, hashing first to support any data type and empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS)


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )
        for name, value in hashable_columns(df).items()
    ]
    return (
        limit_sketch_partitions(df)
        .agg(F.array(*estimates).alias("estimates"))
        .select(F.inline("estimates"))
    )


def frequent_customers(claims: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return customers that account for more than ``1 / one_in`` of the claims with a non-null customer name.

    The sketch never undercounts, and overcounts by at most 0.35 times the threshold, so the result
    may include false positives just below the threshold.
    """
    non_null_df = limit_sketch_partitions(claims.filter("customer_name IS NOT NULL"))
    candidates = F.call_function(
        "approx_top_k", F.col("customer_name"), F.lit(2 * one_in), F.lit(10 * one_in)
    )
    return (
        non_null_df.agg(
            candidates.alias("candidates"), F.count("*").alias("named_rows")
        )
        .select(
            F.inline("candidates").alias("customer_name", "approx_count"), "named_rows"
        )
        .filter(F.col("approx_count") * one_in > F.col("named_rows"))
        .drop("named_rows")
    )


def monthly_customer_sketches(claims: DataFrame) -> DataFrame:
    """Compute the claim count and a sketch of distinct customers per policy type and month."""
    return (
        limit_sketch_partitions(
            claims.filter("customer_name IS NOT NULL AND reported_at IS NOT NULL")
        )
        .groupBy("policy_type", month_start("reported_at").alias("month_start"))
        .agg(
            F.count("*").alias("claim_count"),
            distinct_sketch(F.col("customer_name")).alias("customers"),
        )
    )


def roll_up_customers(sketches_df: DataFrame) -> DataFrame:
    """Roll up monthly sketches into claim and distinct customer counts per policy type by month, year and overall."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("report_period", F.explode(periods))
        .groupBy("policy_type", "report_period")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def amount_percentiles(claims: DataFrame, search_depth: int = 7) -> DataFrame:
    """Add ``amount_percentile``, the midpoint of the claim's quantile bucket (2^``search_depth`` per policy type).

    At the default depth this is within 0.005 of the true percentile rank. Claims are neither sorted nor shuffled.
    """
    num_buckets = 2**search_depth
    amount = F.col("claim_amount").cast("double")
    probabilities = F.expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets))})"
    )
    boundaries_df = (
        limit_sketch_partitions(claims)
        .groupBy("policy_type")
        .agg(
            F.percentile_approx(amount, probabilities, 16 * num_buckets).alias(
                "_limits"
            )
        )
    )
    # Binary search over the bucket boundaries, unrolled so that it stays in whole-stage codegen.
    bucketed_df = join_summary(
        claims, materialize(boundaries_df, "band-limits"), ["policy_type"]
    )
    bucketed_df = bucketed_df.withColumns({"_amount": amount, "_band": F.lit(0)})
    for step in (num_buckets >> depth for depth in range(1, search_depth + 1)):
        reaches_boundary = f"element_at(_limits, _band + {step}) <= _amount"
        bucketed_df = bucketed_df.withColumn(
            "_band", F.expr(f"_band + if({reaches_boundary}, {step}, 0)")
        )
    percentile = F.when(amount.isNotNull(), (F.col("_band") + 0.5) / num_buckets)
    return bucketed_df.select(*claims.columns, percentile.alias("amount_percentile"))
