"""Rank claims by amount within each policy type.

Claims are heavily skewed toward a few types, so a window partitioned by type would sort all rows in a few tasks.
These reports rank the distinct amounts instead, which avoids shuffling the claim rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import amount_bucket, ratio, widen_precision
from policyframe.operators.narrowing import scan_candidate_slices
from policyframe.operators.selection import top_n_per_group
from policyframe.operators.ties import count_ties, expand_ties, rank_ties


def count_amount_ties(claims: DataFrame) -> DataFrame:
    """Count claims by policy type and amount."""
    return count_ties(claims, ["policy_type"], "claim_amount")


def window_report(claims: DataFrame, ties: DataFrame | None = None) -> DataFrame:
    """Return each claim's ranks and lag/lead amounts in descending order, with its policy type's total and average.

    ``partition_total`` covers the whole policy type; use ``running_sums`` for a cumulative sum.
    Pass a precomputed ``count_amount_ties`` result as ``ties`` to avoid a shuffle.
    """
    amount = F.col("claim_amount")
    copy_no = F.col("copy_no")
    average = ratio(F.col("tie_sum_total"), F.col("tie_values_total"))
    ranked = rank_ties(
        count_amount_ties(claims) if ties is None else ties,
        ["policy_type"],
        "claim_amount",
    )
    return expand_ties(
        ranked.withColumn("avg_claim", average), ["policy_type", "claim_amount"]
    ).select(
        "policy_type",
        "claim_amount",
        (F.col("tie_rows_before") + copy_no).alias("row_num"),
        (F.col("tie_rows_before") + 1).alias("rank"),
        (F.col("ties_before") + 1).alias("dense_rank"),
        F.when(copy_no > 1, amount)
        .otherwise(F.col("previous_claim_amount"))
        .alias("previous_claim"),
        F.when(copy_no < F.col("tie_rows"), amount)
        .otherwise(F.col("next_claim_amount"))
        .alias("next_claim"),
        widen_precision(F.col("tie_sum_total")).alias("partition_total"),
        "avg_claim",
        (amount.cast("double") - F.col("avg_claim")).alias("diff_from_avg"),
    )


def running_sums(claims: DataFrame) -> DataFrame:
    """Compute the running sum of amounts per policy type, largest first. Ties accumulate one row at a time."""
    ranked = rank_ties(count_amount_ties(claims), ["policy_type"], "claim_amount")
    running_sum = F.col("tie_sum_before") + F.coalesce(
        F.col("claim_amount") * F.col("copy_no"), F.lit(0)
    )
    return expand_ties(ranked, ["policy_type", "claim_amount"]).select(
        "policy_type",
        (F.col("tie_rows_before") + F.col("copy_no")).alias("row_num"),
        "claim_amount",
        F.when(
            F.expr("claim_amount IS NOT NULL OR tie_rows_before > 0"),
            widen_precision(running_sum),
        ).alias("running_sum"),
    )


def largest_claims(claims: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` claims by amount per policy type, breaking ties by ascending policy id."""
    non_null_claims = claims.filter("claim_amount IS NOT NULL").select(
        "policy_type", "policy_id", "claim_amount"
    )
    order_by = [F.desc("claim_amount"), F.asc_nulls_last("policy_id")]
    top_claims = top_n_per_group(
        non_null_claims, ["policy_type"], order_by, count, "row_num"
    )
    return top_claims.select("policy_type", "row_num", "policy_id", "claim_amount")


def concentration(
    claims: DataFrame, percents: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Return the minimum number of claims needed to reach each percentage of a policy type's total net loss."""

    def shortfall(percent: int) -> Column:
        # Scale by 100 here and use integer division below to keep threshold comparisons exact.
        return F.col("loss_total") * percent - F.col("loss_before") * 100

    def crosses_threshold(percent: int) -> Column:
        return (shortfall(percent) > 0) & (shortfall(percent) <= F.col("loss") * 100)

    def count_claims_to_threshold(percent: int) -> Column:
        scaled_net = F.col("net_claim") * 100
        needed = F.call_function("div", shortfall(percent), scaled_net) + (
            shortfall(percent) % scaled_net > 0
        ).cast("long")
        return F.min(
            F.when(crosses_threshold(percent), F.col("claims_before") + needed)
        ).alias(f"claims_for_{percent}")

    candidates = scan_candidate_slices(
        claims.filter("net_claim > 0"),
        ["policy_type"],
        ["net_claim"],
        slice_number=amount_bucket(F.col("net_claim")),
        sums={"claims": F.lit(1), "loss": F.col("net_claim")},
        may_hold_answer=reduce(or_, map(crosses_threshold, percents)),
        descending=True,
    )
    return candidates.groupBy("policy_type").agg(
        F.max("claims_total").alias("claim_count"),
        widen_precision(F.max("loss_total")).alias("total_net_claim"),
        *map(count_claims_to_threshold, percents),
    )
