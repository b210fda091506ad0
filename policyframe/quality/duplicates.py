"""Detect and deduplicate claims that violate the uniqueness constraint on policy id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.money import widen_precision
from policyframe.operators.skew import find_hot_keys
from policyframe.sources.schemas import CLAIM_COLUMNS

# Deduplication keeps the row that sorts highest on these columns, in order. Nulls sort lowest.
DEDUP_ORDER_COLUMNS = (
    "reported_at",
    "claim_amount",
    "recovery_amount",
    "premium",
    "claim_status",
    "policy_type",
    "customer_name",
)


def find_duplicate_ids(claims: DataFrame) -> DataFrame:
    """Return duplicate policy ids with their ``row_count``. Nulls are grouped as a single id."""
    return (
        claims.groupBy("policy_id")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_duplicate_rows(claims: DataFrame) -> DataFrame:
    """Return all rows with a duplicate, non-null policy id."""
    is_hot_key, other_duplicates = split_duplicates(claims)
    return other_duplicates.unionByName(claims.filter(is_hot_key))


def split_duplicates(claims: DataFrame) -> tuple[Column, DataFrame]:
    """Return a predicate matching hot-key rows and a DataFrame of the remaining duplicate rows.

    Hot keys are known duplicates, so only the remaining rows need to be shuffled and counted.
    """
    policy_id = F.col("policy_id")
    is_hot_key = policy_id.isin(find_hot_keys(claims, policy_id))
    rows_per_policy = F.count("*").over(Window.partitionBy(policy_id))
    with_counts = claims.filter(policy_id.isNotNull() & ~is_hot_key).withColumn(
        "_rows", rows_per_policy
    )
    return is_hot_key, with_counts.filter("_rows > 1").drop("_rows")


def find_exact_duplicates(claims: DataFrame) -> DataFrame:
    """Return one row per set of exact duplicates, with its ``copies`` and the net amount of the extra copies."""
    copies = F.col("copies")
    duplicates = (
        claims.groupBy(*claims.columns)
        .agg(F.count("*").alias("copies"))
        .filter(copies > 1)
    )
    return duplicates.withColumn(
        "surplus_net_claim", widen_precision(F.col("net_claim") * (copies - 1))
    )


def get_latest_per_policy(claims: DataFrame) -> DataFrame:
    """Return the most recently reported row for each policy, with its row count before deduplication."""
    latest = (
        claims.filter("policy_id IS NOT NULL")
        .groupBy("policy_id")
        .agg(
            F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("kept"),
            F.count("*").alias("row_count"),
        )
    )
    return latest.select("policy_id", "kept.*", "row_count").select(
        *CLAIM_COLUMNS, "row_count"
    )
