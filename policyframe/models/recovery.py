"""Impute missing recovery amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import ratio
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize


def impute(claims: DataFrame) -> DataFrame:
    """Return claims with a positive amount and a null recovery, adding estimated recovery and net amounts.

    A policy type's ``recovery_rate`` is the no-intercept least-squares slope of its valid recoveries on
    claim amounts. Types with no valid recoveries fall back to the pooled slope across all types.
    """
    valid_claims = claims.filter(
        "claim_amount > 0 AND recovery_amount BETWEEN 0 AND claim_amount"
    )
    sums = valid_claims.groupBy("policy_type").agg(
        F.expr("sum(claim_amount * recovery_amount) AS products"),
        F.expr("sum(claim_amount * claim_amount) AS squares"),
    )
    sums = materialize(sums, "recovery-fit")
    overall_rate = sums.agg(ratio(F.sum("products"), F.sum("squares"))).scalar()

    missing = claims.filter("claim_amount > 0 AND recovery_amount IS NULL")
    return (
        join_summary(
            missing.select("policy_id", "policy_type", "claim_amount"),
            sums,
            ["policy_type"],
        )
        .withColumn(
            "recovery_rate",
            F.coalesce(ratio(F.col("products"), F.col("squares")), overall_rate),
        )
        .withColumn("estimated_recovery", F.expr("recovery_rate * claim_amount"))
        .withColumn("estimated_net_claim", F.expr("claim_amount - estimated_recovery"))
        .drop("products", "squares")
    )
