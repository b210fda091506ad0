"""Aging analysis of pending claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.changes.versions import build_claim_versions
from policyframe.functions.money import total_or_zero
from policyframe.functions.scoring import is_high_risk

# Inclusive lower bounds, in days, of the age bands after the first.
AGE_BANDS = (30, 90, 180, 365)


def pending_by_age(
    claims: DataFrame, changes: DataFrame, age_bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Summarize claims still pending after all changes are applied, by policy type and age band.

    Age is measured in calendar days as of the latest report or change. Each band is identified by
    its lower bound, ``age_from_days``, which is null for claims with a null ``reported_at``.
    """
    is_pending = F.col("claim_status") == "Pending"
    versions = build_claim_versions(
        claims.filter(is_pending), changes, ["policy_type", "claim_status", "net_claim"]
    )
    as_of = F.greatest(
        claims.agg(F.max("reported_at")).scalar(),
        changes.agg(F.max("changed_at")).scalar(),
    )

    age = F.col("age")
    band = F.when(age.isNull(), None)
    for lower_bound in sorted(age_bands, reverse=True):
        band = band.when(age >= lower_bound, lower_bound)
    return (
        versions.filter(is_pending & F.isnull("valid_to"))
        .withColumn("age", F.datediff(as_of, "reported_at"))
        .groupBy("policy_type", band.otherwise(0).alias("age_from_days"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
            total_or_zero("net_claim").alias("pending_net_claim"),
        )
    )
