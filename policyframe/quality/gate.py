"""Data quality gate that splits raw claims into clean and quarantine tables using row-level rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import total_or_zero
from policyframe.functions.rules import (
    ALLOWED_STATUSES,
    failed_rules,
    fails_any,
    row_rules,
)
from policyframe.operators.sizes import repartition_if_small
from policyframe.sinks.parquet import export_split


def split_claims(
    claims: DataFrame,
    output_dir: str,
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES,
) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined claims under ``<output_dir>/gated`` and return both tables.

    Quarantined claims include a ``failed_rules`` column. A rerun overwrites both tables.
    """
    rules = row_rules(allowed_statuses)
    validated = repartition_if_small(claims).withColumn(
        "failed_rules", F.when(fails_any(rules), failed_rules(rules))
    )
    clean, quarantine = export_split(
        validated, f"{output_dir}/gated", accept=F.isnull("failed_rules")
    )
    return clean.drop("failed_rules"), quarantine


def gate_summary(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return clean and quarantined row counts and the clean net claim total per policy type."""
    is_clean = F.isnull("failed_rules")
    return (
        clean.unionByName(quarantine, allowMissingColumns=True)
        .groupBy("policy_type")
        .agg(
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(~is_clean).alias("quarantined_rows"),
            total_or_zero(F.when(is_clean, F.col("net_claim"))).alias(
                "clean_net_claim"
            ),
        )
    )
