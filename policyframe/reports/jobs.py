"""Reporting jobs over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from policyframe.enrichment.lookups import read_rates
from policyframe.functions.scoring import PythonRule, ScoringRule, SparkRule
from policyframe.operators.sizes import repartition_if_small
from policyframe.reports import ranking, scoring, surges, totals
from policyframe.sources.tables import read_claims


def policy_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net claims and row counts per policy type, with the overall premium. Registers the ``claims`` view."""
    return totals.type_totals(totals.publish_view(read_claims(spark, data_dir)))


def claims_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``claims`` view and query the totals per policy type with Spark SQL."""
    totals.publish_view(read_claims(spark, data_dir))
    return totals.type_totals_from_view(spark)


def claims_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total claim amounts per policy type, pivoted by status."""
    return totals.amounts_by_status(read_claims(spark, data_dir))


def claims_subtotal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, net claims and premiums by policy type and status, with subtotals and a grand total."""
    return totals.subtotals(read_claims(spark, data_dir))


def loss_ratio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio per policy type, before and after applying the rate factor."""
    return totals.loss_ratios(read_claims(spark, data_dir), read_rates(spark, data_dir))


def monthly_claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net claims per policy type, with the month-over-month change and running total."""
    return totals.monthly_trend(read_claims(spark, data_dir))


def claim_surge_days(
    spark: SparkSession, data_dir: str, weeks: int = 4, times_usual: float = 2.0
) -> DataFrame:
    """Find days when a policy type's claim count spiked above its baseline for that weekday."""
    return surges.find_surge_days(read_claims(spark, data_dir), weeks, times_usual)


def claim_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's ranks, lag/lead amounts, group total and difference from average within its policy type."""
    return ranking.window_report(read_claims(spark, data_dir))


def claim_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum of claim amounts per policy type, ordered by amount descending."""
    return ranking.running_sums(read_claims(spark, data_dir))


def top_claims_per_type(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` claims by amount for each policy type."""
    return ranking.largest_claims(read_claims(spark, data_dir), count)


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of claims that account for 50%, 80% and 95% of each policy type's net loss."""
    return ranking.concentration(read_claims(spark, data_dir))


def claim_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a size category, risk score and risk status to every claim."""
    return scoring.risk_scores(read_claims(spark, data_dir))


def caller_rule_scoring(
    spark: SparkSession, data_dir: str, rule: ScoringRule | None = None
) -> DataFrame:
    """Score every claim with a custom rule, defaulting to the Python implementation of the risk score.

    The output includes the rule's input columns, or the claim and recovery amounts if it does not declare inputs.
    """
    rule = scoring.risk_score_in_python() if rule is None else rule
    claims = read_claims(spark, data_dir)
    input_cols = ["claim_amount", "recovery_amount"]
    if isinstance(rule, PythonRule | SparkRule):
        claims = repartition_if_small(claims)
        input_cols = rule.inputs
    return scoring.score_claims(claims, {"score": rule}).select(
        *dict.fromkeys(["policy_id", *input_cols]), "score"
    )


def risk_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each policy type's claims by size category and risk status."""
    return scoring.risk_mix(read_claims(spark, data_dir))
