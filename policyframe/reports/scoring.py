"""Score claims and summarize their risk distribution."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.functions.scoring import (
    RISK_SCORE,
    STANDARD_SCALES,
    PythonRule,
    ScoringRule,
    score_column,
)


def score_claims(
    claims: DataFrame, rules: Mapping[str, ScoringRule] = STANDARD_SCALES
) -> DataFrame:
    """Add one column per scoring rule, named after the rule."""
    return claims.withColumns(
        {name: score_column(rule) for name, rule in rules.items()}
    )


def risk_scores(
    claims: DataFrame, extra_rules: Mapping[str, ScoringRule] | None = None
) -> DataFrame:
    """Return each claim's amounts, size category, risk score and risk status, plus any ``extra_rules`` scores."""
    rules = {**STANDARD_SCALES, **(extra_rules or {})}
    return score_claims(claims, rules).select(
        "policy_id", "claim_amount", "recovery_amount", "net_claim", *rules
    )


def risk_score_in_python() -> PythonRule:
    """Return the standard risk score as a ``PythonRule``, which serves as a template for custom rules."""
    steps = RISK_SCORE.steps
    default_score = RISK_SCORE.otherwise
    null_score = RISK_SCORE.if_null

    def score(claim_amount: Decimal | None, recovery_amount: Decimal | None) -> float:
        if claim_amount is None or recovery_amount is None:
            return null_score
        net_claim = claim_amount - recovery_amount
        for compare, threshold, step_score in steps:
            if compare(net_claim, threshold):
                return step_score
        return default_score

    return PythonRule(
        score, inputs=["claim_amount", "recovery_amount"], result_type="double"
    )


def risk_mix(claims: DataFrame) -> DataFrame:
    """Return the share and mean risk score of each policy type's claims by size category and risk status."""
    summary = (
        score_claims(claims)
        .groupBy("policy_type", "claim_category", "policy_status")
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )
    # Each window partition has at most one row per size category and risk status.
    share = F.col("claim_count") / F.sum("claim_count").over(
        Window.partitionBy("policy_type")
    )
    return summary.select(
        *summary.columns[:-1], share.alias("type_share"), "avg_risk_score"
    )
