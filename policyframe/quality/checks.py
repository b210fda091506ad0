"""Failure counts and failing claims for each data quality rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.dates import month_start
from policyframe.functions.money import net_claim
from policyframe.functions.rules import (
    ALLOWED_STATUSES,
    Rule,
    failed_rules,
    fails_any,
    net_rule,
    passes_all,
    recovery_rule,
    row_rules,
    status_rule,
)
from policyframe.operators.selection import top_n_per_group
from policyframe.quality.duplicates import find_duplicate_ids, split_duplicates

DUPLICATE_RULE = "duplicate_policy_id"

# Columns reported for a claim that fails a check.
ISSUE_COLUMNS = (
    "policy_id",
    "policy_type",
    "claim_amount",
    "recovery_amount",
    "premium",
    "claim_status",
    "net_claim",
)


def count_failures(claims: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row with ``checked_count`` and a failure count named after each rule, computed in a single pass."""
    failure_counts = [F.count_if(rule.fails).alias(rule.name) for rule in rules]
    return claims.agg(F.count("*").alias("checked_count"), *failure_counts)


def build_failure_report(
    claims: DataFrame,
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES,
    duplicate_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Return the failure count of each check. The duplicate check counts duplicate ids; the others count rows.

    Pass a precomputed ``find_duplicate_ids`` result as ``duplicate_ids_df`` to avoid a shuffle.
    """
    counts_df = count_failures(claims, _build_rules(allowed_statuses)).drop(
        "checked_count"
    )
    duplicate_ids_df = (
        find_duplicate_ids(claims) if duplicate_ids_df is None else duplicate_ids_df
    )
    duplicate_count_df = duplicate_ids_df.agg(F.lit(DUPLICATE_RULE), F.count("*"))
    return counts_df.unpivot([], None, "rule_name", "failed_count").union(
        duplicate_count_df
    )


def find_violations(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Return one row per claim and failed rule."""
    claims = claims.select(*ISSUE_COLUMNS)
    has_hot_key, other_duplicates_df = split_duplicates(claims)
    violations_df = _explode_violations(
        claims, allowed_statuses, is_duplicate=has_hot_key
    )
    return violations_df.unionByName(
        other_duplicates_df.withColumn("rule_name", F.lit(DUPLICATE_RULE))
    )


def sample_violations(
    claims: DataFrame,
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES,
    sample_size: int = 5,
    duplicate_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``sample_size`` failing claims per rule, taking the lowest policy ids for deterministic output.

    Duplicates are sampled from the ids with the fewest rows. See ``build_failure_report`` for ``duplicate_ids_df``.
    """
    duplicate_ids_df = (
        find_duplicate_ids(claims) if duplicate_ids_df is None else duplicate_ids_df
    )
    sample_ids = [
        row.policy_id
        for row in duplicate_ids_df.dropna()
        .orderBy("row_count", "policy_id")
        .take(sample_size)
    ]
    violations_df = _explode_violations(
        claims, allowed_statuses, is_duplicate=F.col("policy_id").isin(sample_ids)
    )
    sort_order = [F.asc_nulls_last(name) for name in ISSUE_COLUMNS]
    samples_df = top_n_per_group(
        violations_df, ["rule_name"], sort_order, sample_size, "sample_no"
    )
    return samples_df.select("rule_name", "sample_no", *ISSUE_COLUMNS)


def find_invalid_claims(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Return claims whose recovery exceeds the claim amount or whose status is not allowed."""
    invalid_df = claims.filter(
        fails_any([recovery_rule(), status_rule(allowed_statuses)])
    )
    return invalid_df.select(*ISSUE_COLUMNS).drop("premium")


def count_unknown_statuses(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Count the claims for each status that is not allowed."""
    invalid_df = claims.filter(status_rule(allowed_statuses).fails)
    return invalid_df.groupBy("claim_status").agg(F.count("*").alias("row_count"))


def find_booking_mismatches(changes: DataFrame) -> DataFrame:
    """Return changes whose ``booked_net`` differs from claim minus recovery, deduplicating redelivered changes."""
    booking_columns = [
        "change_id",
        "policy_id",
        "claim_amount",
        "recovery_amount",
        "booked_net",
    ]
    mismatches_df = (
        changes.filter(net_rule("booked_net").fails).select(*booking_columns).distinct()
    )
    return mismatches_df.withColumns(
        {"net_claim": net_claim(), "difference": F.col("booked_net") - net_claim()}
    )


def monthly_scorecard(
    claims: DataFrame, allowed_statuses: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Compute failing row counts by rule family and the overall pass rate, per policy type and month."""
    rules = row_rules(allowed_statuses)
    failure_counts = [
        F.count_if(fails_any(rule for rule in rules if rule.family == family)).alias(
            f"{family}_rows"
        )
        for family in dict.fromkeys(rule.family for rule in rules)
    ]
    return (
        claims.groupBy("policy_type", month_start("reported_at").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *failure_counts,
            F.count_if(passes_all(rules)).alias("clean_rows"),
        )
        .withColumn("clean_share", F.col("clean_rows") / F.col("row_count"))
    )


def _build_rules(allowed_statuses: Sequence[str]) -> list[Rule]:
    return [*row_rules(allowed_statuses), net_rule()]


def _explode_violations(
    claims: DataFrame, allowed_statuses: Sequence[str], is_duplicate: Column
) -> DataFrame:
    rules = [
        *_build_rules(allowed_statuses),
        Rule(DUPLICATE_RULE, "duplicate", is_duplicate),
    ]
    return claims.filter(fails_any(rules)).select(
        F.explode(failed_rules(rules)).alias("rule_name"), *ISSUE_COLUMNS
    )
