"""Detect potential duplicate claims for the same loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.dates import days, epoch_micros
from policyframe.operators.groups import with_group_aggregates
from policyframe.operators.joins import join_lookup
from policyframe.operators.ordered import deduplicate_events, scan_in_order
from policyframe.workspace import materialize

LOSS_KEY = ("customer_name", "policy_type", "claim_amount")

# Placeholder names don't identify a customer, so they are excluded from matching.
PLACEHOLDER_NAMES = ("", "UNKNOWN")


def find_resubmissions(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """Find claims reported at most ``within_days`` days after the previous one with the same policy and amount."""
    keys = ["policy_id", "claim_amount"]
    reports = deduplicate_events(
        claims.select(*keys, "reported_at").dropna(), keys, epoch_micros("reported_at")
    )
    return (
        scan_in_order(reports, keys, "reported_at", neighbours=["reported_at"])
        .filter(
            F.col("reported_at") - F.col("previous_reported_at") <= days(within_days)
        )
        .select(*keys, "reported_at", "previous_reported_at")
    )


def find_cross_policy_duplicates(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """Find claim pairs on different policies with the same customer, type and amount within the time window.

    To avoid an all-pairs comparison, each claim is first joined to the other policies with a claim close
    in time, and only then to their individual claims. The cost therefore scales with the number of pairs
    found, and a fleet that repeatedly claims one amount on a single policy adds no candidate pairs.
    """
    max_gap = days(within_days)
    # Two claims at most ``max_gap`` apart fall in the same time bucket or in adjacent ones.
    time_bucket = F.floor(F.unix_date(F.to_date("reported_at")) / max(within_days, 1))
    reports = _find_multi_policy_reports(claims).withColumn("period", time_bucket)
    join_keys = [*LOSS_KEY, "period"]

    def with_suffix(suffix: str) -> DataFrame:
        return reports.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("policy_id", "reported_at")}
        )

    period = F.col("period")
    time_a = F.col("reported_at_a")
    time_b = F.col("reported_at_b")
    exploded = with_suffix("a").withColumn(
        "period", F.explode(F.sequence(period - 1, period + 1))
    )
    by_policy = with_suffix("b").groupBy(*join_keys, "policy_id_b")
    time_ranges = by_policy.agg(
        (F.min(time_b) - max_gap).alias("earliest"),
        (F.max(time_b) + max_gap).alias("latest"),
    )
    candidates = join_lookup(exploded, time_ranges, join_keys, "inner").filter(
        "policy_id_a < policy_id_b AND reported_at_a BETWEEN earliest AND latest"
    )
    return (
        join_lookup(candidates, with_suffix("b"), [*join_keys, "policy_id_b"], "inner")
        .filter(time_b.between(time_a - max_gap, time_a + max_gap))
        .select(*LOSS_KEY, "policy_id_a", time_a, "policy_id_b", time_b)
    )


def _find_multi_policy_reports(claims: DataFrame) -> DataFrame:
    """Prefilter to the distinct reports of the few losses that appear on more than one policy.

    Groups by a hash of the loss key, which sorts much faster. A collision only adds a few extra candidates.
    """
    reports = claims.select(*LOSS_KEY, "policy_id", "reported_at").dropna()
    reports = reports.filter(~F.col("customer_name").isin(*PLACEHOLDER_NAMES))
    policy_id_bounds = {"least": F.min("policy_id"), "most": F.max("policy_id")}
    losses = with_group_aggregates(
        reports.withColumn("loss", F.xxhash64(*LOSS_KEY)), "loss", policy_id_bounds
    )
    return materialize(
        losses.filter("least < most").select(*reports.columns).distinct(),
        "shared-losses",
    )
