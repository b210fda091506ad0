"""Assign claims to handlers.

A claim is assigned to every handler of its policy. If the policy has none, it falls back to every
handler of its policy type, and then to a null handler.

Claims with the same policy and type share handlers, so they are reduced to a few rows before the
join. This avoids a row explosion for fleet policies with many claims and many handlers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.money import total
from policyframe.functions.scoring import is_high_risk
from policyframe.operators.joins import join_lookup
from policyframe.operators.selection import top_n_per_group
from policyframe.workspace import materialize

_ASSIGNMENT_KEYS = ("policy_id", "policy_type")


def summarize_workload(
    claims: DataFrame, policy_handlers: DataFrame, type_handlers: DataFrame
) -> DataFrame:
    """Return total, pending and high-risk claim counts and net amount per handler; shared claims count for each."""
    counts = {
        "claim_count": F.count("*"),
        "pending_count": F.count_if(F.col("claim_status") == "Pending"),
        "high_risk_count": F.count_if(is_high_risk()),
    }
    policy_totals = claims.groupBy(*_ASSIGNMENT_KEYS).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("net_claim").alias("net_claim")
    )
    return (
        _assign_handlers(policy_totals, policy_handlers, type_handlers)
        .groupBy("handler_name")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            total("net_claim").alias("total_net_claim")
        )
    )


def get_urgent_claims(
    claims: DataFrame,
    policy_handlers: DataFrame,
    type_handlers: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return each handler's top ``count`` pending high-risk claims by net amount, breaking ties by oldest first."""
    urgent = claims.filter((F.col("claim_status") == "Pending") & is_high_risk())
    projected = urgent.select(*_ASSIGNMENT_KEYS, "reported_at", "net_claim")
    order = [
        F.desc("net_claim"),
        F.asc_nulls_last("reported_at"),
        F.asc_nulls_last("policy_id"),
    ]
    candidates = top_n_per_group(
        projected, _ASSIGNMENT_KEYS, order, count, "position"
    ).drop("position")
    assigned = _assign_handlers(candidates, policy_handlers, type_handlers)
    queues = top_n_per_group(assigned, ["handler_name"], order, count, "position")
    return queues.select(
        "handler_name", "position", "policy_id", "reported_at", "net_claim"
    )


def _assign_handlers(
    reduced_claims: DataFrame, policy_handlers: DataFrame, type_handlers: DataFrame
) -> DataFrame:
    """Add ``handler_name`` to claims already reduced per policy and type, repeating each row per handler."""

    def prepare_lookup(handlers: DataFrame, key: str) -> DataFrame:
        return materialize(
            handlers.select(key, "handler_name").dropna().distinct(), "handlers"
        )

    by_policy = join_lookup(
        reduced_claims,
        prepare_lookup(policy_handlers, "policy_id"),
        ["policy_id"],
        facts_may_be_hot=False,
    )
    with_fallback_key = by_policy.withColumn(
        "_open_type", F.when(F.isnull("handler_name"), F.col("policy_type"))
    )
    fallback_handlers = prepare_lookup(type_handlers, "policy_type").toDF(
        "_open_type", "_deputy"
    )
    by_type = join_lookup(with_fallback_key, fallback_handlers, ["_open_type"])
    return by_type.select(
        *reduced_claims.columns,
        F.coalesce("handler_name", "_deputy").alias("handler_name")
    )
