"""Join claims to conformed lookup tables and policy type aggregates, and count self-join matches.

Join keys use exact equality and null keys never match. Duplicate keys in a lookup table fan out the
matching claims; use ``policyframe.enrichment.audit`` to detect them before joining.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.counts import ordered_pair_count
from policyframe.functions.names import make_unique_names
from policyframe.operators.joins import join_lookup, join_summary
from policyframe.reports.ranking import count_amount_ties
from policyframe.reports.totals import type_figures
from policyframe.sources.schemas import require_columns
from policyframe.workspace import materialize


def attach(
    claims: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    prefix: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table to the claims, adding ``prefix`` to lookup columns whose names conflict."""
    require_columns(claims, join_keys, "claims")
    claim_columns = {name.casefold() for name in claims.columns}
    conflicts = [
        name
        for name in lookup.columns
        if name not in join_keys and name.casefold() in claim_columns
    ]
    prefixed = make_unique_names(
        (f"{prefix}_{name}" for name in conflicts), [*claims.columns, *lookup.columns]
    )
    return join_lookup(
        claims,
        lookup.withColumnsRenamed(dict(zip(conflicts, prefixed, strict=True))),
        join_keys,
        how,
    )


def with_rates(claims: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Return each claim's policy type, amount and rate factor. An ``inner`` join drops unmatched claims."""
    amounts = claims.select("policy_type", "claim_amount")
    return join_lookup(
        amounts, rates.select("policy_type", "rate_factor"), ["policy_type"], how
    )


def with_rates_and_handlers(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    handler_key: str = "policy_type",
) -> DataFrame:
    """Return each claim's handler key, policy type and amount, with one row per matching rate and handler pair."""
    claim_columns = dict.fromkeys([handler_key, "policy_type", "claim_amount"])
    amounts = require_columns(claims, claim_columns, "claims").select(*claim_columns)
    # Join handlers first: that table may be large, so any shuffle happens while the claim rows are narrowest.
    with_handlers = join_lookup(
        amounts, handlers.select(handler_key, "handler_name"), [handler_key]
    )
    enriched = join_lookup(
        with_handlers, rates.select("policy_type", "rate_factor"), ["policy_type"]
    )
    return enriched.select(*claim_columns, "rate_factor", "handler_name")


def enrich(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    statuses: DataFrame,
    handler_key: str = "policy_type",
    status_keys: Sequence[str] = ("claim_status",),
) -> DataFrame:
    """Left join the claims to the rate, handler and status tables, keeping all columns.

    If the status table has one row per status and policy type, pass both columns as ``status_keys``.
    Otherwise each claim fans out to one row per policy type.
    """
    claims_with_rates = attach(claims, rates, ["policy_type"], "rate")
    claims_with_handlers = attach(claims_with_rates, handlers, [handler_key], "handler")
    return attach(claims_with_handlers, statuses, status_keys, "status")


def with_type_summary(
    claims: DataFrame, type_aggregates: DataFrame | None = None
) -> DataFrame:
    """Return each claim's type and amount with the type's total net claim and average (null if the type is null).

    Pass a materialized ``type_figures`` result as ``type_aggregates`` to avoid an extra scan.
    """
    summary_columns = ["policy_type", "total_net_claim", "avg_claim"]
    if type_aggregates is None:
        type_aggregates = materialize(
            type_figures(claims).select(*summary_columns), "type-summary"
        )
    summary = type_aggregates.filter("policy_type IS NOT NULL").select(*summary_columns)
    return join_summary(
        claims.select("policy_type", "claim_amount"), summary, ["policy_type"]
    )


def count_self_join_matches(
    claims: DataFrame, tie_counts: DataFrame | None = None
) -> DataFrame:
    """Count the rows per key of a self-join on policy type and amount, without running the join.

    Pairs are ordered and include self-matches, so a group of n claims produces n^2 pairs.
    ``pair_count`` is a ``decimal(38, 0)`` and is exact for any group size.
    Pass an existing ``count_amount_ties`` result as ``tie_counts`` to avoid a shuffle.
    """
    return (
        (count_amount_ties(claims) if tie_counts is None else tie_counts)
        .filter("policy_type IS NOT NULL AND claim_amount IS NOT NULL")
        .withColumnRenamed("tie_rows", "claim_count")
        .withColumn("pair_count", ordered_pair_count(F.col("claim_count")))
    )
