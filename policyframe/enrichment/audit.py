"""Compute join cardinalities from per-key counts without running the joins, and reconcile their output."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.enrichment.joins import count_self_join_matches
from policyframe.functions.money import total_or_zero
from policyframe.sources.schemas import require_columns


def compute_join_sizes(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    handler_key: str = "policy_type",
    ties: DataFrame | None = None,
) -> DataFrame:
    """Return the row count of each join in the joins section as an exact ``decimal(38, 0)``.

    See ``count_self_join_matches`` for ``ties``.
    """
    self_join_size = count_self_join_matches(claims, ties).agg(
        F.lit("self_match"), F.zeroifnull(F.sum("pair_count"))
    )
    sizes = compute_lookup_join_sizes(claims, rates, handlers, handler_key)
    return sizes.unpivot([], None, "join_name", "row_count").union(self_join_size)


def compute_lookup_join_sizes(
    claims: DataFrame, rates: DataFrame, handlers: DataFrame, handler_key: str
) -> DataFrame:
    """Return one row of join sizes: ``inner_rates``, ``left_rates``, ``rates_handlers`` and ``type_summary``."""
    keys = dict.fromkeys(["policy_type", handler_key])
    counts_by_type = (
        require_columns(claims, keys, "claims")
        .groupBy(*keys)
        .agg(F.count("*").alias("claims"))
        .join(
            _count_rows_per_key(handlers, [handler_key], "handlers"),
            handler_key,
            "left",
        )
        .groupBy("policy_type")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum(F.col("claims") * _left_join_multiplicity("handlers")).alias(
                "handled"
            ),
        )
        .join(
            _count_rows_per_key(rates, ["policy_type"], "rates"), "policy_type", "left"
        )
    )
    rows_per_type = {
        "inner_rates": F.col("claims") * F.col("rates"),
        "left_rates": F.col("claims") * _left_join_multiplicity("rates"),
        "rates_handlers": F.col("handled") * _left_join_multiplicity("rates"),
        "type_summary": F.col("claims"),
    }
    return counts_by_type.agg(
        *(F.zeroifnull(F.sum(rows)).alias(name) for name, rows in rows_per_type.items())
    )


def check_key_coverage(
    claims: DataFrame, rates: DataFrame, handlers: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the row counts on both sides and a match ``verdict`` for every key of each lookup join."""
    joins = {
        "policy_rates": (rates, "policy_type"),
        "claim_handlers": (handlers, "policy_type"),
        "claim_statuses": (statuses, "claim_status"),
    }
    claim_keys = F.create_map(
        *(
            part
            for name, (_, key) in joins.items()
            for part in (F.lit(name), F.col(key))
        )
    )
    claim_side = (
        claims.groupBy("policy_type", "claim_status")
        .count()
        .select(F.explode(claim_keys), "count", F.lit(0))
    )
    lookup_sides = [
        table.select(F.lit(name), key, F.lit(0), F.lit(1))
        for name, (table, key) in joins.items()
    ]
    claim_rows = F.col("claim_rows")
    reference_rows = F.col("reference_rows")
    match_status = (
        F.when(F.isnull("key_value"), "null_key")
        .when(claim_rows == 0, "unused")
        .when(reference_rows == 0, "missing")
        .when(reference_rows == 1, "single")
        .otherwise("multiplies")
    )
    return (
        reduce(DataFrame.union, lookup_sides, claim_side)
        .toDF("table_name", "key_value", "claim_rows", "reference_rows")
        .groupBy("table_name", "key_value")
        .agg(
            F.sum(claim_rows).alias("claim_rows"),
            F.sum(reference_rows).alias("reference_rows"),
        )
        .withColumn("verdict", match_status)
    )


def reconcile(
    exported: DataFrame,
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    statuses: DataFrame,
    handler_key: str = "policy_type",
    status_keys: Sequence[str] = ("claim_status",),
) -> DataFrame:
    """Compute control totals per policy type for an export of ``joins.enrich`` with the same tables and keys.

    Join fan-out duplicates claims, so the export cannot be compared with the source directly. Instead, its row
    count and net amount must equal the values expected from the per-key counts of the lookup tables.
    """
    group_keys = dict.fromkeys(["policy_type", *status_keys])
    fanout = _left_join_multiplicity("rates") * _left_join_multiplicity("statuses")
    # The handler key may be as granular as the policy, so resolve its fan-out first and then roll it up.
    expected_totals = (
        claims.groupBy(*dict.fromkeys([*group_keys, handler_key]))
        .agg(F.count("*").alias("claim_rows"), F.sum("net_claim").alias("claim_net"))
        .join(
            _count_rows_per_key(handlers, [handler_key], "handlers"),
            handler_key,
            "left",
        )
        .groupBy(*group_keys, _left_join_multiplicity("handlers").alias("handlers"))
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            F.sum("claim_net").alias("claim_net"),
        )
        .join(
            _count_rows_per_key(rates, ["policy_type"], "rates"), "policy_type", "left"
        )
        .join(
            _count_rows_per_key(statuses, status_keys, "statuses"),
            list(status_keys),
            "left",
        )
        .withColumns(
            {
                f"expected_{metric}": F.col(f"claim_{metric}")
                * (F.col("handlers") * fanout)
                for metric in ("rows", "net")
            }
        )
    )
    exported_totals = exported.groupBy("policy_type").agg(
        F.count("*").alias("exported_rows"), F.sum("net_claim").alias("exported_net")
    )
    prefixes = ("claim", "expected", "exported")
    return (
        expected_totals.unionByName(exported_totals, allowMissingColumns=True)
        .groupBy("policy_type")
        .agg(
            *(
                F.zeroifnull(F.sum(f"{prefix}_rows")).alias(f"{prefix}_rows")
                for prefix in prefixes
            ),
            *(
                total_or_zero(f"{prefix}_net").alias(f"{prefix}_net")
                for prefix in prefixes
            ),
        )
        .withColumn(
            "reconciled",
            F.expr("expected_rows = exported_rows AND expected_net = exported_net"),
        )
    )


def _count_rows_per_key(
    lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    return lookup.groupBy(*keys).agg(F.count("*").alias(count_col))


def _left_join_multiplicity(match_count_col: str) -> Column:
    """Return the number of rows a left join produces per claim: its match count, or 1 if unmatched."""
    return F.coalesce(match_count_col, F.lit(1))
