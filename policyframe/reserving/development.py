"""Loss development triangles and chain-ladder projections of ultimate net losses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.changes.versions import build_claim_versions
from policyframe.functions.dates import month_start, calendar_months_between
from policyframe.functions.money import clamp, ratio, total_or_zero
from policyframe.operators.joins import join_aggregates
from policyframe.quality.spelling import most_common_spelling
from policyframe.reserving.cost import NON_PAYABLE_STATUSES, is_payable
from policyframe.workspace import materialize

_COHORT = ("policy_type", "report_month")


def build_loss_triangle(
    claims: DataFrame,
    changes: DataFrame,
    months: int = 12,
    costless_statuses: Sequence[str] = NON_PAYABLE_STATUSES,
) -> DataFrame:
    """Compute ``incurred_net`` as of the end of each ``development_month``, by policy type and report month.

    Development month 0 is the report month. The triangle extends to the latest month in the
    data. Development is capped at ``months``, which also includes all later changes.

    A claim contributes nothing while its status is in ``costless_statuses``, so a rejection reverses its amount.
    Policy types that differ only in case and surrounding whitespace are merged under their most common spelling.
    """

    def to_development_month(time_col: str) -> Column:
        return F.when(
            F.isnotnull(time_col),
            clamp(calendar_months_between("reported_at", time_col), 0, months),
        )

    dimensions = ["policy_type", "claim_status"]
    versions = build_claim_versions(
        claims.filter("reported_at IS NOT NULL"), changes, [*dimensions, "net_claim"]
    )
    intervals = versions.groupBy(
        *dimensions,
        month_start("reported_at").alias("report_month"),
        to_development_month("valid_from").alias("known_from"),
        to_development_month("valid_to").alias("replaced_in"),
    )
    intervals = intervals.agg(
        F.count("*").alias("versions"), F.sum("net_claim").alias("net_claim")
    )
    payable_net = F.when(is_payable(costless_statuses), F.col("net_claim"))
    intervals = materialize(
        intervals.withColumn("net_claim", payable_net), "development"
    )

    last_activity = F.add_months(
        "report_month", F.greatest("known_from", "replaced_in")
    )
    with_valuation = _standardize_policy_types(intervals).withColumn(
        "valued_in", intervals.agg(F.max(last_activity)).scalar()
    )
    ages = F.sequence(
        F.lit(0),
        F.least(calendar_months_between("report_month", "valued_in"), F.lit(months)),
    )

    def cumulative_net(month_col: str) -> Column:
        return total_or_zero(
            F.when(F.col(month_col) <= F.col("development_month"), F.col("net_claim"))
        )

    return (
        with_valuation.withColumn("development_month", F.explode(ages))
        .groupBy(*_COHORT, "development_month")
        .agg(
            (cumulative_net("known_from") - cumulative_net("replaced_in")).alias(
                "incurred_net"
            )
        )
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project each cohort's latest incurred amount from ``build_loss_triangle`` to its ``ultimate_net``.

    Uses volume-weighted link ratios from older cohorts of the same policy type. A ratio defaults to 1.0
    unless both of its totals are positive. ``reserve`` is the ultimate amount minus the incurred amount.
    """
    # Each window partition has at most one row per development month.
    incurred = F.col("incurred_net")
    next_incurred = F.col("next_incurred_net")
    cohort_window = Window.partitionBy(*_COHORT).orderBy("development_month")
    with_next = triangle.withColumn(
        "next_incurred_net", F.lead(incurred).over(cohort_window)
    )

    keys = ["policy_type", "development_month"]
    current_total = F.sum(F.when(next_incurred.isNotNull(), incurred))
    next_total = F.sum(next_incurred)
    link_ratio = F.when(
        (current_total > 0) & (next_total > 0), ratio(next_total, current_total)
    ).otherwise(1.0)
    to_ultimate_window = Window.partitionBy("policy_type").orderBy(
        F.desc("development_month")
    )
    factors = (
        with_next.groupBy(*keys)
        .agg(link_ratio.alias("growth"))
        .select(
            *keys,
            F.product("growth").over(to_ultimate_window).alias("development_factor"),
        )
    )

    factor = F.col("development_factor")
    latest_diagonal = with_next.filter(next_incurred.isNull()).drop("next_incurred_net")
    return join_aggregates(latest_diagonal, factors, keys).withColumns(
        {"ultimate_net": incurred * factor, "reserve": incurred * (factor - 1)}
    )


def _standardize_policy_types(intervals: DataFrame) -> DataFrame:
    type_counts = intervals.groupBy("policy_type").agg(F.sum("versions").alias("uses"))
    lookup = type_counts.select(
        "policy_type", most_common_spelling("policy_type", "uses").alias("standard")
    )
    return join_aggregates(intervals, lookup, ["policy_type"]).withColumn(
        "policy_type", F.col("standard")
    )
