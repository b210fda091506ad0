"""Aggregate claims by policy type, status and month. A null type or status forms its own group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyframe.functions.dates import month_start
from policyframe.functions.money import mean, ratio, total, total_or_zero

CLAIMS_VIEW = "claims"

TYPE_TOTALS_SQL = """
    SELECT policy_type,
           CAST(SUM(net_claim) AS DECIMAL(38, 2)) AS total_net_claim,
           COUNT(*) AS total_policies,
           (SELECT CAST(SUM(premium) AS DECIMAL(38, 2)) FROM IDENTIFIER(:view)) AS total_premium
    FROM IDENTIFIER(:view)
    GROUP BY policy_type
"""

# Statuses that get a dedicated column in the claim amount pivot, keyed by column name.
STATUS_COLUMNS = {"approved": "Approved", "pending": "Pending", "rejected": "Rejected"}


def type_figures(claims: DataFrame) -> DataFrame:
    """Return total net claims, row count, total premium and average claim amount per policy type."""
    return claims.groupBy("policy_type").agg(
        total("net_claim").alias("total_net_claim"),
        F.count("*").alias("total_policies"),
        total("premium").alias("total_premium"),
        mean("claim_amount").alias("avg_claim"),
    )


def type_totals(claims: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    """Return net claims and row counts per policy type, with the total premium across all types.

    Pass a precomputed ``type_figures`` result as ``aggregates`` to avoid an extra scan.
    """
    per_type = (type_figures(claims) if aggregates is None else aggregates).drop(
        "avg_claim"
    )
    # Both uses of ``per_type`` read all of its columns, so their plans match and Spark reuses one scan.
    grand_totals = per_type.agg(
        F.struct(*(F.sum(name).alias(name) for name in per_type.columns[1:]))
    )
    return per_type.withColumn(
        "total_premium",
        F.coalesce(grand_totals.scalar()["total_premium"], "total_premium"),
    )


def publish_view(claims: DataFrame, view: str = CLAIMS_VIEW) -> DataFrame:
    """Register the claims, including ``net_claim``, as a temporary view and return them unchanged."""
    claims.createOrReplaceTempView(view)
    return claims


def type_totals_from_view(spark: SparkSession, view: str = CLAIMS_VIEW) -> DataFrame:
    """Run the SQL equivalent of ``type_totals`` against a registered view."""
    return spark.sql(TYPE_TOTALS_SQL, args={"view": view})


def amounts_by_status(claims: DataFrame) -> DataFrame:
    """Pivot claim amounts by status for each policy type. The cells sum to the grand total."""
    status = F.col("claim_status")
    amount = F.col("claim_amount")
    conditions = {name: status == value for name, value in STATUS_COLUMNS.items()}
    conditions |= {
        "other_status": ~status.isin(*STATUS_COLUMNS.values()),
        "no_status": status.isNull(),
    }
    agg_exprs = [
        total_or_zero(F.when(condition, amount)).alias(name)
        for name, condition in conditions.items()
    ]
    return claims.groupBy("policy_type").agg(*agg_exprs)


def subtotals(claims: DataFrame) -> DataFrame:
    """Aggregate counts, net claims and premiums by policy type and status, with subtotals and a grand total.

    The cube runs on pre-aggregated totals to avoid expanding every claim into four rows.
    """
    keys = ["policy_type", "claim_status"]
    pre_aggregated = claims.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.sum("net_claim").alias("net"),
        F.sum("premium").alias("premium"),
    )
    level = F.lit(["type_status", "type", "status", "all"])[F.grouping_id()]
    cube = pre_aggregated.cube(*keys).agg(
        level.alias("total_level"),
        F.sum("rows").alias("claim_count"),
        total("net").alias("total_net_claim"),
        total("premium").alias("total_premium"),
    )
    return cube.select(
        "total_level", *keys, "claim_count", "total_net_claim", "total_premium"
    )


def loss_ratios(claims: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each policy type's loss ratio (net claims / premiums), before and after its maximum rate factor.

    Only claims with a non-null net amount and a positive premium are included.
    """
    totals = (
        claims.filter("net_claim IS NOT NULL AND premium > 0")
        .groupBy("policy_type")
        .agg(
            F.count("*").alias("claim_count"),
            total("net_claim").alias("total_net_claim"),
            total("premium").alias("total_premium"),
        )
        .withColumn(
            "loss_ratio", ratio(F.col("total_net_claim"), F.col("total_premium"))
        )
    )
    max_rates = rates.groupBy("policy_type").agg(
        F.max("rate_factor").alias("rate_factor")
    )
    with_rates = totals.join(max_rates, "policy_type", "left")
    return with_rates.withColumn(
        "rated_loss_ratio", ratio(F.col("loss_ratio"), F.col("rate_factor"))
    )


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Return monthly net claims per policy type, with the month-over-month change and running total."""
    monthly = (
        claims.filter("reported_at IS NOT NULL")
        .groupBy("policy_type", month_start("reported_at").alias("month_start"))
        .agg(
            F.count("*").alias("claim_count"),
            total_or_zero("net_claim").alias("total_net_claim"),
        )
    )
    # Each window partition has at most one row per month, regardless of claim volume.
    window = Window.partitionBy("policy_type").orderBy("month_start")
    net = F.col("total_net_claim")
    has_previous_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly.withColumns(
        {
            "net_change": F.when(has_previous_month, net - F.lag(net).over(window)),
            "running_net_claim": F.sum(net).over(window),
        }
    )
