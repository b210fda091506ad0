"""Streaming jobs for incoming claims.

Claims can arrive months late and must still be counted, so these jobs use no watermarks. Every stateful
operation is an aggregation: tasks pre-aggregate before the shuffle, and state is one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe.functions.dates import month_number
from policyframe.functions.money import total
from policyframe.functions.rules import (
    ALLOWED_STATUSES,
    failed_rules,
    fails_any,
    row_rules,
)
from policyframe.functions.scoring import POLICY_STATUS, is_high_risk
from policyframe.operators.joins import join_lookup
from policyframe.quality.checks import count_failures
from policyframe.sinks.commits import CommitLog
from policyframe.streaming.runner import StreamJob, upsert_aggregate_stream


def type_totals(claims: DataFrame, output_dir: str) -> StreamJob:
    """Aggregate the row count, net claim and premium totals, and largest claim per policy type."""
    totals = claims.groupBy("policy_type").agg(
        F.count("*").alias("total_policies"),
        total("net_claim").alias("total_net_claim"),
        total("premium").alias("total_premium"),
        F.max("claim_amount").alias("largest_claim"),
    )
    return upsert_aggregate_stream(totals, ["policy_type"], output_dir)


def daily_volume(claims: DataFrame, output_dir: str) -> StreamJob:
    """Aggregate claim count, high-risk count and net amount by report date and policy type, including late claims."""
    totals = (
        claims.filter("reported_at IS NOT NULL")
        .groupBy(F.to_date("reported_at").alias("report_date"), "policy_type")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
            total("net_claim").alias("total_net_claim"),
        )
    )
    return upsert_aggregate_stream(
        totals, ["report_date", "policy_type"], output_dir, month_number("report_date")
    )


def track_duplicate_policies(claims: DataFrame, output_dir: str) -> StreamJob:
    """Track duplicate policy IDs with their first and last reporting times."""
    policy_counts = (
        claims.filter("policy_id IS NOT NULL")
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )
    return upsert_aggregate_stream(
        policy_counts.filter("row_count > 1"),
        ["policy_id"],
        output_dir,
        large_state=True,
    )


def quality_monitor(
    claims: DataFrame,
    output_dir: str,
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES,
) -> StreamJob:
    """Track total failures per row rule; write invalid claims with ``failed_rules`` to ``<output_dir>/quarantine``."""
    spark = claims.sparkSession
    rules = row_rules(allowed_statuses)

    def get_invalid_rows(df: DataFrame) -> DataFrame:
        return df.filter(fails_any(rules)).withColumn(
            "failed_rules", failed_rules(rules)
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in counts_df.columns)
        )

    quarantine = CommitLog(
        spark, f"{output_dir}/quarantine", get_invalid_rows(claims).schema
    )
    counts = CommitLog(
        spark, f"{output_dir}/counts", count_failures(claims, rules).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch_id, get_invalid_rows(batch))
        # The small quarantine output contains every failure, so count there to avoid rescanning the batch's columns.
        failures = count_failures(quarantine.read([batch_id]), rules).withColumn(
            "checked_count", F.lit(batch.count())
        )
        counts.write(
            batch_id,
            sum_counts(
                failures.unionByName(counts.read([batch_id - 1] if batch_id else []))
            ),
        )

    def read_rule_counts() -> DataFrame:
        latest = sum_counts(counts.read(counts.numbers()[-1:]))
        per_rule = latest.unpivot("checked_count", None, "rule_name", "failed_count")
        return per_rule.select("rule_name", "checked_count", "failed_count")

    return StreamJob(
        output_dir, claims.writeStream.foreachBatch(write_batch), read_rule_counts
    )


def scored_export(
    claims: DataFrame, rates: DataFrame, handlers: DataFrame, output_dir: str
) -> StreamJob:
    """Enrich claims with risk status, rates and handlers, and append them to ``<output_dir>/scored`` as Parquet.

    Read the output with Spark, which uses the sink's metadata log to skip files from interrupted batches.
    """
    spark = claims.sparkSession
    path = f"{output_dir}/scored"
    status = POLICY_STATUS.column().alias("policy_status")
    scored = claims.select(
        "policy_id", "policy_type", "reported_at", "net_claim", status
    )
    with_rates = join_lookup(
        scored, rates.select("policy_type", "rate_factor"), ["policy_type"]
    )
    enriched = join_lookup(
        with_rates, handlers.select("policy_type", "handler_name"), ["policy_type"]
    )
    writer = enriched.writeStream.format("parquet").option("path", path)
    return StreamJob(
        output_dir, writer, lambda: spark.read.schema(enriched.schema).parquet(path)
    )
