"""Conform the rate, handler and status lookup tables to standard column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.names import make_unique_names
from policyframe.sources.schemas import MONEY, require_columns
from policyframe.sources.tables import read_table

# Aliases for each standard column name. Matching is case-sensitive, and earlier aliases take precedence.
COLUMN_ALIASES = {
    "rate_factor": ("Rate", "rate", "rateFactor"),
    "handler_name": ("HandlerName", "handler", "name"),
    "status_description": ("StatusDescription", "description", "status_desc"),
    "amount": ("Amount", "claim_amount", "ClaimAmount"),
    "claim_status": ("Status", "status", "claimStatus"),
    "policy_type": ("PolicyType", "policyType"),
}


def conform_rates(table: DataFrame) -> DataFrame:
    """Conform a rate table, raising an error if ``policy_type`` or ``rate_factor`` is missing."""
    return require_columns(
        _standardize_column_names(table, ["rate_factor"]),
        ["policy_type", "rate_factor"],
        "rate",
    )


def conform_handlers(table: DataFrame, key: str = "policy_type") -> DataFrame:
    """Conform a handler table, requiring the join ``key`` and adding a null ``handler_name`` if it is missing."""
    renamed = require_columns(
        _standardize_column_names(table, ["handler_name"]), [key], "handler"
    )
    return _ensure_string_column(renamed, "handler_name")


def conform_statuses(
    table: DataFrame, keys: Sequence[str] = ("claim_status",)
) -> DataFrame:
    """Conform a status table to have the join ``keys``, a ``status_description`` and an optional ``amount``."""
    renamed = _standardize_column_names(
        table, ["claim_status", "policy_type", "amount", "status_description"]
    )
    return _ensure_string_column(
        require_columns(renamed, keys, "status"), "status_description"
    )


def union_lookups(
    rates: DataFrame, handlers: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Union the standard columns of the three conformed tables, tagging each row with its source table."""
    status_columns = ["policy_type", "claim_status", "amount", "status_description"]
    label = "table_name"
    combined = rates.select(
        F.lit("policy_rates").alias(label), "policy_type", "rate_factor"
    )
    for lookup in (
        handlers.select(
            F.lit("claim_handlers").alias(label), "policy_type", "handler_name"
        ),
        statuses.select(
            F.lit("claim_statuses").alias(label),
            *(c for c in status_columns if c in statuses.columns)
        ),
    ):
        combined = combined.unionByName(lookup, allowMissingColumns=True)
    if "amount" not in combined.columns:
        combined = combined.withColumn("amount", F.lit(None).cast(MONEY))
    return combined.select(
        label, "policy_type", "rate_factor", "handler_name", *status_columns[1:]
    )


def read_rates(
    spark: SparkSession, data_dir: str, table: str = "policy_rates"
) -> DataFrame:
    """Read and conform the rate table from a Parquet directory."""
    return conform_rates(read_table(spark, data_dir, table))


def read_handlers(
    spark: SparkSession,
    data_dir: str,
    table: str = "claim_handlers",
    key: str = "policy_type",
) -> DataFrame:
    """Read and conform a handler table from a Parquet directory."""
    return conform_handlers(read_table(spark, data_dir, table), key)


def read_statuses(
    spark: SparkSession,
    data_dir: str,
    table: str = "claim_statuses",
    keys: Sequence[str] = ("claim_status",),
) -> DataFrame:
    """Read and conform the status table from a Parquet directory."""
    return conform_statuses(read_table(spark, data_dir, table), keys)


def _standardize_column_names(
    table: DataFrame, standard_names: Iterable[str]
) -> DataFrame:
    """Rename aliases to standard names, suffixing columns that collide under Spark's case-insensitive resolution."""
    renames = {}
    for standard_name in standard_names:
        matches = [
            name
            for name in (standard_name, *COLUMN_ALIASES[standard_name])
            if name in table.columns
        ]
        if matches:
            renames[matches[0]] = standard_name
    other_columns = [name for name in table.columns if name not in renames]
    renames |= zip(
        other_columns,
        make_unique_names(other_columns, taken=renames.values()),
        strict=True,
    )
    return table.toDF(*map(renames.get, table.columns))


def _ensure_string_column(table: DataFrame, name: str) -> DataFrame:
    return (
        table
        if name in table.columns
        else table.withColumn(name, F.lit(None).cast("string"))
    )
