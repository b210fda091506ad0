"""Schemas for the claims table and its change log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

CLAIMS_SCHEMA = StructType(
    [
        StructField("policy_id", LongType()),
        StructField("policy_type", StringType()),
        StructField("customer_name", StringType()),
        StructField("claim_amount", MONEY),
        StructField("recovery_amount", MONEY),
        StructField("premium", MONEY),
        StructField("claim_status", StringType()),
        StructField("reported_at", TimestampNTZType()),
    ]
)
CLAIM_COLUMNS = tuple(CLAIMS_SCHEMA.fieldNames())

CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_type", StringType()),
        StructField("changed_at", TimestampNTZType()),
        *CLAIMS_SCHEMA.fields,
        StructField("booked_net", DecimalType(15, 4)),
    ]
)

# Columns required by the sections of the full run; customer name and reporting time are optional.
REQUIRED_CLAIM_COLUMNS = tuple(
    name for name in CLAIM_COLUMNS if name not in ("customer_name", "reported_at")
)


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or fail fast with ``MissingColumnError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The {table_name} table lacks {missing}; it has {df.columns}."
        )
    return df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. Unlike one from ``createDataFrame``, it starts no Python workers."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
