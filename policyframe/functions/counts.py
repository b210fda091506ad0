"""Overflow-safe pair counts. About three billion rows with the same key are enough to overflow a bigint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_pair_count(row_count: Column) -> Column:
    """Return ``row_count`` squared as a ``decimal(38, 0)``, which fits the square of any bigint."""
    decimal_count = row_count.cast("decimal(19, 0)")
    return decimal_count * decimal_count


def with_bigint_count(df: DataFrame, column_name: str) -> DataFrame:
    """Cast a count column to bigint, failing the job on overflow."""
    count = F.col(column_name)
    hint = "which is too large for a bigint. Set the option wide_counts to get it as a decimal."
    error_message = F.concat(
        F.lit(f"{column_name} is "), count.cast("string"), F.lit(f", {hint}")
    )
    return df.withColumn(
        column_name, F.coalesce(count.try_cast("long"), F.raise_error(error_message))
    )
