"""Column profiling for tables with any schema.

Each column is read and aggregated separately, in parallel within one job. A columnar source is still
scanned only once overall, whereas a single wide aggregate would shuffle each value in a full-width row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructField

from policyframe.functions.money import mean
from policyframe.functions.names import column
from policyframe.operators.skew import limit_sketch_partitions
from policyframe.sources.schemas import empty_table

CATEGORY_COLUMNS = ("policy_type", "claim_status", "customer_name")

# A quartile's rank error is at most the number of values divided by this accuracy.
QUARTILE_ACCURACY = 20_000

_NUMERIC_PROFILE = """
    column_name string, value_count long, min_value double, p25 double, p50 double, p75 double,
    max_value double, mean double, stddev double
"""


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each distinct ``value`` of a column, including null, with its ``row_count``."""
    return df.groupBy(column(name).alias("value")).agg(F.count("*").alias("row_count"))


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and nullability without reading any rows."""
    field_structs = [
        F.struct(
            *map(
                F.lit,
                (position, field.name, field.dataType.simpleString(), field.nullable),
            )
        )
        for position, field in enumerate(df.schema, 1)
    ]
    fields_df = df.sparkSession.range(1).select(F.inline(F.array(*field_structs)))
    return fields_df.toDF("position", "column_name", "data_type", "nullable")


def column_profile(
    df: DataFrame, counted: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return each column's position and data type, with exact row, null and distinct counts.

    To reuse precomputed ``value_counts`` results, pass them as ``counted``, keyed by column name.
    """
    count_dfs = [
        _get_value_counts(df, field.name, counted).select(
            F.lit(position).alias("position"),
            F.isnull("value").alias("is_null"),
            "row_count",
        )
        for position, field in enumerate(df.schema, 1)
    ]
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholders_df = schema_report(df).select("position", F.lit(True), F.lit(0))
    column_name, data_type = (
        F.lit(list(values))[F.col("position") - 1]
        for values in zip(*df.dtypes, strict=True)
    )
    return (
        reduce(DataFrame.union, [*count_dfs, placeholders_df])
        .groupBy("position")
        .agg(
            column_name.alias("column_name"),
            data_type.alias("data_type"),
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("row_count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, sample standard deviation and approximate quartiles per numeric column."""
    summary_dfs = [
        _summarize(df, field)
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    return reduce(
        DataFrame.union, summary_dfs, empty_table(df.sparkSession, _NUMERIC_PROFILE)
    )


def top_values(
    df: DataFrame,
    count: int = 10,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    counted: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the ``count`` most frequent values of each listed column, skipping missing columns.

    Null counts as a value. Ties are broken by ascending string value, so the result is deterministic.
    See ``column_profile`` for ``counted``.
    """
    sort_order = [F.desc("row_count"), "column_value"]
    top_df = empty_table(
        df.sparkSession, "column_name string, column_value string, row_count long"
    )
    for name in columns:
        if name in df.columns:
            counts_df = _get_value_counts(df, name, counted).select(
                F.lit(name), F.col("value").cast("string"), "row_count"
            )
            top_df = top_df.union(
                counts_df.toDF(*top_df.columns).orderBy(*sort_order).limit(count)
            )
    position = F.row_number().over(
        Window.partitionBy("column_name").orderBy(*sort_order)
    )
    return top_df.select(
        "column_name", position.alias("position"), "column_value", "row_count"
    )


def _get_value_counts(
    df: DataFrame, name: str, counted: Mapping[str, DataFrame] | None
) -> DataFrame:
    return counted[name] if counted and name in counted else value_counts(df, name)


def _summarize(df: DataFrame, field: StructField) -> DataFrame:
    source_col = column(field.name)
    values_df = limit_sketch_partitions(
        df.select(source_col.alias("exact"), source_col.cast("double").alias("value"))
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return values_df.agg(
        F.lit(field.name),
        F.count("value"),
        F.min("value"),
        *(quartiles[index] for index in range(3)),
        F.max("value"),
        mean("exact") if isinstance(field.dataType, DecimalType) else F.avg("value"),
        F.stddev_samp("value"),
    )
