"""Hot key detection, salting and range bucketing for skewed data.

These helpers affect only how rows are partitioned, never the query result.
"""

import logging
import math
import sys
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.names import hashable_columns

SAMPLE_FRACTION_SETTING = "spark.policyframe.skew.sampleFraction"
MIN_HOT_ROWS_SETTING = "spark.policyframe.skew.minHotRows"
MAX_PARTIAL_SKETCHES = 8192
SAMPLES_PER_RANGE = 30

_POSITION = "_position"

_log = logging.getLogger(__name__)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the salt bucket count, sized so that even a key on every row fills only half a partition per bucket."""
    return 2 * shuffle_partitions(spark)


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the non-null values of ``key`` that would each fill more than half of a shuffle partition."""
    return list(estimate_frequent_values(df, key))


def estimate_frequent_values(
    df: DataFrame, key: Column, one_in_n: int | None = None
) -> dict[object, float]:
    """Estimate row counts for the non-null ``key`` values whose sampled frequency exceeds ``1 / one_in_n``.

    The default threshold selects the hot keys. Fewer than ``one_in_n`` values are returned regardless
    of table size, and each appears at least twice in the sample.
    """
    spark = df.sparkSession
    fraction = float(spark.conf.get(SAMPLE_FRACTION_SETTING, "0.01"))
    min_count = max(2.0, fraction * int(spark.conf.get(MIN_HOT_ROWS_SETTING, "1000")))
    counts_df = (
        df.select(key.alias("value"))
        .dropna()
        .sample(fraction=fraction, seed=0)
        .groupBy("value")
        .count()
    )
    freq = F.col("count")
    total = counts_df.agg(F.sum("count")).scalar()
    frequent_df = counts_df.filter(
        (freq >= min_count)
        & (freq * (one_in_n or get_salt_bucket_count(spark)) > total)
    )
    estimates = {value: count / fraction for value, count in frequent_df.collect()}
    _log.info(
        "%d common values of %s hold about %d rows",
        len(estimates),
        key,
        sum(estimates.values()),
    )
    return estimates


def salt(df: DataFrame, num_buckets: int | None = None) -> Column:
    """Return a salt in ``[0, num_buckets)``. The bucket count defaults to ``get_salt_bucket_count``.

    The salt hashes a row's values, partition ID and file row index, so duplicate rows are spread
    out too. It does not depend on row arrival order, so a task retried after executor loss assigns
    every row to the same bucket. The exception is the output of ``distinct``, which keeps the row
    index of whichever duplicate arrived first: ``materialize`` it before salting.
    """
    row_hash = F.xxhash64(
        F.spark_partition_id(), _file_row_index(df), *hashable_columns(df).values()
    )
    return F.pmod(
        row_hash, F.lit(num_buckets or get_salt_bucket_count(df.sparkSession))
    ).cast("int")


def compute_range_boundaries(
    df: DataFrame, sort_key: Column, expected_rows: float
) -> list[float]:
    """Return approximate quantiles that split the numeric ``sort_key`` into ``get_salt_bucket_count`` ranges.

    Nulls are ignored. ``expected_rows`` estimates the non-null row count and keeps the sample size constant.
    """
    num_ranges = get_salt_bucket_count(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / expected_rows)
    sample_df = df.select(sort_key.cast("double").alias(_POSITION)).sample(
        fraction=fraction, seed=0
    )
    return sample_df.approxQuantile(
        _POSITION, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )


def assign_range_ids(
    df: DataFrame, sort_key: Column, boundaries: Iterable[float], output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of distinct ``boundaries`` at or below ``sort_key``, or null for a null key."""
    # Bucketizer requires at least two buckets, so use an unreachable split if there are no boundaries.
    splits = [-math.inf, *sorted(set(boundaries) or {sys.float_info.max}), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=_POSITION, outputCol=output_col, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn(_POSITION, sort_key.cast("double"))
    )
    return bucketed_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
        _POSITION
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the input partitions of a sketch aggregate, since a single task must merge all partial sketches."""
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def _file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its source Parquet file, or 0 if it was not read from Parquet."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return F.lit(0)
    return row_index
