"""DataFrame size estimation for broadcast and repartitioning decisions."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from policyframe.functions.names import column

# Below this size per core, a table has too few row groups for the scan to use every core.
SMALL_BYTES_PER_CORE = 4 * 1024**2

_FIELD_BYTES = 8
_BYTE_SIZE = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNITS = ("", "k", "m", "g", "t", "p")

_log = logging.getLogger(__name__)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _BYTE_SIZE.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast threshold.

    Large files are ruled out without a scan. Small files can hold any number of duplicate rows, so they are measured.
    """
    size_bytes = estimated_bytes(df)
    threshold = broadcast_limit(df.sparkSession)
    if size_bytes <= threshold:
        row_bytes = sum(map(_field_bytes, df.schema), F.lit(_FIELD_BYTES).cast("long"))
        (size_bytes,) = df.coalesce(1).agg(F.zeroifnull(F.sum(row_bytes))).first()
    _log.info(
        "A table of %s has %d bytes; up to %d are broadcast",
        df.columns,
        size_bytes,
        threshold,
    )
    return size_bytes <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores, ahead of work that costs far more per row than a shuffle.

    A larger DataFrame already has enough read parallelism and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * SMALL_BYTES_PER_CORE
        else df
    )


def _field_bytes(field: StructField) -> Column | int:
    """Estimate a field's size in bytes, using string length as an order-of-magnitude proxy for nested types."""
    if isinstance(field.dataType, StringType | BinaryType):
        content = column(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        content = column(field.name).cast("string")
    else:
        return _FIELD_BYTES
    return _FIELD_BYTES + F.coalesce(F.octet_length(content), F.lit(0))
