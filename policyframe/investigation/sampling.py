"""Random samples of claims for manual audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.narrowing import select_rows_at_ranks

# Buckets must be few enough for partial aggregation in each task, and small enough for one task to sort.
_MIN_BUCKET_BITS = 12
_MAX_ROWS_PER_BUCKET = 20_000_000


def sample_by_type(claims: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Sample ``size`` claims per policy type without replacement, or all of them if there are fewer.

    Uses systematic sampling: each type's claims are logically ordered by a seeded hash of their values
    and selected at even intervals from a random offset. Every row, including exact duplicates, is equally
    likely, and the sample depends on the data and the seed but not on file layout or partitioning.
    ``sample_weight`` is the number of claims that each sampled row represents.
    """
    tiebreakers = [name for name in claims.columns if name != "policy_type"]
    hashed = claims.withColumn("_draw", F.xxhash64(F.lit(seed), *claims.columns))
    bucket_bits = max(
        _MIN_BUCKET_BITS, (claims.count() // _MAX_ROWS_PER_BUCKET).bit_length()
    )

    def get_sample_ranks(row_count: Column) -> Column:
        sample_size = F.least(row_count, F.lit(size))
        offset = F.pmod(F.xxhash64(F.lit(seed), "policy_type"), row_count)
        steps = F.sequence(F.lit(0), sample_size - 1)
        return F.transform(
            steps,
            lambda step: F.call_function("div", offset + step * row_count, sample_size)
            + 1,
        )

    sample = select_rows_at_ranks(
        hashed,
        ["policy_type"],
        ["_draw", *tiebreakers],
        F.shiftright("_draw", 64 - bucket_bits),
        get_sample_ranks,
    )
    weight = F.col("group_rows") / F.least("group_rows", F.lit(size))
    return sample.select(
        F.col("place_no").alias("sample_no"),
        *claims.columns,
        weight.alias("sample_weight"),
    )
