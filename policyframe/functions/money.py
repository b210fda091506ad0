"""Money arithmetic. Sums use decimals, so they are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bucket's width is at most about 3% of the amounts in it, capped at 10,000 currency units.
BUCKETS_PER_LOG_UNIT = 32
MAX_BUCKET_WIDTH = 10_000


def net_claim() -> Column:
    """Return the claim amount minus the recovery amount, or null if either is null."""
    return F.col("claim_amount") - F.col("recovery_amount")


def widen_precision(amount: Column) -> Column:
    """Widen ``amount`` to 38 digits of precision. Unlike a cast, this never drops decimal places."""
    return amount + F.expr("CAST(0 AS DECIMAL(38, 2))")


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return widen_precision(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return widen_precision(F.coalesce(F.sum(amount), F.lit(0)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Return the mean as a double. ``avg`` would round the mean of decimals to a limited scale."""
    return ratio(F.sum(amount), F.count(amount))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, returning ``low`` if it is null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def amount_bucket(amount: Column, fineness: int = 1) -> Column:
    """Return a bucket ID that is monotonically non-decreasing in ``amount``.

    Buckets are narrowest where claims are dense, and each covers at most a million distinct amounts
    in cents. The ID depends only on the amount, so no scan is needed to compute bucket boundaries.
    Nulls go in the lowest bucket. Increasing ``fineness`` narrows the log-scale buckets by that factor.
    """
    value = amount.cast("double")
    log_bucket = F.rint(
        F.signum(value) * F.log1p(F.abs(value)) * (BUCKETS_PER_LOG_UNIT * fineness)
    )
    return F.coalesce(
        log_bucket + F.rint(value / MAX_BUCKET_WIDTH), F.lit(float("-inf"))
    )
