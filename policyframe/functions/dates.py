"""Date arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def month_number(timestamp_col: str) -> Column:
    """Return the month as a ``yyyyMM`` integer such as 202407, or 0 if the timestamp is null."""
    return F.coalesce(F.year(timestamp_col) * 100 + F.month(timestamp_col), F.lit(0))


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from ``start_col`` to ``end_col``, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))
