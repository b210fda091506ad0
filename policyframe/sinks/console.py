"""Format DataFrame previews as text."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row


def preview(title: str, df: DataFrame, num_rows: int) -> str:
    """Format the first ``num_rows`` rows as an aligned table with a title.

    Unlike ``show``, this returns a string, so previews generated concurrently can be printed in order.
    """
    return format_table(title, df.columns, df.take(num_rows))


def format_table(title: str, columns: Sequence[str], rows: Iterable[Row]) -> str:
    """Format rows as an aligned table with a title."""
    values = [
        ["NULL" if value is None else str(value) for value in row] for row in rows
    ]
    widths = [max(map(len, cells)) for cells in zip(columns, *values, strict=True)]
    lines = [columns, ["-" * width for width in widths], *values]
    table = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in lines]
    return "\n".join([f"== {title} ==", *table, ""])
