"""Helpers for normalizing customer names and handling column names from external sources."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blank names and "unknown" (ASCII case-insensitive) are treated as anonymous.
ANONYMOUS_NAME_PATTERN = r"(?i)\A *+(unknown)? *+\z"


def customer_key() -> Column:
    """Normalize ``customer_name`` by trimming and collapsing spaces and lowercasing ASCII letters only."""
    name = F.trim("customer_name")
    collapsed = F.when(
        name.contains("  "), F.regexp_replace(name, " {2,}", " ")
    ).otherwise(name)
    # ``lower`` is much faster than ``translate``, but also lowercases accented letters, so use it only on ASCII names.
    ascii_lowercased = F.translate(
        collapsed, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.octet_length(name) == F.length(name), F.lower(collapsed)).otherwise(
        ascii_lowercased
    )


def has_customer_name() -> Column:
    """Return whether ``customer_name`` is non-anonymous, or null if the name is null."""
    return ~F.col("customer_name").rlike(ANONYMOUS_NAME_PATTERN)


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def hashable_columns(df: DataFrame) -> dict[str, Column]:
    """Return the columns by name, casting any that contain a map to string because Spark cannot hash maps."""
    return {
        name: column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    }


def make_unique_names(
    base_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to names that collide with each other or with ``taken``, ignoring case."""
    used = {name.casefold() for name in taken}
    unique_names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name.casefold() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.casefold())
        unique_names.append(name)
    return unique_names
