"""Equi-joins between a large, skewed table and a right-hand table of any size.

If the right side is measured to fit the broadcast threshold, it is broadcast and the large table is
never shuffled. Otherwise a sort-merge join is used, with hot keys salted across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.functions.names import column
from policyframe.operators.sizes import fits_broadcast
from policyframe.operators.skew import get_salt_bucket_count, find_hot_keys, salt

_FACT_SALT = "_fact_salt"
_LOOKUP_SALT = "_lookup_salt"
_MATCHED = "_matched"


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    facts_may_be_hot: bool = True,
) -> DataFrame:
    """Left or inner join to a lookup table that may have duplicate keys. Null keys never match.

    The result has the columns of ``fact_df``, followed by the non-key columns of ``lookup_df``.
    Set ``facts_may_be_hot=False`` to skip hot key detection when ``fact_df`` has only a few rows per key.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}.")
    if fits_broadcast(lookup_df):
        return _join(fact_df, F.broadcast(lookup_df), keys, how)
    if fact_df.isStreaming:
        # A stream cannot be sampled in advance; the micro-batch size limit bounds task size instead.
        return _join(fact_df, lookup_df.hint("merge"), keys, how)

    lookup_df = lookup_df.dropna(subset=list(keys))
    key_hash = _hash_join_keys(fact_df, lookup_df, keys)
    hot_fact_keys = find_hot_keys(fact_df, key_hash) if facts_may_be_hot else []
    hot_lookup_keys = find_hot_keys(lookup_df, key_hash)
    if hot_fact_keys:
        fact_df, lookup_df = _salt_and_replicate(
            fact_df, lookup_df, key_hash.isin(hot_fact_keys), _FACT_SALT
        )
        keys = [*keys, _FACT_SALT]
    if not hot_lookup_keys:
        return _join(fact_df, lookup_df.hint("merge"), keys, how).drop(_FACT_SALT)

    is_hot = key_hash.isin(hot_lookup_keys)
    lookup_df, fact_df = _salt_and_replicate(
        lookup_df.withColumn(_MATCHED, F.lit(True)), fact_df, is_hot, _LOOKUP_SALT
    )
    joined_df = _join(fact_df, lookup_df.hint("merge"), [*keys, _LOOKUP_SALT], how)
    # A replicated fact row matches in at least one salt bucket, so drop replicas that hit an empty bucket.
    return joined_df.filter(F.col(_MATCHED) | ~is_hot).drop(
        _FACT_SALT, _LOOKUP_SALT, _MATCHED
    )


def join_summary(
    fact_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner, semi or anti join to a table with one row per key, using null-safe equality.

    The size of an aggregate is unknown until it is computed, so ``materialize`` it first: only a
    materialized summary can qualify for a broadcast join.
    """
    if fits_broadcast(summary_df):
        return _join(fact_df, F.broadcast(summary_df), keys, how, match_nulls=True)

    key_hash = _hash_join_keys(fact_df, summary_df, keys)
    if hot_keys := find_hot_keys(fact_df, key_hash):
        fact_df, summary_df = _salt_and_replicate(
            fact_df, summary_df, key_hash.isin(hot_keys), _FACT_SALT
        )
        keys = [*keys, _FACT_SALT]
    return _join(fact_df, summary_df.hint("merge"), keys, how, match_nulls=True).drop(
        _FACT_SALT
    )


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join two aggregates using null-safe equality. Aggregates need no skew handling."""
    return _join(left, right, keys, how, match_nulls=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    key_aliases = {key: f"_partner_{index}" for index, key in enumerate(keys)}
    key_pairs = [(column(key), F.col(alias)) for key, alias in key_aliases.items()]
    condition = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting them to common types so that both sides hash consistently."""
    key_cols = [column(key) for key in keys]
    common_schema = left.select(*key_cols).union(right.select(*key_cols)).schema
    return F.xxhash64(
        *(
            key.cast(field.dataType)
            for key, field in zip(key_cols, common_schema, strict=True)
        )
    )


def _salt_and_replicate(
    df: DataFrame, other: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``df`` and replicate those of ``other`` across all salt buckets."""
    num_buckets = get_salt_bucket_count(df.sparkSession)
    max_salt = F.when(is_hot, num_buckets - 1).otherwise(0)
    return (
        df.withColumn(salt_col, F.when(is_hot, salt(df, num_buckets)).otherwise(0)),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt))),
    )
