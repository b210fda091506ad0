"""Pseudonymize personal data (PII) with realistic surrogates, using only built-in DataFrame functions.

The text remains natural training data: an address is still an address, and two mentions refer to the same person
if and only if they did before. Without the key, a surrogate does not reveal the original value.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm.documents import DOCUMENT_KEY, key_columns, rewrite_texts
from policyframe.llm.personal_data import (
    GIVEN_NAME,
    SurrogateAttempt,
    dispatch_by_kind,
    contains_personal_data,
    classify_mention,
    mention_pattern,
)
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize

MAX_ATTEMPTS = 40

_ENTITY_KEY = ("kind", "value")
_HMAC_BLOCK_BYTES = 64


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in the text with surrogates and add an ``n_replaced`` count, keeping all rows and columns.

    Email addresses, IPv4 addresses, and card, social security and phone numbers keep their format. Given names and
    surnames keep their script, and their gender where ``person_names`` identifies it. The mapping from values to
    surrogates is one-to-one across the corpus, regardless of number spacing or address capitalization.

    Null texts and texts without mentions are unchanged, and duplicate rows are rewritten identically. Treat query
    plans and intermediate tables as sensitive: the plans effectively expose ``key``, and the tables contain the
    original values.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    surrogates = assign_surrogates(mentions, key)
    rendered = dispatch_by_kind(
        lambda kind: kind.render(F.col("mention"), F.col("surrogate"))
    )
    edits = join_summary(mentions, surrogates, _ENTITY_KEY, "inner").select(
        *DOCUMENT_KEY, "number", rendered.alias("written")
    )
    sorted_edits = F.sort_array(F.collect_set(F.struct("number", "written")))["written"]
    return rewrite_texts(
        docs,
        edits.groupBy(*DOCUMENT_KEY).agg(sorted_edits.alias("edits")),
        _substitute_surrogates,
        tally="n_replaced",
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per ``mention``, with its document key, index (``number``), ``kind`` and normalized ``value``."""
    text, mention = F.col("text"), F.col("mention")
    matches = F.regexp_extract_all(text, mention_pattern(text), 0).alias("found")
    docs_with_pii = docs.filter(contains_personal_data(text)).select(
        *key_columns(), matches
    )
    # Use an outer explode so the optimizer does not evaluate the regex again just to filter out empty arrays.
    mentions = docs_with_pii.select(
        *DOCUMENT_KEY, F.posexplode_outer("found").alias("number", "mention")
    )
    return mentions.withColumn("kind", classify_mention(mention)).withColumn(
        "value", dispatch_by_kind(lambda kind: kind.identity(mention))
    )


def assign_surrogates(
    entities: DataFrame, key: str, most_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that differs from every real value.

    Each attempt generates one candidate per unassigned value. A value is retried if its candidate collides with a
    real value, an assigned surrogate, or the candidate of a value that sorts earlier. Given names are exempt from
    the real-value check because they are permuted among themselves.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    pending = materialize(entities.select(*_ENTITY_KEY).distinct(), "entities")
    reserved = pending.filter(F.col("kind") != GIVEN_NAME.name).select(
        "kind", F.col("value").alias("surrogate")
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("value")
    )

    assigned = []
    for attempt in range(most_attempts):
        candidates = _propose_surrogates(pending, key.encode(), attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        candidates = candidates.withColumn(
            "won", F.row_number().over(collision_window) == 1
        )
        results = materialize(candidates.dropna(subset="value"), "surrogates")
        assigned.append(results.filter("won").drop("won"))
        pending, reserved = results.filter("NOT won"), reserved.union(
            assigned[-1].drop("value")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    kinds = sorted(row.kind for row in pending.select("kind").distinct().collect())
    raise RuntimeError(
        f"After {most_attempts} attempts, no free surrogate was found for some values of {kinds}."
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, as specified in RFC 2104."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    seeded = entities.select(
        *_ENTITY_KEY,
        hmac_sha256(key, F.concat_ws(":", F.lit(attempt), *_ENTITY_KEY)).alias("seed"),
    )
    draw = SurrogateAttempt(F.col("value"), F.col("seed"), attempt, key)
    return seeded.select(
        *_ENTITY_KEY,
        dispatch_by_kind(lambda kind: kind.surrogate(draw)).alias("surrogate"),
    )


def _substitute_surrogates(text: Column, surrogates: Column) -> Column:
    parts = F.split(text, mention_pattern(text))
    return F.array_join(
        F.zip_with(
            parts, surrogates, lambda part, surrogate: F.concat_ws("", part, surrogate)
        ),
        "",
    )
