"""Detect secrets in text and classify them by how many repositories and owners share them across the corpus.

A key shared by many owners was copied from documentation. One that looks random and belongs to a single owner is
probably live. Only hashes of the candidates leave the task that found them.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.batches import apply_text_udf
from policyframe.operators.joins import join_summary
from policyframe.workspace import materialize


class Rule(NamedTuple):
    """A detection rule. Group 1 of ``pattern`` is a candidate secret if it has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 1


# Credential assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{14,})"),
    Rule("hex", r"([0-9a-f]{16,})"),
)

# These patterns are common in documentation, so a match is a weak signal without ownership counts.
EXTENDED_RULES = (
    Rule(
        "vendor",
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    ),
    Rule("bearer", r"\b(?i:bearer) +([A-Za-z0-9+/_.=-]{20,})"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]{8,})@"),
    Rule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/\s]{62,}[A-Za-z0-9+/]=*)",
    ),
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"

_PLACEHOLDER_WORDS = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|x{6}|123456789", re.IGNORECASE
)
_MIN_ENTROPY_PER_CHAR = 2.75
_CANDIDATES_SCHEMA = """array<struct<
    kind: string, start: long, end: long, match_start: long, match_end: long, secret_hash: string, looks_random: boolean
>>"""


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, sorted by position, for every row. No candidate is filtered out.

    Each secret has a ``start`` and an exclusive ``end`` in code points, the ``kind`` of the matching rule, its
    ``secret_hash``, counts of the distinct ``repositories`` and ``owners`` with the same value, and a ``verdict``:

    - ``example``: shared by ``example_owners`` owners, or by multiple owners in ``example_repositories`` repositories;
    - ``placeholder``: otherwise, if it does not look random;
    - ``live``: otherwise, if it has at most one owner, regardless of the repository count;
    - ``shared``: looks random and has multiple owners, but too few to count as an example.

    ``start`` and ``end`` span only the value. ``match_start`` and ``match_end`` span the full regex match,
    which for an assignment begins at the credential name.

    Repositories are scoped by owner, so the same name under two owners counts as two repositories. Null owners and
    repositories are not counted, and duplicate rows do not affect the counts. Null or empty text has no secrets.
    """
    repo_key = F.struct(owner, repository).cast(
        "struct<owner: string, repository: string>"
    )
    candidates = apply_text_udf(_find_candidates, _CANDIDATES_SCHEMA)
    scanned = docs.select(
        "doc_id", repo_key.alias("holder"), candidates.alias("candidates")
    )
    # Materialize the row IDs before any shuffle uses them, so a task retry cannot change them.
    scanned = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates"
    )
    matches = scanned.select("row", "doc_id", "holder", F.inline("candidates"))

    ownership = matches.groupBy("secret_hash").agg(
        F.count_distinct(
            F.when(F.isnotnull("holder.repository"), F.col("holder"))
        ).alias("repositories"),
        F.count_distinct("holder.owner").alias("owners"),
    )
    n_owners = F.col("owners")
    is_example = (n_owners >= example_owners) | (n_owners > 1) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(~F.col("looks_random"), PLACEHOLDER)
        .when(n_owners <= 1, LIVE)
    )
    verdict_cols = [
        "repositories",
        "owners",
        verdict.otherwise(SHARED).alias("verdict"),
    ]
    secret = F.struct(
        "start", "end", "kind", "secret_hash", *verdict_cols, "match_start", "match_end"
    )

    enriched = join_summary(
        matches.drop("holder"),
        materialize(ownership, "secret-ownership"),
        ["secret_hash"],
        "inner",
    )
    affected = (
        enriched.groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
        .drop("row")
    )
    return affected.union(
        scanned.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Find candidate secrets, prefiltering texts with Arrow's linear-time regex engine before locating matches."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for rule in (*BASE_RULES, *EXTENDED_RULES):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            candidates[row].extend(_iter_matches(rule, texts[row].as_py()))
    fields = {
        "kind": pa.string(),
        **dict.fromkeys(("start", "end", "match_start", "match_end"), pa.int64()),
    }
    return pa.array(
        candidates,
        pa.list_(
            pa.struct(
                {**fields, "secret_hash": pa.string(), "looks_random": pa.bool_()}
            )
        ),
    )


def _iter_matches(
    rule: Rule, text: str
) -> Iterator[tuple[str, int, int, int, int, str, bool]]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(value := match[1]) >= rule.shortest:
            digest = hashlib.blake2b(value.encode(), digest_size=16).hexdigest()
            yield rule.kind, *match.span(1), *match.span(), digest, _looks_random(value)


def _looks_random(value: str) -> bool:
    """Return whether a value could be a generated credential: high entropy, not all digits, no placeholder words."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return (
        entropy >= _MIN_ENTROPY_PER_CHAR
        and not value.isdigit()
        and not _PLACEHOLDER_WORDS.search(value)
    )
