"""Builders for small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import collect_rows

# Added to every test corpus to catch name collisions with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    text_hash document edits score predicted fingerprint member component_id words position shingle site number
    lines kind value row holder verdict start ids origin sequence_id _partner_0 _fact_salt with.dot
""".split()

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "site"


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu",
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(-1, 70_000)

EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\n\r\x0b\x0c "),
    Doc(9004, LONG_TEXT),
    Doc(
        9005,
        "ÉCOLE İstanbul ΟΔΟΣ 日本語 \U0001f600\x00 a\N{NO-BREAK SPACE}b c\x1fd K",
        None,
        None,
    ),
    *[Doc(9006, generate_text(-2, 30))] * 2,
    Doc(9006, generate_text(-3, 30)),
    Doc(None, generate_text(-4, 30)),
    Doc(None, None, None, None),
    Doc(-(2**63), "one"),
    Doc(2**63 - 1, "Two Words"),
]


def make_corpus_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    ).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_docs(texts: Iterable[str]) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def count_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, using only ``columns`` if given."""
    return Counter(collect_rows(df.select(*columns) if columns else df))


def find_connected_components(nodes: Iterable, has_edge) -> list[set]:
    """Return the connected components of ``nodes`` using brute-force pairwise comparison."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components
