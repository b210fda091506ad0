"""Test that prefix filtering finds the same benchmark overlap as a brute-force sliding window search."""

import math
import random
import re
from collections import Counter

import pytest

from policyframe.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.building import make_df_from_columns
from tests.comparing import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_docs,
    generate_text,
    count_occurrences,
)

ITEM = " ".join(f"item{i}" for i in range(20))
WINDOW = " ".join(ITEM.split()[:13])


def make_benchmark_df(spark, items):
    item_ids, texts = map(list, zip(*items))
    return make_df_from_columns(spark, item_id=item_ids, text=texts, words=item_ids)


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_overlap(doc, items, containment):
    def meets_containment(passage, window):
        shingle_size = min(5, len(window))
        matches = [
            passage[i : i + shingle_size] == window[i : i + shingle_size]
            for i in range(len(window) - shingle_size + 1)
        ]
        return sum(matches) >= math.ceil(containment * len(matches))

    words = reference_words(doc.text)
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        item_words = reference_words(text)
        for window in (
            item_words[start : start + 13]
            for start in range(max(len(item_words) - 12, bool(item_words)))
        ):
            for start in range(len(words) - len(window) + 1):
                passage = words[start : start + len(window)]
                if (
                    passage == window
                    or containment < 1
                    and meets_containment(passage, window)
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc.doc_id,
        len(words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        item_ids,
    )


def assert_finds_all(spark, docs, items, containment=1.0, **options):
    overlap_df = find_benchmark_overlap(
        make_corpus_df(spark, docs),
        make_benchmark_df(spark, items),
        containment=containment,
        **options,
    )
    rows = collect_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "contaminated", "item_ids")
    )
    expected = Counter(reference_overlap(doc, items, containment) for doc in docs)
    assert Counter((*row[:4], tuple(row[4])) for row in rows) == expected
    assert {contaminated for *_, contaminated, _ in expected} == {True, False}


def test_handles_short_items_boundaries_and_edge_case_rows(spark):
    items = [
        (10, ITEM),
        (9, WINDOW),
        (9, WINDOW),
        (3, "Two, words"),
        (4, "école"),
        (None, "ONE"),
        (5, "?!"),
        (6, None),
    ]
    texts = [
        ITEM.upper().replace(" ", "_\n"),
        " ".join(ITEM.split()[:12]),
        " ".join(ITEM.split()[8:]),
        " ".join(reversed(ITEM.split())),
        f"{generate_text(1, 247)} {WINDOW}",
        f"{WINDOW} {generate_text(1, 248)}",
        f"{LONG_TEXT} {ITEM}",
        "two two words words two",
    ]
    assert_finds_all(
        spark, [*make_docs(texts), *[Doc(None, ITEM)] * 2, *EDGE_CASE_DOCS], items
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [
        *range(0x101),
        0x2028,
        0x212A,
        0x3000,
        0xD7FF,
        0xE000,
        0xFFFF,
        0x10000,
        0x10FFFF,
    ]
    docs = make_docs(f"left{chr(code_point)}right" for code_point in code_points)
    assert_finds_all(
        spark, docs, [(1, "left right"), (2, "leftkright"), (3, "leftéright")]
    )


@pytest.mark.parametrize(
    "options",
    [{"broadcast_rows": 20}, {"containment": 0.6}],
    ids=["in turns", "inexact"],
)
def test_matches_reference_with_small_vocabulary(at_scale, options):
    rng = random.Random(1)

    def random_text(n_words):
        return " ".join(rng.choices("ab", k=n_words))

    items = [(item_id, random_text(rng.randint(9, 24))) for item_id in range(25)]
    docs = make_docs(
        f"{random_text(length)} {rng.choice(items)[1] if length % 4 == 0 else ''}"
        for length in range(60)
    )
    assert_finds_all(at_scale, docs, items, **options)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_docs = [Doc(1, f"{WINDOW} {generate_text(1, 248)}"), *EDGE_CASE_DOCS]
    docs_df = make_corpus_df(
        spark,
        [
            Doc(2, f"{WINDOW} {generate_text(1, 247)}"),
            Doc(None, ITEM),
            Doc(9006, ITEM),
            *clean_docs,
        ],
    )
    assert count_occurrences(
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, ITEM)]))
    ) == count_occurrences(make_corpus_df(spark, clean_docs))
