"""Test boilerplate removal against a reference that counts the distinct sites for every line."""

from collections import Counter, defaultdict

import pytest

from policyframe.llm.boilerplate import count_sites_per_line, remove_boilerplate
from tests.comparing import collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    generate_text,
    count_occurrences,
)

WHITESPACE = " \t\r\f\v"


def reference_remove_boilerplate(docs, min_sites):
    sites_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)] |= {doc.source} - {None}
    sites_by_line[""].clear()
    for doc in docs:
        lines = (doc.text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        yield doc.doc_id, doc.text and "\n".join(content_lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_removes_lines_by_distinct_site_count_not_frequency(request, session):
    docs = [
        Doc(i, f"{generate_text(i, 9)}\n\nour own footer\nall rights reserved")
        for i in range(60)
    ]
    docs += [
        Doc(
            100 + i,
            f" all rights reserved\r\n{generate_text(i, 5)}\non two sites\n",
            source=f"s{i}",
        )
        for i in range(2)
    ]
    docs += [
        Doc(None, "on two sites\nall rights reserved\nAll rights reserved", source=None)
    ] * 2
    docs += [
        Doc(9006, "all rights reserved"),
        Doc(200, LONG_TEXT.replace(" ", "\nall rights reserved\n")),
        *EDGE_CASE_DOCS,
    ]
    docs_df = make_corpus_df(request.getfixturevalue(session), docs)
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)

    actual = count_occurrences(cleaned_df, "doc_id", "text", "lines_removed")
    assert actual == Counter(reference_remove_boilerplate(docs, 3))
    assert (
        actual[None, "on two sites\nAll rights reserved", 1] == 2
        and actual[9006, "", 1] == 1
    )
    assert actual[0, f"{generate_text(0, 9)}\n\nour own footer", 1] == 1
    assert cleaned_df.columns == [*docs_df.columns, "lines_removed"]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_spare_copied_pages_preserves_body_and_removes_footer(request, session):
    body = f"{generate_text(1, 40)}\n\n{generate_text(2, 40)}"
    footer = "all rights reserved"
    texts = [
        *(generate_text(10 + i, 30) for i in range(12)),
        *[body] * 3,
        f"{body}\nsent in by a reader",
    ]
    pages = [Doc(i, text, source=f"s{i}") for i, text in enumerate(texts)]
    # This document counts only once, regardless of duplicate rows or repeated footer lines.
    footer_only_docs = [Doc(None, "\n".join([footer] * 50))] * 50
    docs = [
        *(page._replace(text=f"{page.text}\n{footer}") for page in pages),
        *footer_only_docs,
        *EDGE_CASE_DOCS,
    ]
    cleaned_df = remove_boilerplate(
        make_corpus_df(request.getfixturevalue(session), docs),
        min_sites=3,
        spare_copied_pages=True,
    )

    expected = [(page.doc_id, page.text, 1) for page in pages] + [
        (doc.doc_id, doc.text, 0) for doc in EDGE_CASE_DOCS
    ]
    assert count_occurrences(cleaned_df, "doc_id", "text", "lines_removed") == Counter(
        expected + [(None, "", 50)] * 50
    )


def clean_preserving_duplicates(spark, texts):
    docs_df = make_corpus_df(
        spark, [Doc(i, text, source=f"s{i}") for i, text in enumerate(texts)]
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, spare_copied_pages=True)
    return [
        text for _, text in sorted(collect_rows(cleaned_df.select("doc_id", "text")))
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_footer_of_heavily_duplicated_page_is_removed_from_other_pages(
    request, session
):
    body = f"{generate_text(1, 40)}\n{generate_text(2, 40)}"
    unique_texts = [generate_text(10 + i, 30) for i in range(4)]
    texts = [f"{text}\nall rights reserved" for text in [body] * 20 + unique_texts]
    assert (
        clean_preserving_duplicates(request.getfixturevalue(session), texts)
        == texts[:20] + unique_texts
    )


@pytest.mark.parametrize("quoting", [1, 4])
def test_paragraph_is_preserved_in_duplicates_and_removed_from_quoting_pages(
    spark, quoting
):
    paragraph = generate_text(1, 20)
    unique_texts = [generate_text(10 + i, 60) for i in range(quoting)]
    duplicates = [f"{paragraph}\n{generate_text(2, 60)}"] * 20
    assert (
        clean_preserving_duplicates(
            spark, duplicates + [f"{text}\n{paragraph}" for text in unique_texts]
        )
        == duplicates + unique_texts
    )


def test_spare_copied_pages_requires_strict_majority_of_text_and_pages(spark):
    texts = [
        "half\nown1",
        "half\nown2",
        "tied",
        "tied\nwith more of its own",
        "most\nown",
        "most\nyet",
    ]
    docs_df = make_corpus_df(
        spark, [Doc(i, text, source=f"s{i}") for i, text in enumerate(texts)]
    )
    cleaned_df = remove_boilerplate(
        docs_df, min_sites=2, spare_copied_pages=True
    ).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == [
        "own1",
        "own2",
        "",
        "with more of its own",
        *texts[4:],
    ]


def test_only_lines_near_the_threshold_are_counted_exactly(at_scale):
    site_counts_expr = (
        "explode(array(1, 100, 990, 999, 1000, 1001, 1010, 5000)) AS line_hash"
    )
    lines_df = (
        at_scale.range(2)
        .selectExpr(site_counts_expr)
        .selectExpr("*", "explode(sequence(1, line_hash)) AS site")
    )
    actual = {
        line_hash: (n_sites, is_exact)
        for line_hash, n_sites, is_exact in collect_rows(
            count_sites_per_line(lines_df, 1000, sketch_bits=8)
        )
    }
    assert actual.pop(5000) == (pytest.approx(5000, rel=0.25), False)
    assert actual == {
        line_hash: (line_hash, True) for line_hash in (990, 999, 1000, 1001, 1010)
    }
