"""Test n-gram profiles and out-of-place distances against a pure Python reference, using synthetic languages."""

import re
from collections import Counter

import pytest

from policyframe.llm.language import identify_languages, learn_profiles
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_docs,
    generate_text,
    count_occurrences,
)

SYLLABLES = {
    "north": "sk ar th ur en ö",
    "south": "la ri no ca en ñ",
    "east": "да ли ко ра ну",
}
TRAINING = [
    Doc(seed, generate_text(seed, 60, syllables).title(), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(9)
]


def reference_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        set(ngram_counts) - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )[:size]


def reference_prediction(text, lang_profile_size, doc_profile_size):
    doc_profile = reference_profile([text], doc_profile_size)
    distances = []
    for lang in SYLLABLES:
        lang_profile = reference_profile(
            [doc.text for doc in TRAINING if doc.lang == lang], lang_profile_size
        )
        rank_diffs = [
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else lang_profile_size
            )
            for rank, ngram in enumerate(doc_profile)
        ]
        distances.append((sum(rank_diffs), lang))
    (best_distance, lang), (second_distance, _), _ = sorted(distances)
    return lang, (second_distance - best_distance) / second_distance


@pytest.fixture(scope="module")
def profiles(spark):
    ignored_docs = [
        Doc(None, LONG_TEXT, None),
        Doc(50, None, "north"),
        Doc(51, "1 + 2", "sums"),
    ]
    return learn_profiles(make_corpus_df(spark, [*TRAINING, *ignored_docs]), size=60)


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    mixed_syllables = " ".join(SYLLABLES.values())
    texts = [
        generate_text(seed, seed - 99, syllables)
        for syllables in (*SYLLABLES.values(), mixed_syllables)
        for seed in range(100, 112)
    ]
    docs = make_docs([*texts, f"{LONG_TEXT} {texts[5]}", "EN-en, 42en!", "日本語"])
    actual = collect_rows(
        identify_languages(make_corpus_df(spark, docs), profiles, document_grams=25)
    )
    assert_same_rows(
        actual, [(doc.doc_id, *reference_prediction(doc.text, 60, 25)) for doc in docs]
    )
    assert max(actual) == (len(docs) - 1, "east", 0.0)


def test_predicts_from_full_text_and_handles_edge_case_rows(spark, profiles):
    mixed_text = f"{generate_text(1, 5000, SYLLABLES['north'])} {generate_text(1, 60_000, SYLLABLES['east'])}"
    docs_df = make_corpus_df(
        spark,
        [
            Doc(1, mixed_text),
            Doc(2, "12 ... \N{COMBINING ACUTE ACCENT}"),
            *EDGE_CASE_DOCS,
        ],
    )
    predictions_df = identify_languages(docs_df, profiles)
    assert count_occurrences(predictions_df, "doc_id") == count_occurrences(
        docs_df, "doc_id"
    )
    assert predictions_df.filter("doc_id = 1").first().lang_pred == "east"
    undetermined = count_occurrences(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == Counter(
        (doc_id, 0.0) for doc_id in (2, 9001, 9002, 9003, None)
    )


def test_predicts_undetermined_when_profiles_are_empty(spark):
    docs_df = make_corpus_df(spark, [Doc(1, "some words", None)])
    assert collect_rows(identify_languages(docs_df, learn_profiles(docs_df))) == [
        (1, "und", 0.0)
    ]
