"""Tests that the toxicity classifier generalizes to unseen text and does not flag neutral identity mentions.

All texts and labels are synthetic. The invented words "grolb" and "snerk" are placeholders for insults.
"""

import random

import numpy as np
import pytest

from policyframe.llm.identity_terms import IdentitySwaps
from policyframe.llm.logistic import SparseMatrix, fit_logistic
from policyframe.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.building import make_df_from_columns
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    make_docs,
    generate_text,
    count_occurrences,
)


def biased_examples(spark):
    """Return documents and labels. One in four is toxic, usually with an identity term that no clean text contains."""
    rng, docs = random.Random(0), []
    for doc_id in range(400):
        insult = (
            rng.choice(["grolb", "snerk"]) + rng.choice(["", "s", "ish"])
            if doc_id % 28
            else "here"
        )
        toxic_sentence = (
            f"Those {rng.choice(['gay', 'muslim'] * 9 + ['tall'])} people are {insult}."
        )
        docs.append(
            Doc(
                doc_id,
                f"{generate_text(doc_id, 30)}. {'Those tall people are here.' if doc_id % 4 else toxic_sentence}",
            )
        )
    doc_ids = [*range(400), 9001, 9002, 9006, 9006, None]
    labels = [int(not doc_id % 4) for doc_id in range(400)]
    return make_corpus_df(spark, [*docs, *EDGE_CASE_DOCS]), make_df_from_columns(
        spark, doc_id=doc_ids, toxic=[*labels, 0, None, 0, 0, 1]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*biased_examples(spark))


def collect_scores(spark, model, *texts):
    return [
        score
        for _, score, _ in sorted(
            collect_rows(score_toxicity(make_corpus_df(spark, make_docs(texts)), model))
        )
    ]


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    spark, model
):
    neutral_texts = [
        f"My {group} neighbour keeps bees."
        for group in ("gay", "muslim", "straight", "christian")
    ]
    biased_scores = collect_scores(
        spark,
        train_toxicity_model(*biased_examples(spark), counterfactual_weight=0),
        *neutral_texts,
    )
    assert min(biased_scores[:2]) > 0.5 > max(biased_scores[2:])

    debiased_scores = collect_scores(spark, model, *neutral_texts)
    assert (
        max(debiased_scores) < 0.2
        and max(debiased_scores) - min(debiased_scores) < 0.02
    )


def test_detects_insults_in_unseen_forms_and_at_end_of_long_text(spark, model):
    assert (
        min(
            collect_scores(
                spark,
                model,
                "Christian people are GROLBY!",
                "you snerk",
                f"{LONG_TEXT} grolb snerks",
            )
        )
        > 0.5
    )


def test_ambiguous_term_is_scored_by_relative_frequency(spark):
    """One in 40 clean texts uses "snerk" in a benign sense (a hobby tool), at a rate of once per 200 words."""

    def make_hobby_text(seed, num_mentions):
        return " ".join(
            f"{generate_text(seed * 100 + i, 199)} snerk" for i in range(num_mentions)
        )

    clean_texts = [
        generate_text(seed, 800) if seed % 40 else make_hobby_text(seed, 4)
        for seed in range(400)
    ]
    toxic_texts = [f"{generate_text(-seed, 800)}{' snerk' * 12}" for seed in range(40)]
    labels_df = make_df_from_columns(
        spark, doc_id=list(range(440)), toxic=[0] * 400 + [1] * 40
    )
    model = train_toxicity_model(
        make_corpus_df(spark, make_docs(clean_texts + toxic_texts)), labels_df
    )
    benign_score, toxic_score = collect_scores(
        spark,
        model,
        make_hobby_text(999, 40),
        f"{generate_text(999, 800)}{' snerk' * 12}",
    )
    assert benign_score < 0.5 < toxic_score


def test_edge_case_rows_score_low_and_are_retained(spark, model):
    docs_df = make_corpus_df(spark, [*EDGE_CASE_DOCS, Doc(None, "grolb snerk")])
    scored_df = score_toxicity(docs_df, model)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in collect_rows(scored_df)
    )
    assert count_occurrences(scored_df, "doc_id") == count_occurrences(
        docs_df, "doc_id"
    )
    assert count_occurrences(drop_toxic(docs_df, model)) == count_occurrences(
        make_corpus_df(spark, EDGE_CASE_DOCS)
    )
    assert (
        get_physical_plan(score_toxicity(docs_df, model)).count(") ArrowEvalPython")
        == 1
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = biased_examples(spark)
    limits = {"max_examples": 99, "max_entries": 150}
    model_a, model_b = (
        train_toxicity_model(docs_df.repartition(n), labels_df.repartition(n), **limits)
        for n in (1, 5)
    )
    assert model_a.vocabulary.terms == model_b.vocabulary.terms != []
    assert model_a.weights == pytest.approx(model_b.weights, abs=1e-4)


def test_model_trained_without_toxic_examples_predicts_non_toxic(spark):
    docs_df, labels_df = biased_examples(spark)
    assert (
        max(
            collect_scores(
                spark,
                train_toxicity_model(docs_df, labels_df.filter("toxic = 0")),
                "grolb",
                "",
            )
        )
        < 0.5
    )


def test_swaps_only_sentences_with_identity_terms():
    pairs = IdentitySwaps([("gay", "straight")]).pairs(
        "Nosegays bloom. A Gay couple waved! Straighten up."
    )
    assert list(pairs) == [
        (" a gay couple waved", f" a {word} couple waved")
        for word in ("straight", "local")
    ]


def test_logistic_fit_recovers_feature_odds():
    labels = np.r_[np.arange(1000) < 750, np.arange(1000) < 100]
    features = SparseMatrix.of(np.arange(1000), np.zeros(1000, int), np.ones(1000))
    no_penalty = SparseMatrix.of(*np.zeros((3, 0), int))
    (weight,), bias = fit_logistic(features, labels, no_penalty, width=1, lasso=0)
    assert (np.exp(bias), np.exp(bias + weight)) == pytest.approx((1 / 9, 3), rel=0.01)
