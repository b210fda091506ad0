"""A toxicity classifier trained to be invariant to identity terms.

The model is a logistic regression over words and their stems. Identity terms in the labelled sentences are swapped,
and the squared logit difference is added to the loss (Garg et al., "Counterfactual fairness in text classification
through robustness", 2019). Spark counts the terms, builds the features and aggregates the penalty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.batches import (
    normalize_code_points,
    apply_text_udf,
    iter_text_chunks,
)
from policyframe.llm.documents import bounded_sample, sanitized_text
from policyframe.llm.identity_terms import IDENTITY_TERMS, IdentitySwaps
from policyframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from policyframe.workspace import materialize

THRESHOLD = 0.5
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Feature selection: a term needs a minimum lift in toxic over clean texts, a minimum toxic document frequency, and
# a log-likelihood ratio significant at p = 0.0001. Occurrences are capped per text.
_MIN_LIFT = 3
_MIN_TOXIC_TEXTS = 2
_MIN_LIKELIHOOD_RATIO = 15.1
_OCCURRENCES_PER_TEXT = 4

_LASSO = 0.5

# Chosen so that one occurrence of a term never seen in clean texts gives a feature value of about 1.
_MIN_EXPECTED_COUNT = 0.01
_DEVIATIONS_PER_UNIT = 3

_PAIRS_PER_BATCH = 2000
_TERM_COUNTS_SCHEMA = "struct<n_words: long, terms: array<long>, uses: array<long>>"


@dataclass(frozen=True)
class Vocabulary:
    """Words and stems (suffixed with ``-``), with their per-word occurrence rates in clean texts."""

    terms: list[str]
    clean_rates: np.ndarray

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format: text indices, term indices and ``excess`` values."""
        row_ids, term_ids, counts, n_words = _compute_term_frequencies(
            texts, self.terms
        )
        return row_ids, term_ids, self.excess(term_ids, counts, n_words[row_ids])

    def excess(
        self, term_ids: np.ndarray, counts: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return how far counts exceed those of a clean text of equal length, as scaled Poisson deviance residuals.

        An insult then counts even in a very long text, while occasional benign use of an ambiguous term does not.
        """
        expected = np.minimum(
            self.clean_rates[term_ids] * n_words + _MIN_EXPECTED_COUNT, counts
        )
        return (
            np.sqrt(2 * np.abs(counts * np.log(counts / expected) - counts + expected))
            / _DEVIATIONS_PER_UNIT
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per vocabulary term."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        row_ids, term_ids, excess = self.vocabulary.features(texts.to_pylist())
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(row_ids, excess * self.weights[term_ids], len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
    max_terms: int = 16_384,
    max_entries: int = 3_000_000,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and the ``max_terms`` most predictive
    terms. Examples are downsampled further if the feature matrix would exceed ``max_entries`` (example, term) pairs.
    ``counterfactual_weight`` is the weight of a swapped sentence relative to one example; 0 disables the penalty.

    Labels with a null value or id are ignored. Texts are deduplicated and count as toxic if any duplicate is. Unless
    both classes are present, all texts get the same score; with no toxic examples, none is predicted toxic.
    """
    any_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    valid_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sample = F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        sample, "doc_id"
    )
    examples = materialize(labelled.groupBy("text").agg(any_toxic), "toxicity-examples")

    vocabulary, features, is_toxic = _build_training_data(
        examples, _select_predictive_terms(examples, max_terms), max_entries
    )
    penalty = _counterfactual_penalty(
        examples, vocabulary, IdentitySwaps(identity_terms), counterfactual_weight
    )
    weights, bias = fit_logistic(
        features, is_toxic, penalty, len(vocabulary.terms), _LASSO
    )

    nonzero = np.flatnonzero(weights)
    pruned_vocabulary = Vocabulary(
        [vocabulary.terms[i] for i in nonzero], vocabulary.clean_rates[nonzero]
    )
    return ToxicityModel(pruned_vocabulary, weights[nonzero], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores depend only on the text, so identical texts get the same score. Null and empty texts are scored as
    having no vocabulary terms. No shuffle is required.
    """
    scored = docs.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return apply_text_udf(model.probabilities, "double")


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms overrepresented in toxic texts, ordered by descending log-likelihood ratio."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return []
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic_texts long, toxic double, clean double"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    is_candidate = (F.col("toxic_texts") >= _MIN_TOXIC_TEXTS) & (
        toxic * n_clean >= _MIN_LIFT * clean * n_toxic
    )
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    llr = 2 * (
        toxic * F.log(toxic / n_toxic / pooled_rate)
        + F.zeroifnull(clean * F.log(clean / n_clean / pooled_rate))
    )
    top_terms = (
        counts.filter(is_candidate & (llr >= _MIN_LIKELIHOOD_RATIO))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _build_training_data(
    examples: DataFrame, terms: list[str], max_entries: int
) -> tuple[Vocabulary, SparseMatrix, np.ndarray]:
    """Build the vocabulary, feature matrix and labels, with a row order that is independent of partitioning."""
    term_counts = apply_text_udf(
        partial(_build_term_count_structs, terms=terms), _TERM_COUNTS_SCHEMA
    ).alias("counted")
    vectorized = materialize(
        examples.select(F.xxhash64("text").alias("draw"), "toxic", term_counts),
        "example-terms",
    )
    (n_entries,) = vectorized.agg(F.sum(F.size("counted.terms"))).first()
    table = (
        vectorized.filter(F.pmod("draw", F.lit(n_entries or 1)) < max_entries)
        .toArrow()
        .sort_by("draw")
    )
    n_words, term_lists, count_lists = table["counted"].combine_chunks().flatten()
    row_ids, term_ids, counts = map(
        np.asarray,
        (
            term_lists.value_parent_indices(),
            term_lists.flatten(),
            count_lists.flatten(),
        ),
    )
    is_toxic = table["toxic"].to_numpy()
    n_words = n_words.to_numpy()

    def sum_clean(values: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, values * ~is_toxic[row_ids], len(terms))

    overall_rate = sum_clean(counts) / max(n_words[~is_toxic].sum(), 1)
    # Language- or topic-specific terms are rare overall but repeat within the clean texts that contain them.
    repeat_rate = sum_clean(np.minimum(counts, _OCCURRENCES_PER_TEXT) - 1) / np.maximum(
        sum_clean(n_words[row_ids]), 1
    )
    vocabulary = Vocabulary(terms, np.maximum(overall_rate, repeat_rate))
    return (
        vocabulary,
        SparseMatrix.of(
            row_ids, term_ids, vocabulary.excess(term_ids, counts, n_words[row_ids])
        ),
        is_toxic,
    )


def _counterfactual_penalty(
    examples: DataFrame, vocabulary: Vocabulary, swaps: IdentitySwaps, weight: float
) -> SparseMatrix:
    """Build the matrix ``P`` such that ``w' P w`` is the weighted sum of squared logit differences over all swaps.

    Its size depends only on the number of identity terms, not on how many sentences contain them.
    """
    products = examples.select("text").mapInArrow(
        partial(_sum_swap_outer_products, vocabulary=vocabulary, swaps=swaps),
        "one long, other long, product double",
    )
    sums = (
        products.groupBy("one", "other")
        .agg(F.round(F.sum("product"), 6) * weight)
        .toArrow()
    )
    return SparseMatrix.of(*(column.to_numpy() for column in sums.columns))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, each term's toxic document frequency and its capped counts in toxic and clean texts."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
            word_rows, words = _words(batch["text"][chunk].to_pylist())
            for terms in map(pc.dictionary_encode, _extract_terms(words.dictionary)):
                term_ids = terms.indices.fill_null(-1).take(words.indices).to_numpy()
                n_terms = len(terms.dictionary)
                row_ids, term_ids, counts = _count_pairs(
                    word_rows[term_ids >= 0], term_ids[term_ids >= 0]
                )
                class_counts = np.bincount(
                    term_ids + n_terms * is_toxic[row_ids],
                    np.minimum(counts, _OCCURRENCES_PER_TEXT),
                    2 * n_terms,
                )
                clean, toxic = class_counts.astype(float).reshape(2, n_terms)
                toxic_doc_freq = np.bincount(
                    term_ids[is_toxic[row_ids]], minlength=n_terms
                )
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic_texts": toxic_doc_freq,
                        "toxic": toxic,
                        "clean": clean,
                    }
                )


def _sum_swap_outer_products(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, swaps: IdentitySwaps
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the outer products of feature deltas between original and swapped sentences."""
    for batch in batches:
        texts = batch["text"].filter(
            pc.match_substring_regex(
                batch["text"], "|".join(swaps.peers), ignore_case=True
            )
        )
        pairs = (pair for text in texts for pair in swaps.pairs(text.as_py()))
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            row_ids, term_ids, values = vocabulary.features(
                [sentence for pair in pair_batch for sentence in pair]
            )
            active_terms, columns = np.unique(term_ids, return_inverse=True)
            deltas = np.zeros((len(pair_batch), len(active_terms)), np.float32)
            np.add.at(
                deltas,
                (row_ids // 2, columns),
                np.where(row_ids % 2, values, -values).astype(np.float32),
            )
            changed = deltas.any(axis=0)
            active_terms = active_terms[changed]
            deltas = deltas[:, changed].astype(np.float64)
            products = deltas.T @ deltas
            i, j = np.nonzero(products)
            yield pa.record_batch(
                {
                    "one": active_terms[i],
                    "other": active_terms[j],
                    "product": products[i, j],
                }
            )


def _build_term_count_structs(texts: pa.Array, terms: list[str]) -> pa.Array:
    row_ids, term_ids, counts, n_words = _compute_term_frequencies(
        texts.to_pylist(), terms
    )
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (term_ids, counts)]
    return pa.StructArray.from_arrays([n_words, *lists], ["n_words", "terms", "uses"])


def _compute_term_frequencies(
    texts: list[str], terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies in COO format (text indices, term indices, counts), plus each text's word count."""
    word_rows, words = _words(texts)
    word_ids = words.indices.to_numpy()
    term_array = pa.array(terms, pa.string())
    matches = []
    for candidates in _extract_terms(words.dictionary):
        term_ids = pc.index_in(candidates, term_array).fill_null(-1).to_numpy()
        hits = np.flatnonzero((term_ids >= 0)[word_ids])
        matches.append((word_rows[hits], term_ids[word_ids[hits]]))
    return *_count_pairs(*np.concatenate(matches, axis=1)), np.bincount(
        word_rows, minlength=len(texts)
    )


def _words(texts: list[str]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into lowercase runs of letters; return each word's text index and the dictionary-encoded words."""
    code_points, bounds = normalize_code_points(texts)
    normalized = code_points.tobytes().decode("utf-32-le")
    words = pc.ascii_split_whitespace(
        pa.array([normalized[start:stop].strip() for start, stop in pairwise(bounds)])
    )
    return pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefix stems for each of ``STEM_LENGTHS``, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_pairs(
    row_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, item) pairs and their counts."""
    pairs, counts = np.unique(row_ids << 32 | item_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
