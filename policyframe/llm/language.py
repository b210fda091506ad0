"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the top character n-grams of a text or language in descending order of frequency. Each document is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm.batches import (
    SPACE,
    normalize_code_points,
    apply_text_udf,
    iter_text_chunks,
)
from policyframe.llm.documents import sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CODE_POINT_BITS = 21
_POSITIONS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-grams of all profiles in ascending order, each with its rank and language index (``owners``)."""

    languages: list[str]
    size: int
    grams: np.ndarray
    ranks: np.ndarray
    owners: np.ndarray

    def distances(self, ranked_grams: np.ndarray) -> np.ndarray:
        """Compute the out-of-place distance to each language. The penalty for a missing n-gram is the profile size."""
        starts = np.searchsorted(self.grams, ranked_grams)
        counts = np.searchsorted(self.grams, ranked_grams, side="right") - starts
        doc_ranks = np.repeat(np.arange(len(ranked_grams)), counts)
        indices = np.arange(len(doc_ranks)) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )
        match_scores = self.size - np.abs(self.ranks[indices] - doc_ranks)
        return len(ranked_grams) * self.size - np.bincount(
            self.owners[indices], match_scores, len(self.languages)
        )


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``, counted over all of its texts.

    Rows with a null ``lang`` are ignored, and duplicate rows count each time. Ties are broken by n-gram length and
    then by code points. Raises ``ValueError`` if the result is larger than ``MAX_LANGUAGES`` full profiles.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, uses long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    # Filtering on the rank lets each task keep only its local top n-grams before the shuffle by language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    top_grams = counts.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )

    table = top_grams.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    if len(table) > MAX_LANGUAGES * size:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, so it can hardly name languages."
        )
    languages, lang_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        languages.tolist(),
        size,
        table["gram"].to_numpy(),
        table["rank"].to_numpy() - 1,
        lang_ids,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Return ``doc_id``, the nearest language as ``lang_pred``, and a ``score`` from 0 to 1 for every row.

    The ``document_grams`` most frequent n-grams of the whole text are compared. The score is the relative margin
    between the two nearest languages. A tie goes to the language that sorts first, and scores 0. Text that is null
    or has no letters is ``und`` with a score of 0, as is all text if there are no profiles. No shuffle is needed.
    """
    max_grams = min(document_grams, profiles.size)

    def identify(texts: pa.Array) -> pa.Array:
        predictions = list(
            _find_nearest_languages(texts.to_pylist(), profiles, max_grams)
        )
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    prediction = apply_text_udf(identify, "struct<lang_pred: string, score: double>")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _find_nearest_languages(
    texts: list[str], profiles: LanguageProfiles, max_grams: int
) -> Iterator[tuple[str, float]]:
    code_points, bounds = normalize_code_points(texts)
    for text, (start, stop) in zip(texts, pairwise(bounds), strict=True):
        if not profiles.languages or not any(map(str.isalpha, text)):
            yield UNDETERMINED, 0.0
            continue
        grams, counts = _count_ngrams(code_points[start : stop + 1])
        ranked = grams[np.argsort(-counts, kind="stable")[:max_grams]]
        distances = profiles.distances(ranked)
        nearest, next_nearest = sorted([*distances, len(ranked) * profiles.size])[:2]
        yield profiles.languages[distances.argmin()], (next_nearest - nearest) / max(
            next_nearest, 1
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                grams, counts = _count_ngrams(
                    normalize_code_points(texts[chunk].to_pylist())[0]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "uses": counts,
                    }
                )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts. ``code_points`` must end in a space."""
    padded = np.append(code_points, code_points[-1:])
    chunks = (
        padded[start : start + _POSITIONS_PER_BATCH + 2]
        for start in range(0, len(code_points) - 1, _POSITIONS_PER_BATCH)
    )
    partial_counts = [
        np.unique(_extract_ngrams(chunk), return_counts=True) for chunk in chunks
    ]
    grams, counts = np.concatenate(partial_counts, axis=1)
    if len(partial_counts) > 1:
        grams, inverse = np.unique(grams, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return grams[grams != 0], counts[grams != 0]


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Extract the 1-, 2- and 3-gram at every position but the last two, as packed code points; 0 where there is none.

    An n-gram lies within one word, and may include the space on either side of it.
    """
    first = code_points[:-2].astype(np.int64)
    second = code_points[1:-1]
    third = code_points[2:]
    first_in_word = first != SPACE
    second_in_word = second != SPACE
    bigram = first << _CODE_POINT_BITS | second
    trigram = bigram << _CODE_POINT_BITS | third
    return np.concatenate(
        [
            first * first_in_word,
            bigram * (first_in_word | second_in_word),
            trigram * second_in_word,
        ]
    )
