"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, SDAIR 1994).

A profile ranks a text's most frequent n-grams, breaking ties by code point. N-grams of one to three characters are
extracted from lowercased words padded with a space on each side; words consist of letters and combining marks.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull

from tillworks.llm.batches import (
    SPACE,
    as_objects,
    to_code_points,
    compute_batched_columns,
    sanitize_utf8,
    folding_table,
    iter_slices,
)
from tillworks.llm.shipping import ship_package
from tillworks.operators.ordering import top_k_per_group

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_CHARACTERS_PER_CHUNK = 1 << 17

# Each n-gram is packed into one integer at 21 bits per character, which preserves lexicographic order.
_FIRST, _SECOND = 42, 21

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ``ranks`` of the sorted ``grams``. A rank of ``size`` marks an n-gram missing from a profile."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def classify(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score (1 - normalized distance), breaking ties by code point."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        # The n-grams are already sorted, so their indices break ties between equal counts.
        top_ngrams = ngrams[
            np.sort(np.arange(len(ngrams)) - (counts << 32))[:doc_profile_size]
            & 0xFFFFFFFF
        ]
        ngram_indices = np.searchsorted(self.grams, top_ngrams).clip(
            max=len(self.grams) - 1
        )
        ranks = self.ranks.take(ngram_indices, axis=1)
        in_profile = (ranks < self.size) & (self.grams[ngram_indices] == top_ngrams)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(top_ngrams))), self.size
        ).sum(axis=1)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(top_ngrams)
        )


def count_ngrams(text: str) -> NgramCounts:
    """Return the sorted distinct n-grams of a text and their counts."""
    code_points = folding_table(r"[\p{L}\p{M}]").take(to_code_points(f" {text}  "))
    partial_counts = []
    for start in range(0, len(code_points) - 2, _CHARACTERS_PER_CHUNK):
        chunk = code_points[start : start + _CHARACTERS_PER_CHUNK + 2].astype(np.int64)
        trigrams = chunk[:-2] << _FIRST | chunk[1:-1] << _SECOND | chunk[2:]
        trigrams.sort()
        partial_counts.append(_totals(trigrams, np.ones(len(trigrams), np.int64)))
    # Every shorter n-gram is a trigram prefix, so its count is the sum over a contiguous range of trigrams.
    trigrams, trigram_counts = _merge_counts(partial_counts)
    bigrams, bigram_counts = _totals(trigrams >> _SECOND << _SECOND, trigram_counts)
    unigrams, unigram_counts = _totals(bigrams >> _FIRST << _FIRST, bigram_counts)
    trigram_mask = (trigrams >> _SECOND) & ((1 << _SECOND) - 1) != SPACE
    bigram_mask = bigrams != SPACE << _FIRST | SPACE << _SECOND
    unigram_mask = unigrams != SPACE << _FIRST
    lower_order = [
        (unigrams[unigram_mask], unigram_counts[unigram_mask]),
        (bigrams[bigram_mask], bigram_counts[bigram_mask]),
    ]
    return _merge_counts(
        [*lower_order, (trigrams[trigram_mask], trigram_counts[trigram_mask])]
    )


def _totals(sorted_ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    is_first = np.ones(len(sorted_ngrams), bool)
    is_first[1:] = sorted_ngrams[1:] != sorted_ngrams[:-1]
    starts = is_first.nonzero()[0]
    return sorted_ngrams[starts], np.add.reduceat(counts, starts)


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = ngrams.argsort(kind="stable")
    return _totals(ngrams[order], counts[order])


def fit_profiles(
    docs: DataFrame,
    size: int = 1000,
    max_languages: int = 500,
    text: str = "text",
    label: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over all labelled documents and keep each language's ``size`` most frequent ones.

    Unlabelled rows are ignored, and rows are not deduplicated. A language whose texts contain no letters gets no
    profile. Raises ``ValueError`` for more than ``max_languages`` labels, since profiles are broadcast to every task.
    """
    ship_package(docs.sparkSession)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                ngrams, counts = _merge_counts(
                    [
                        count_ngrams(" ".join(as_objects(chunk)))
                        for chunk in iter_slices(texts)
                    ]
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    ngram_counts = (
        docs.filter(isnotnull(label))
        .select(
            sanitize_utf8(label).alias("language"), sanitize_utf8(text).alias("text")
        )
        .mapInArrow(
            count_partition_ngrams, "language string, gram bigint, count bigint"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_k_per_group(
        ngram_counts, size, ["language"], [desc("count"), "gram"]
    )
    table = top_ngrams.limit(max_languages * size + 1).toArrow()
    languages, language_indices = np.unique(
        as_objects(table["language"]), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"Column {label} holds more than {max_languages} languages")
    ngrams, ngram_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams)), size, np.min_scalar_type(size))
    ranks[language_indices, ngram_indices] = table["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    doc_profile_size: int = 300,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based on the top ``doc_profile_size`` n-grams of each full text.

    Returns ``und`` with score 0 if the text is null or contains no letters, or if there are no profiles. Rows are
    classified independently, and existing columns with the same names are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    doc_profile_size = min(doc_profile_size, profiles.size)

    def classify_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    broadcast_profiles.value.classify(doc, doc_profile_size)
                    for doc in as_objects(texts)
                )
            )
        )

    schema = "lang_pred string, score double"
    return docs.withColumns(
        compute_batched_columns(
            docs.sparkSession, sanitize_utf8(text), classify_batch, schema
        )
    )
