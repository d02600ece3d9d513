"""Toxicity scoring with a fuzzy-matched lexicon and context-weighted hits.

The lexicon is learned from labelled documents in any language. A hit is down-weighted inside quotation marks or in
reported speech, and up-weighted near a second-person cue. A logistic regression converts a text's evidence (the sum of
its weighted hits) and its length into a probability.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, split, xxhash64

from tillworks.llm.batches import (
    SPACE,
    as_objects,
    to_code_points,
    compute_batched_columns,
    sanitize_utf8,
    folding_table,
    from_code_points,
    lengths_to_offsets,
)
from tillworks.llm.fuzzy import FuzzyLexicon, Term
from tillworks.runtime import in_parallel, materialize, release

THRESHOLD = 0.7

# Leetspeak digit substitutions, and symbols used to mask a letter inside a word.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_MASKS, _MASK = "*@$!", ord("*")

# Hit weight multipliers for each context type, and context window sizes in characters on either side of the hit.
_QUOTED, _REPORTED, _ADDRESSED = 0.25, 0.5, 2.0
_QUOTE_WINDOW, _CUE_WINDOW = 200, 32
_OPEN_QUOTE = re.compile(r'(?:[«„]|["“](?<!\w.)(?!\W))[^"“”„«»\n]*\Z')
_CLOSING_QUOTE = re.compile(r'[^"“”„«»\n]*["“”»](?!\w)')
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|quoted|word|term|slur|sagte|nannte|dijo|llamó|déclaré|traité)\b"
)
_SECOND_PERSON = re.compile(r"\b(?:you|your|yourself|dich|dein|bist|eres|tú|vous)\b")

# Lexicon priors: how many times as frequent a term is in toxic text, and the expected number of terms.
_TERM_LIFT, _EXPECTED_TERMS = 50, 100
_MIN_STRENGTH = 0.15
_SHORTEST_STEM, _LONGEST_STEM = 4, 8

# With the prior coefficients, two unweighted hits in a short text exceed the threshold and a single hit does not.
_PRIOR_COEFFICIENTS = (-4.5, 6.5, -1.5)
_PRIOR_PRECISION = 1.0
_NEWTON_STEPS = 50


def normalize_code_points(text: str) -> np.ndarray:
    """Return lowercase code points, with look-alikes normalized and non-word characters replaced by spaces."""
    code_points = _build_normalization_table().take(to_code_points(f" {text} "))
    mask_idx = np.flatnonzero(code_points == _MASK)
    code_points[
        mask_idx[
            (code_points[mask_idx - 1] <= _MASK) | (code_points[mask_idx + 1] <= _MASK)
        ]
    ] = SPACE
    return code_points[1:-1]


@cache
def _build_normalization_table() -> np.ndarray:
    table = folding_table(r"[\p{L}\p{M}\p{N}]").copy()
    table[to_code_points("".join(_LEETSPEAK_MAP))] = to_code_points(
        "".join(_LEETSPEAK_MAP.values())
    )
    table[to_code_points(_MASKS)] = _MASK
    return table


def term(word: str, weight: float = 1.0) -> Term:
    """Build a lexicon term that allows one edit at 4+ letters and two at 10+. A trailing ``*`` marks a stem."""
    normalized = from_code_points(normalize_code_points(word)).strip()
    if word.endswith("*"):
        return Term(normalized, weight, is_stem=True)
    return Term(
        normalized, weight, edits=(len(normalized) >= 4) + (len(normalized) >= 10)
    )


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, plus an allowlist of ``harmless`` words that would otherwise be false-positive fuzzy matches."""

    terms: FuzzyLexicon
    harmless: frozenset[str] = frozenset()

    def examine(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count, hit count and evidence (sum of context-weighted hits) for each text."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        code_points = normalize_code_points(" ".join(texts))
        boundaries = np.flatnonzero(
            np.diff(code_points != SPACE, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        weights = self.terms.weights(code_points, starts, ends)
        matched = np.flatnonzero(weights)
        text_indices = np.searchsorted(offsets, starts[matched], side="right") - 1

        normalized = from_code_points(code_points)
        hits = np.zeros(len(texts), np.int64)
        evidence = np.zeros(len(texts))
        for idx, start, end, weight in zip(
            text_indices, starts[matched], ends[matched], weights[matched]
        ):
            if normalized[start:end] not in self.harmless:
                hits[idx] += 1
                evidence[idx] += weight * context_factor(
                    texts[idx], start - offsets[idx], end - offsets[idx]
                )
        return np.diff(np.searchsorted(starts, offsets)), hits, evidence


def context_factor(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for ``text[start:end]``: lower if quoted or reported, higher in direct address."""
    window_start = max(start - _CUE_WINDOW, 0)
    factor = (
        _REPORTED if _REPORTED_SPEECH.search(text[window_start:start].lower()) else 1.0
    )
    closing_quote = _CLOSING_QUOTE.match(text, end, end + _QUOTE_WINDOW)
    if closing_quote and _OPEN_QUOTE.search(text, max(start - _QUOTE_WINDOW, 0), start):
        return factor * _QUOTED
    return (
        factor * _ADDRESSED
        if _SECOND_PERSON.search(text[window_start : end + _CUE_WINDOW].lower())
        else factor
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients (intercept, evidence, text length)."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def from_words(
        cls, words: Iterable[str], harmless: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a word list and the prior coefficients. No labels are required."""
        return cls(
            Lexicon(
                FuzzyLexicon([term(word) for word in words]),
                frozenset(term(w).word for w in harmless),
            )
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_labelled: int = 25_000,
    max_terms: int = 5000,
    max_harmless: int = 200_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_labelled`` labelled documents, sampled by key hash.

    ``labels`` has the ``key`` column and a 0/1 ``label``. Nulls are ignored, and conflicting labels resolve to toxic.
    The lexicon contains ``known_terms`` plus up to ``max_terms`` learned terms. The coefficients are calibrated on a
    25% holdout using a lexicon fitted on the rest, so they account for chance matches in unseen clean text.
    Without labels, the model falls back to the known terms and the prior coefficients.
    """
    sampled_labels = (
        labels.dropna(subset=[key, label])
        .groupBy(col(key).alias("key"))
        .agg((F.max(col(label).cast("int")) > 0).alias("toxic"))
        .orderBy(xxhash64("key"))
        .limit(max_labelled)
    )
    sample = materialize(
        docs.select(col(key).alias("key"), sanitize_utf8(text).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .groupBy("key", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("calibrating", expr("pmod(hash(key), 4) = 0"))
    )
    usage = materialize(_count_word_usage(sample))
    fit_lexicon = partial(
        _fit_lexicon,
        known_terms=known_terms,
        max_terms=max_terms,
        max_harmless=max_harmless,
    )

    def calibrate() -> tuple[float, ...]:
        base_model = ToxicityModel(fit_lexicon(usage.select("word", "learning.*")))
        holdout = (
            score(sample.filter("calibrating"), base_model)
            .select("evidence", "n_words", "toxic", "key")
            .toArrow()
        )
        evidence, n_words, toxic, _ = (
            column.to_numpy() for column in holdout.sort_by("key").columns
        )
        return _fit_logistic_regression(_build_feature_matrix(evidence, n_words), toxic)

    model = ToxicityModel(
        *in_parallel(
            docs.sparkSession,
            lambda: fit_lexicon(usage.select("word", "whole.*")),
            calibrate,
        )
    )
    release(sample, usage)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hits``, weighted ``evidence`` and a ``score`` in [0, 1], using only each row's full text.

    Null text is scored as an empty string, with zero evidence. Existing columns with these names are overwritten.
    """
    return docs.withColumns(_build_score_columns(docs, model, text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, with the schema unchanged."""
    return docs.filter(_build_score_columns(docs, model, text)["score"] < threshold)


def _build_score_columns(
    docs: DataFrame, model: ToxicityModel, text: str
) -> dict[str, Column]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        n_words, hits, evidence = broadcast_model.value.lexicon.examine(
            as_objects(texts)
        )
        log_odds = (
            _build_feature_matrix(evidence, n_words)
            * broadcast_model.value.coefficients
        ).sum(axis=1)
        return n_words, hits, evidence, _sigmoid(log_odds)

    schema = "n_words bigint, n_hits bigint, evidence double, score double"
    return compute_batched_columns(
        docs.sparkSession, sanitize_utf8(text), score_batch, schema
    )


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences per word and stem, for the ``whole`` sample and ``learning`` split.

    To stop duplicated text from inflating counts, two 64-bit sketches track each word's distinct documents and distinct
    neighbouring words. If either sketch has few bits set, the smaller bit count replaces the raw count.
    """

    def normalize_batch(texts: pa.Array) -> list[list[str]]:
        return [
            [
                " ".join(
                    ["", *from_code_points(normalize_code_points(text)).split(), ""]
                )
                for text in as_objects(texts)
            ]
        ]

    def count_sql(condition: str) -> str:
        bit_counts = ", ".join(
            f"bit_count(bit_or(IF({condition}, {sketch}, 0)))"
            for sketch in ("documents", "contexts")
        )
        return f"IF(least({bit_counts}) < 32, least({bit_counts}), sum(IF({condition}, uses, 0)))"

    def class_counts_sql(subset: str) -> str:
        return f"struct({count_sql(f'toxic AND {subset}')} AS toxic, {count_sql(f'NOT toxic AND {subset}')} AS clean)"

    trigram_slices = ", ".join(
        f"slice(words, {start}, size(words) - 2)" for start in (1, 2, 3)
    )
    stem_lengths = (
        f"filter(sequence({_SHORTEST_STEM}, {_LONGEST_STEM}), n -> n < length(word))"
    )
    stems = f"transform({stem_lengths}, n -> left(word, n) || '*')"
    return (
        sample.withColumns(
            compute_batched_columns(
                sample.sparkSession, col("text"), normalize_batch, "spaced string"
            )
        )
        .withColumn("words", split("spaced", " "))
        .selectExpr(
            "key",
            "toxic",
            "calibrating",
            f"inline(arrays_zip({trigram_slices})) AS (previous, word, following)",
        )
        .groupBy("word", "toxic", "calibrating")
        .agg(
            count("*").alias("uses"),
            expr("bit_or(shiftleft(1L, pmod(hash(key, 0), 64))) AS documents"),
            expr(
                "bit_or(shiftleft(1L, pmod(hash(previous, following), 64))) AS contexts"
            ),
        )
        .withColumn("word", expr(f"explode(array_append({stems}, word))"))
        .groupBy("word")
        .agg(
            expr(class_counts_sql("true")).alias("whole"),
            expr(class_counts_sql("NOT calibrating")).alias("learning"),
        )
    )


def _fit_lexicon(
    usage: DataFrame, known_terms: Sequence[str], max_terms: int, max_harmless: int
) -> Lexicon:
    """Fit a lexicon from word counts, weighting each word and stem by its posterior probability of being toxic."""
    words = usage.filter("NOT endswith(word, '*') AND toxic + clean > 0")
    vocab_size, n_toxic, n_clean = words.selectExpr(
        "count(*)", "zeroifnull(sum(toxic))", "zeroifnull(sum(clean))"
    ).first()
    toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    log_normalizer = math.log(1 - toxic_rate + _TERM_LIFT * toxic_rate)
    log_likelihood_ratio = (
        col("toxic") * math.log(_TERM_LIFT) - expr("toxic + clean") * log_normalizer
    )
    log_odds = log_likelihood_ratio + math.log(
        min(0.01, _EXPECTED_TERMS / max(vocab_size, 1))
    )
    candidates = usage.select("word", log_odds.alias("log_odds")).filter(
        col("log_odds") >= math.log(_MIN_STRENGTH / (1 - _MIN_STRENGTH))
    )
    top_terms = candidates.orderBy(desc("log_odds"), "word").limit(max_terms).collect()
    seed_terms = [term(word) for word in known_terms]
    terms = FuzzyLexicon(
        [
            *seed_terms,
            *(term(word, float(_sigmoid(logit))) for word, logit in top_terms),
        ]
    )

    clean_words = words.filter(
        (log_likelihood_ratio < 0)
        & ~col("word").isin([seed.word for seed in seed_terms])
    )
    false_positives = clean_words.filter(
        _build_score_columns(clean_words, ToxicityModel(Lexicon(terms)), "word")[
            "n_hits"
        ]
        > 0
    )
    harmless = (
        false_positives.orderBy(desc("clean"), "word")
        .limit(max_harmless)
        .select("word")
        .toArrow()
    )
    return Lexicon(terms, frozenset(as_objects(harmless["word"])))


def _build_feature_matrix(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 100)]
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior to handle small samples."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - predicted) - _PRIOR_PRECISION * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_PRECISION * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())
