"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The end token and the most frequent
words each have their own symbol. All other words share a final rare-word symbol, whose probability is divided in
proportion to their add-one counts, with one count reserved for unseen words. This supports a vocabulary of any size:
a bounded head is broadcast to every task, and the tail stays in a DataFrame that rare words are joined against.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from tillworks.llm.batches import (
    as_objects,
    compute_batched_columns,
    lengths_to_offsets,
    iter_slices,
)
from tillworks.llm.columns import text_or_empty
from tillworks.llm.hmm import Hmm
from tillworks.llm.shipping import ship_package
from tillworks.runtime import materialize, release

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""

_TEXT_BYTES_PER_SLICE = 8 << 20
_SYMBOL_BYTES_PER_SLICE = 1 << 18
_SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class VocabularyHead:
    """The end token followed by the most frequent words, with their counts and the training corpus totals."""

    words: pa.Array
    counts: np.ndarray
    rare_symbol: int
    tokens: int
    distinct_tokens: int

    def symbol_shares(self) -> np.ndarray:
        """Return the add-one smoothed count of each symbol. The last symbol covers all rare and unseen words."""
        frequent_counts = self.counts[: self.rare_symbol]
        rare_count = (
            self.tokens
            - frequent_counts.sum()
            + self.distinct_tokens
            - np.count_nonzero(frequent_counts)
        )
        return np.append(frequent_counts, rare_count) + 1.0

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return token IDs, per-text offsets and the words missing from the head, whose ID is ``len(self.words)``."""
        words, offsets = _split(texts)
        word_ids = pc.index_in(words, self.words)
        token_ids = np.insert(
            word_ids.fill_null(len(self.words)).to_numpy(), offsets[1:], 0
        )
        return (
            token_ids,
            offsets + np.arange(len(offsets)),
            words.filter(word_ids.is_null()),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM, its vocabulary ``head``, and a ``tail`` DataFrame with ``word`` and ``count`` columns."""

    hmm: Hmm
    head: VocabularyHead
    tail: DataFrame


def fit(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    symbols: int = 8192,
    head_size: int = 1 << 19,
    stretch: int = 256,
    seed: int = 42,
    text: str = "text",
) -> LanguageModel:
    """Train on every token in ``docs``, summing expected counts across all partitions in each iteration.

    The model has at most ``symbols`` symbols and ``head_size`` words in the head. Training splits texts into segments
    of up to ``stretch`` tokens, each starting from the initial distribution, to bound the memory of the backward pass.
    Null texts are treated as empty, and rows are not deduplicated. With no documents, the end token and an unseen word
    each get probability 0.5.
    """
    if not 2 <= symbols <= 1 << 16:
        raise ValueError("Expected 2 to 65,536 symbols")
    ship_package(docs.sparkSession)
    texts = docs.select(text_or_empty(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count bigint")
    head, tail = _split_vocabulary(
        materialize(partial_counts.groupBy("word").agg(F.sum("count").alias("count"))),
        head_size,
        symbols,
    )

    sequences = materialize(_encode_texts(texts, head))
    unigram_probs = head.symbol_shares() / head.symbol_shares().sum()
    # Summed over all states, the pseudocounts equal those of the add-one unigram model.
    pseudocounts = unigram_probs * (head.distinct_tokens + 1) / states
    hmm = _initialize_hmm(unigram_probs, states, seed)
    for _ in range(iterations):
        counts = _compute_expected_counts(sequences, hmm, stretch)
        smoothed = Hmm(
            counts.initial + 1 / states,
            counts.transitions + 1 / states,
            counts.emissions + pseudocounts,
        )
        hmm = smoothed.normalized()
    release(sequences)
    return LanguageModel(hmm, head, tail)


def score(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the exact log10 probability of the full text under the model; ``base_score`` is the add-one unigram
    baseline. A null or empty text contains only the end token. Rows are scored independently, regardless of their
    keys. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast((model.hmm, model.head))
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, beyond array<string>"
    score_cols = compute_batched_columns(
        spark,
        text_or_empty(text),
        lambda texts: _score_head(*broadcast_model.value, texts),
        schema,
        _TEXT_BYTES_PER_SLICE,
    )
    scored = docs.select(
        col(key).alias("key"),
        *(column.alias(name) for name, column in score_cols.items()),
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    # Tail words were scored as unseen above. In both models, a count of c multiplies that probability by c + 1.
    corrections = (
        scored.select("row", explode("beyond").alias("word"))
        .join(model.tail, "word")
        .groupBy("row")
        .agg(count("*").alias("known"), expr("sum(log10(count + 1)) AS gain"))
    )
    return scored.join(corrections, "row", "left").select(
        col("key").alias(key),
        "n_tokens",
        expr("n_known + zeroifnull(known) AS n_known"),
        expr("base_score + zeroifnull(gain) AS base_score"),
        expr("score + zeroifnull(gain) AS score"),
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return token_lists.values.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})
        for texts in iter_slices(batch["text"], 2 * _TEXT_BYTES_PER_SLICE):
            yield pa.record_batch(
                pc.value_counts(_split(texts)[0]).flatten(), names=["word", "count"]
            )


def _split_vocabulary(
    vocabulary: DataFrame, head_size: int, symbols: int
) -> tuple[VocabularyHead, DataFrame]:
    """Split into head and tail at the lowest power-of-two count threshold that at most ``head_size`` words meet."""
    log2_histogram = (
        vocabulary.groupBy(expr("length(bin(count))"))
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    vocab_size, total_tokens, min_count = 0, 0, 1
    for bit_length, words, occurrences in sorted(log2_histogram, reverse=True):
        vocab_size = vocab_size + words
        total_tokens = total_tokens + occurrences
        if vocab_size > head_size:
            min_count = max(min_count, 1 << bit_length)
    in_head = (col("count") >= min_count) | (col("word") == _END_TOKEN)
    head_table = (
        vocabulary.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    is_end = pc.equal(head_table["word"], _END_TOKEN)
    end_count = head_table.filter(is_end)["count"].to_numpy().sum()
    word_table = head_table.filter(pc.invert(is_end))
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN], word_table["word"].type), *word_table["word"].chunks]
    )
    head = VocabularyHead(
        words,
        np.append(end_count, word_table["count"].to_numpy()),
        min(symbols - 1, len(words)),
        total_tokens,
        vocab_size,
    )
    return head, vocabulary.filter(~in_head)


def _encode_texts(texts: DataFrame, head: VocabularyHead) -> DataFrame:
    """Encode each text as 16-bit symbols to avoid rereading and tokenizing it in every iteration."""
    spark = texts.sparkSession
    broadcast_head = spark.sparkContext.broadcast(head)

    def encode_batch(batch: pa.Array) -> list[list[bytes]]:
        token_ids, offsets, _ = broadcast_head.value.look_up(batch)
        symbols = np.minimum(token_ids, broadcast_head.value.rare_symbol).astype(
            np.uint16
        )
        return [[sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])]]

    encoded_cols = compute_batched_columns(
        spark, col("text"), encode_batch, "symbols binary", _TEXT_BYTES_PER_SLICE
    )
    return texts.withColumns(encoded_cols).drop("text")


def _initialize_hmm(unigram_probs: np.ndarray, states: int, seed: int) -> Hmm:
    """Initialize with noisy unigram emissions and sticky state pairs that can specialize in a language or topic."""
    rng = np.random.default_rng(seed)
    pair_ids = np.arange(states) // 2
    transitions = np.where(pair_ids[:, None] == pair_ids, 1.0, 0.001) * rng.uniform(
        0.5, 1.5, (states, states)
    )
    return Hmm(
        np.ones(states),
        transitions,
        unigram_probs * rng.gamma(2.0, size=(states, len(unigram_probs))),
    ).normalized()


def _compute_expected_counts(sequences: DataFrame, hmm: Hmm, stretch: int) -> Hmm:
    """Run the E-step: accumulate expected counts per partition, then sum the partial results in Spark."""
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(hmm)
    state_cols = [f"state_{i}" for i in range(len(hmm.initial))]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(broadcast_hmm.value.as_matrix())
        for batch in batches:
            for packed_sequences in iter_slices(
                batch["symbols"], _SYMBOL_BYTES_PER_SLICE
            ):
                for symbols, offsets in _iter_segment_batches(
                    as_objects(packed_sequences), stretch
                ):
                    totals += broadcast_hmm.value.expected_counts(
                        symbols, offsets
                    ).as_matrix()
        nonzero_events = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "event": nonzero_events,
                **dict(zip(state_cols, totals[:, nonzero_events])),
            }
        )

    schema = ", ".join(["event bigint", *(f"{name} double" for name in state_cols)])
    counts_table = (
        sequences.mapInArrow(accumulate_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    events, *counts_by_state = (column.to_numpy() for column in counts_table.columns)
    matrix = np.zeros_like(hmm.as_matrix())
    matrix[:, events] = counts_by_state
    return Hmm.from_matrix(matrix)


def _iter_segment_batches(
    packed_sequences: np.ndarray, stretch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sequences into segments of up to ``stretch`` tokens and yield bounded batches of (symbols, offsets)."""
    symbols = np.frombuffer(b"".join(packed_sequences), np.uint16)
    bounds = (
        lengths_to_offsets(list(map(len, packed_sequences))) // symbols.itemsize
    ).tolist()
    segment_offsets = np.array(
        [
            i
            for start, end in zip(bounds, bounds[1:])
            for i in range(start, end, stretch)
        ]
        + bounds[-1:]
    )
    for batch_start in range(0, len(segment_offsets) - 1, _SEGMENTS_PER_BATCH):
        offsets = segment_offsets[batch_start : batch_start + _SEGMENTS_PER_BATCH + 1]
        yield symbols[offsets[0] : offsets[-1]], offsets - offsets[0]


def _score_head(hmm: Hmm, head: VocabularyHead, texts: pa.Array) -> tuple:
    """Return token counts, both scores and the out-of-vocabulary words, using only the head as the vocabulary."""
    token_ids, offsets, oov_words = head.look_up(texts)

    def sum_per_text(values_by_id: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values_by_id.take(token_ids),
            offsets[:-1],
            dtype=np.result_type(values_by_id, np.int64),
        )

    counts = np.append(head.counts, 0)
    vocab_ids = np.arange(len(head.words) + 1)
    log_counts = np.log10(counts + 1.0)
    base_scores = sum_per_text(
        log_counts - np.log10(head.tokens + head.distinct_tokens + 1)
    )
    rare_log_probs = sum_per_text(
        np.where(
            vocab_ids >= head.rare_symbol,
            log_counts - np.log10(head.symbol_shares()[-1]),
            0,
        )
    )
    log_likelihoods = hmm.log10_likelihoods(
        np.minimum(token_ids, head.rare_symbol), offsets
    )
    oov_per_text = pa.ListArray.from_arrays(
        lengths_to_offsets(sum_per_text(vocab_ids == len(head.words))), oov_words
    )
    return (
        np.diff(offsets),
        sum_per_text(counts > 0),
        base_scores,
        log_likelihoods + rare_log_probs,
        oov_per_text,
    )
