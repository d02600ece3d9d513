"""Test HMM recursions against brute-force path enumeration, and model scores against a reference and held-out text."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tillworks.llm import language_model, queries
from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.hmm import Hmm


def random_hmm(n_states: int, n_symbols: int) -> Hmm:
    return Hmm.from_matrix(
        np.random.default_rng(1).random((n_states, 1 + n_states + n_symbols))
    ).normalized()


def test_likelihoods_and_counts_match_path_enumeration():
    hmm = random_hmm(3, 4)
    sequences = [[2], [0, 3, 1, 1, 0], [1, 2], [3, 3, 0, 2, 1]]
    log_likelihoods = []
    counts = Hmm.from_matrix(np.zeros((3, 8)))
    for sequence in sequences:
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        transition_probs = hmm.transitions[paths[:, :-1], paths[:, 1:]]
        emission_probs = hmm.emissions[paths, sequence]
        joint_probs = (
            hmm.initial[paths[:, 0]]
            * transition_probs.prod(axis=1)
            * emission_probs.prod(axis=1)
        )
        log_likelihoods.append(np.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum()):
            counts.initial[path[0]] += posterior
            np.add.at(counts.transitions, (path[:-1], path[1:]), posterior)
            np.add.at(counts.emissions, (path, sequence), posterior)

    packed = np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )
    assert hmm.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    assert hmm.expected_counts(*packed).as_matrix() == pytest.approx(counts.as_matrix())


def test_long_sequence_does_not_underflow():
    hmm = random_hmm(1, 4)
    log_likelihoods = hmm.log10_likelihoods(
        np.zeros(20_000, int), np.array([0, 20_000])
    )
    assert log_likelihoods == pytest.approx([20_000 * np.log10(hmm.emissions[0, 0])])


@pytest.mark.background
@pytest.mark.parametrize("head_size", [0, 40, 10_000])
def test_scores_match_reference_for_any_head_size(at_scale, head_size):
    def tokenize(text: str | None) -> list[str]:
        return [word.decode() for word in (text or "").encode().lower().split()] + [""]

    train_texts = [
        *(corpus.generate_text(seed, 60) for seed in range(20)),
        *corpus.EDGE_CASE_TEXTS,
    ]
    model = language_model.fit(
        corpus.documents(at_scale, train_texts),
        3,
        2,
        symbols=6,
        head_size=head_size,
        stretch=16,
    )
    texts = [*train_texts[15:], corpus.generate_text(99, 300), "never seen"]
    scores_df = language_model.score(
        corpus.with_conflicting_columns(corpus.documents(at_scale, texts)), model
    )

    counts = Counter(token for text in train_texts for token in tokenize(text))
    hmm_vocab = model.head.words.to_pylist()[: model.head.rare_symbol]
    hmm = model.hmm
    rare_total = 1 + sum(
        count + 1 for token, count in counts.items() if token not in hmm_vocab
    )
    for text, row in zip(texts, sorted(scores_df.collect()), strict=True):
        state_probs, expected_score = hmm.initial, 0.0
        for token in tokenize(text):
            rare_probs = hmm.emissions[:, -1] * (counts[token] + 1) / rare_total
            joint_probs = state_probs * (
                hmm.emissions[:, hmm_vocab.index(token)]
                if token in hmm_vocab
                else rare_probs
            )
            state_probs = joint_probs / joint_probs.sum() @ hmm.transitions
            expected_score = expected_score + np.log10(joint_probs.sum())
        train_counts = np.array([counts[token] for token in tokenize(text)])
        unigram_score = np.log10(
            (train_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row[1:] == pytest.approx(
            (
                len(train_counts),
                np.count_nonzero(train_counts),
                unigram_score,
                expected_score,
            )
        )


@pytest.mark.background
def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    scores_df = queries.language_model_scores(spark, f"{data_dir}/sf0.01").filter(
        "held_out"
    )
    assert (
        scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )
