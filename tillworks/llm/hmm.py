"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Hmm:
    """Initial, transition and emission parameters of an HMM, as probabilities or expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence delimited by ``offsets``, marginalized over state paths."""
        scales = np.empty(len(symbols))
        for positions, _, _, scale in self._forward(symbols, offsets):
            scales[positions] = scale
        return np.add.reduceat(np.log10(scales), offsets[:-1])

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> "Hmm":
        """Compute the expected initial-state, transition and emission counts for the given sequences."""
        steps = list(self._forward(symbols, offsets))
        transition_sums = np.zeros_like(self.transitions)
        next_weighted_beta = np.empty((len(self.initial), 0))
        for _, emission_probs, alpha, scale in reversed(steps):
            active = slice(next_weighted_beta.shape[1])
            transition_sums += alpha[:, active] @ next_weighted_beta.T
            beta = self.transitions @ next_weighted_beta
            # Convert the forward probabilities to state posteriors in place.
            alpha[:, active] *= beta
            emission_probs[:, active] *= beta
            next_weighted_beta = np.multiply(
                emission_probs, 1 / scale, out=emission_probs
            )
        observations = symbols[
            np.concatenate([positions for positions, *_ in steps])
        ].astype(np.intp)
        posteriors = np.hstack([posterior for _, _, posterior, _ in steps])
        emissions = np.stack(
            [
                np.bincount(observations, weights, self.emissions.shape[1])
                for weights in posteriors
            ]
        )
        return Hmm(
            posteriors[:, : len(offsets) - 1].sum(axis=1),
            transition_sums * self.transitions,
            emissions,
        )

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield positions, emission probabilities, scaled forward probabilities and scale factors per time step.

        Sequences must be non-empty. Each is a column, sorted longest first so that the active ones form a prefix.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        predicted = self.initial[:, None]
        for step, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
        ):
            positions = starts[:num_active] + step
            emission_probs = self.emissions.take(symbols[positions], axis=1)
            alpha = emission_probs * predicted[:, :num_active]
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            predicted = self.transitions.T @ alpha
            yield positions, emission_probs, alpha, scale

    def as_matrix(self) -> np.ndarray:
        """Pack the parameters into a matrix with one row per state: initial value, transitions, then emissions."""
        return np.hstack([self.initial[:, None], self.transitions, self.emissions])

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Hmm":
        """Build an HMM from a matrix in the ``as_matrix`` layout."""
        return cls(
            matrix[:, 0], matrix[:, 1 : len(matrix) + 1], matrix[:, len(matrix) + 1 :]
        )

    def normalized(self) -> "Hmm":
        """Return a copy with the counts normalized to probabilities."""
        params = (self.initial, self.transitions, self.emissions)
        return Hmm(*(counts / counts.sum(axis=-1, keepdims=True) for counts in params))
