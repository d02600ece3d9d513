"""Fuzzy lexicon matching using Levenshtein automata intersected with a trie.

Each state of the intersection holds the trie nodes reachable from the input so far and their minimum edit distances.
States and transitions are built lazily and cached. Once they are cached, matching a word costs one lookup per
character, and most words are rejected within their first few characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Multiplier applied to a term's weight for each edit, or for a prefix match in a longer word.
EDIT_DISCOUNT = 0.75

_DEAD, _START = 0, 1
_CODE_POINT_BITS = 21
_MAX_TRANSITIONS = 400_000


@dataclass(frozen=True)
class Term:
    """A word matched within Levenshtein distance ``edits``, or as a prefix of longer words if ``is_stem`` is set."""

    word: str
    weight: float = 1.0
    edits: int = 0
    is_stem: bool = False


class FuzzyLexicon:
    """A trie of terms with a lazily built matching automaton."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = tuple(terms)
        self._children: list[dict[int, int]] = [{}]
        self._ending: list[list[Term]] = [[]]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._allowed = [max((term.edits for term in terms), default=0)]
        for term in terms:
            node = 0
            for code_point in map(ord, term.word):
                node = self._children[node].setdefault(code_point, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._ending.append([])
                    self._allowed.append(0)
                self._allowed[node] = max(self._allowed[node], term.edits)
            self._ending[node].append(term)
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self.terms,)

    def weights(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the highest discounted term weight for each word ``code_points[start:end]``, or 0 if unmatched."""
        if len(self._moves) > _MAX_TRANSITIONS:
            self._forget()
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            transition_keys = pa.array(
                states << _CODE_POINT_BITS | code_points[positions]
            ).dictionary_encode()
            next_states = np.array(
                [
                    self._move(key)
                    for key in transition_keys.dictionary.to_numpy().tolist()
                ]
            )
            states = next_states.take(transition_keys.indices.to_numpy())
            positions = positions + 1
            final_states[word_indices] = states
            active = np.flatnonzero(
                (states != _DEAD) & (positions < ends[word_indices])
            )
            word_indices = word_indices[active]
            positions = positions[active]
            states = states[active]
        return np.array(self._weights)[final_states]

    def _forget(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._weights: list[float] = []
        self._moves: dict[int, int] = {}
        self._number({}, 0.0)
        start_nodes: dict[int, int] = {}
        self._reach(start_nodes, 0, 0)
        self._number(start_nodes, 0.0)

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Record the minimum edit distance of a node and of the descendants reachable through deletions."""
        if edits <= self._allowed[node] and edits < reachable.get(node, edits + 1):
            reachable[node] = edits
            if edits < self._allowed[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _move(self, transition_key: int) -> int:
        if transition_key in self._moves:
            return self._moves[transition_key]
        state, code_point = divmod(transition_key, 1 << _CODE_POINT_BITS)
        nodes, distances, stem_weight = self._states[state]
        reachable: dict[int, int] = {}
        for node, edits in zip(nodes, distances):
            children = self._children[node]
            if code_point in children:
                self._reach(reachable, children[code_point], edits)
            if edits < self._allowed[node]:
                for edit_target in (node, *children.values()):
                    self._reach(reachable, edit_target, edits + 1)
            if edits == 0:
                stem_weight = max(
                    [
                        stem_weight,
                        *(
                            t.weight * EDIT_DISCOUNT
                            for t in self._ending[node]
                            if t.is_stem
                        ),
                    ]
                )
        self._moves[transition_key] = self._number(reachable, stem_weight)
        return self._moves[transition_key]

    def _number(self, reachable: dict[int, int], stem_weight: float) -> int:
        nodes = tuple(sorted(reachable))
        state = (nodes, bytes(map(reachable.get, nodes)), stem_weight)
        if state not in self._numbers:
            match_weights = (
                term.weight * EDIT_DISCOUNT**edits
                for node, edits in reachable.items()
                for term in self._ending[node]
                if edits <= term.edits and not term.is_stem
            )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._weights.append(max([stem_weight, *match_weights]))
        return self._numbers[state]
