"""A suffix automaton over passages of word hashes that tracks each substring's first occurrence."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

# Sentinel that separates passages and pads short rows. It matches nothing, not even itself.
BLANK = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a shard's passages (Blumer et al., 1985). The initial state is 0.

    Stored as flat arrays of about 50 bytes per word, which are cheap to broadcast.

    Attributes:
        vocabulary: Sorted distinct word hashes. A word's index in this array is its symbol.
        edges: Sorted transition keys, encoded as ``state * len(vocabulary) + symbol``.
        targets: Each transition's target state.
        suffix: Each state's suffix link.
        depth: The length of each state's longest substring.
        first_doc: The smallest id of a document that contains each state's substrings.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    suffix: np.ndarray
    depth: np.ndarray
    first_doc: np.ndarray

    @classmethod
    def build(
        cls, doc_ids: np.ndarray, passages: Sequence[np.ndarray]
    ) -> "SuffixAutomaton":
        """Build from one or more passages, in id order so each state records its earliest document."""
        order = np.argsort(doc_ids, kind="stable")
        segments = [np.append(passages[index], BLANK) for index in order]
        vocabulary, symbols = np.unique(np.concatenate(segments), return_inverse=True)
        word_doc_ids = np.repeat(doc_ids[order], [len(segment) for segment in segments])
        transitions, suffix_links, depth, first_end = _build_states(symbols.tolist())

        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        edges = sources * len(vocabulary) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        edge_order = np.argsort(edges, kind="stable")
        return cls(
            vocabulary,
            edges[edge_order],
            targets[edge_order],
            np.array(suffix_links, np.int32),
            np.array(depth, np.int32),
            word_doc_ids[first_end],
        )

    def matching_statistics(self, doc_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the length of the longest span ending at each word that occurs in an earlier document.

        Matching is vectorized across rows and advances one word at a time.
        """
        symbols, in_vocab = _search_sorted(self.vocabulary, words)
        in_vocab &= words != BLANK
        state, length = np.zeros((2, len(words)), np.int64)
        lengths = np.zeros(words.shape, np.int32)
        for column in range(words.shape[1]):
            state *= in_vocab[:, column]
            length *= in_vocab[:, column]
            rows = np.flatnonzero(in_vocab[:, column])
            while len(rows):
                edge_keys = state[rows] * len(self.vocabulary) + symbols[rows, column]
                edge_indices, exists = _search_sorted(self.edges, edge_keys)
                target = self.targets[edge_indices]
                can_advance = exists & (self.first_doc[target] < doc_ids[rows])
                state[rows[can_advance]] = target[can_advance]
                length[rows[can_advance]] += 1
                rows = rows[~can_advance & (state[rows] > 0)]
                state[rows] = self.suffix[state[rows]]
                length[rows] = self.depth[state[rows]]
            lengths[:, column] = length
        return lengths


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, wanted).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == wanted


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, depth and first end position."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depth, first_end = [-1], [0], [0]
    last_state = 0
    for position, symbol in enumerate(symbols):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depth.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if depth[target] == depth[state] + 1:
            suffix_links[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        depth.append(depth[state] + 1)
        first_end.append(first_end[target])
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last_state] = clone
    return transitions, suffix_links, depth, first_end
