"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. It has an arc for each token seen after it, and a failure arc
to the backoff history, which drops the oldest token. With c the training count and h' the backoff history:

    P(w | h) = (c(h w) + m(h) P(w | h')) / (c(h) + m(h)),   m(h) = smoothing * sqrt(c(h))

This is Witten-Bell interpolation with the number of distinct successors, m, estimated by Heaps' law.
Every weight is thus computed from individual counts, so the successors of a frequent word never need to
be shuffled to one partition. At the root, P(w) is additively smoothed over the vocabulary plus one unknown word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillstream.llm.arrays import distinct_hashes, concat_ranges

END_TOKEN = 0

_ROOT_STATE = 0
_LANE_TOKENS = 128
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenStream(NamedTuple):
    """Concatenated texts, each terminated by `END_TOKEN`. `tokens` holds indices into the word `hashes`."""

    tokens: np.ndarray
    hashes: np.ndarray

    def text_lengths(self) -> np.ndarray:
        """Return the number of tokens in each text, including its end token."""
        return np.diff(np.flatnonzero(self.tokens == END_TOKEN), prepend=-1)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and 64-bit hashes of the n-grams for each n from 1 to `order`.

        The previous text's end token also serves as the start-of-text marker, and no n-gram extends past it.
        """
        text_positions = concat_ranges(0, self.text_lengths())
        word_hashes = self.hashes.take(self.tokens)
        keys = word_hashes
        for n in range(1, order + 1):
            if n > 1:
                keys = np.roll(keys, 1) * _HASH_MULTIPLIERS[0] + word_hashes
                keys = (keys ^ keys >> 31) * _HASH_MULTIPLIERS[1]
            positions = np.flatnonzero(text_positions >= n - 2)
            yield positions, keys[positions]


class SmoothingParams(NamedTuple):
    """Training totals and the two smoothing parameters used to compute weights from n-gram counts."""

    tokens: int
    vocabulary: int
    additive: float
    interpolation: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities for the given word counts."""
        return (counts + self.additive) / (
            self.tokens + self.additive * (self.vocabulary + 1)
        )

    def reserve(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff mass m(h) for the given history counts."""
        return self.interpolation * np.sqrt(counts, dtype=float)


class BackoffAutomaton:
    """The subset of the full model's automaton that is reachable by one token stream."""

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        smoothing: SmoothingParams,
    ) -> None:
        """`counts[n - 1]` holds the training count of each distinct n-gram in the stream, sorted by hash."""
        self._order = len(counts)
        self._alphabet = len(stream.hashes)
        arcs = []
        failure_arcs = [(np.array([_ROOT_STATE]), np.zeros(1))]
        num_states = 1
        # For the previous order: the n-gram ending at each position, and each n-gram's state and probability.
        prev_ngram_ids = np.zeros(len(stream.tokens), np.int32)
        prev_states = np.array([_ROOT_STATE])
        prev_probs = None
        for n, (positions, keys) in enumerate(stream.ngrams(self._order), start=1):
            _, first_indices, ngram_ids = distinct_hashes(keys)
            ngram_counts = counts[n - 1]
            # The root has an arc for every word, so backoff always terminates.
            active = (
                np.flatnonzero(ngram_counts) if n > 1 else np.arange(len(ngram_counts))
            )
            end_pos = positions[first_indices[active]]
            history = prev_ngram_ids[end_pos - 1]
            suffix = prev_ngram_ids[end_pos]
            token = stream.tokens[end_pos]

            probs = np.zeros(len(ngram_counts))
            if n == 1:
                probs[active] = smoothing.unigram(ngram_counts)
                self.word_counts = np.zeros(self._alphabet, dtype=np.int64)
                self.word_counts[token] = ngram_counts
            else:
                history_counts = counts[n - 2][history]
                backoff = smoothing.reserve(history_counts)
                probs[active] = (
                    ngram_counts[active] + backoff * prev_probs[suffix]
                ) / (history_counts + backoff)

            targets = prev_states[suffix]
            if n < self._order:
                new = np.flatnonzero(
                    (ngram_counts[active] > 0) & ((token != END_TOKEN) | (n == 1))
                )
                backoff = smoothing.reserve(ngram_counts[active[new]])
                failure_arcs.append(
                    (
                        targets[new],
                        np.log10(backoff / (ngram_counts[active[new]] + backoff)),
                    )
                )
                targets[new] = num_states + np.arange(len(new))
                num_states += len(new)
            arcs.append(
                (
                    prev_states[history] * self._alphabet + token,
                    targets,
                    np.log10(probs[active]),
                )
            )
            prev_ngram_ids[positions], prev_probs = ngram_ids, probs
            prev_states = np.zeros(len(ngram_counts), dtype=np.int64)
            prev_states[active] = targets

        arc_keys, self._arc_targets, self._arc_weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(arc_keys, copy=False)

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends on at most `order - 1`
        tokens, so starting each lane at the root that many tokens early gives it the correct initial state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((_LANE_TOKENS, len(lane_starts)))
        for step in range(1 - self._order, min(_LANE_TOKENS, len(tokens))):
            weights[max(step, 0)] = self._advance(
                states, tokens.take(lane_starts + step, mode="wrap")
            )
        return weights.T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches, and return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights
