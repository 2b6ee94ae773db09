"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that labels words by language."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import lengths_to_offsets, concat_ranges
from tillstream.llm.words import split_words

_FEATURE_BITS = 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_NGRAM, _PREFIX, _SUFFIX = 1, 2, 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEXICON_MIN_COUNT = 3

_MEAN_RUN_WORDS = 12
_SEQUENCE_WORDS = 32
_STEP_WORDS = 4096
_EPOCHS, _LEAST_STEPS = 3, 30
# Separate rates for feature weights and transitions, since a word has dozens of features but only one transition.
_LEARNING_RATES = (0.1, 1.0)

# Sparse features as parallel arrays of word indices and weight column indices.
Features = tuple[np.ndarray, np.ndarray]


class Spellings(NamedTuple):
    """Dictionary-encoded words, lowercased and stripped of non-letters. Words with no letters are dropped."""

    distinct: pa.Array
    index: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spellings":
        """Encode texts as `distinct` normalized words, each word's `index` into them, and text `lengths` in words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        letters = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}]+", ""
        )
        normalized = pc.if_else(
            pc.match_substring_regex(letters, r"\p{L}"), letters, None
        ).dictionary_encode()
        index = normalized.indices.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        return cls(
            normalized.dictionary.cast(pa.string()),
            index[index >= 0],
            np.diff(lengths_to_offsets(index >= 0)[offsets]),
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF with `weights` (languages by hashed features) and `transitions` (scores for adjacent labels).

    `listed` is a boolean matrix marking the languages in which each `lexicon` word is frequent.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(self, spellings: Spellings) -> np.ndarray:
        """Return each word's posterior distribution over languages, conditioned on its full text."""
        features = _extract_features(spellings.distinct, self.lexicon, self.listed)
        potentials = _compute_potentials(
            self.weights, features, len(spellings.distinct)
        )
        return forward_backward(
            potentials.take(spellings.index, axis=0),
            spellings.lengths,
            self.transitions,
        )[0]


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for a batch of sequences.

    Words are packed in time-major order, longest sequence first. Each time step over the active
    sequences is then a contiguous slice, so no padding is needed.
    """
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    order = starts[concat_ranges(0, batch_sizes)] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_offsets = lengths_to_offsets(batch_sizes)
    steps = range(1, len(batch_sizes))

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    emissions = potentials.take(order, axis=0)
    ones = np.ones((len(exp_transitions), 1), dtype=exp_transitions.dtype)
    forward = emissions / (emissions @ ones)
    backward = np.ones_like(emissions)
    for prev, curr in map(get_step_slices, steps):
        unnormalized = (forward[prev] @ exp_transitions) * emissions[curr]
        scale = unnormalized @ ones
        forward[curr] = unnormalized / scale
        emissions[curr] /= scale
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in map(get_step_slices, reversed(steps)):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected_counts += forward[prev].T @ weighted_backward
    marginals = np.empty_like(forward)
    marginals[order] = forward * backward
    return marginals, expected_counts * exp_transitions


def fit_tagger(passages: pa.Array, labels: list[str], seed: int) -> LanguageTagger:
    """Maximize conditional likelihood with AdaGrad on synthetic code-switched text built from labelled passages."""
    languages = tuple(sorted(set(labels)))
    spellings = Spellings.of(passages)
    label_ids = np.repeat(
        np.array([languages.index(label) for label in labels], dtype=int),
        spellings.lengths,
    )
    counts = np.zeros((len(spellings.distinct), len(languages)), dtype=int)
    np.add.at(counts, (spellings.index, label_ids), 1)
    # Exclude rare words from the lexicon so that the other features learn to handle out-of-vocabulary words.
    is_frequent = counts >= _LEXICON_MIN_COUNT
    lexicon = spellings.distinct.filter(is_frequent.any(axis=1))
    is_frequent = is_frequent[is_frequent.any(axis=1)]

    word_indices, features = map(
        np.concatenate,
        zip(*_extract_features(spellings.distinct, lexicon, is_frequent)),
    )
    used_cols, features = np.unique(
        features[np.argsort(word_indices, kind="stable")], return_inverse=True
    )
    feature_counts = np.bincount(word_indices)
    feature_starts = lengths_to_offsets(feature_counts)
    params = weights, transitions = np.zeros(
        (len(languages), len(used_cols))
    ), np.zeros((len(languages),) * 2)
    accumulators = [np.ones_like(param) for param in params]

    for batch in _build_spliced_batches(spellings.lengths, np.random.default_rng(seed)):
        word_ids, targets = (
            spellings.index[batch],
            np.eye(len(languages))[label_ids[batch]],
        )
        rows = np.repeat(np.arange(len(word_ids)), feature_counts[word_ids])
        cols = features[
            concat_ranges(feature_starts[word_ids], feature_counts[word_ids])
        ]
        sequence_ids = np.arange(len(word_ids)) // _SEQUENCE_WORDS
        potentials = _compute_potentials(weights, [(rows, cols)], len(word_ids))
        marginals, expected_counts = forward_backward(
            potentials, np.bincount(sequence_ids), transitions
        )
        weight_grad = np.stack(
            [
                np.bincount(cols, error[rows], len(used_cols))
                for error in (targets - marginals).T
            ]
        )
        pair_starts = np.flatnonzero(np.diff(sequence_ids) == 0)
        transition_grad = (
            targets[pair_starts].T @ targets[pair_starts + 1] - expected_counts
        )
        for param, rate, accumulator, grad in zip(
            params, _LEARNING_RATES, accumulators, (weight_grad, transition_grad)
        ):
            accumulator += grad**2
            param += rate * grad / np.sqrt(accumulator)

    all_weights = np.zeros(
        (len(languages), 2**_FEATURE_BITS + len(languages)), dtype=np.float32
    )
    all_weights[:, used_cols] = weights
    return LanguageTagger(languages, lexicon, is_frequent, all_weights, transitions)


def _build_spliced_batches(
    lengths: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the word positions of each mini-batch. Every epoch splits the passages into runs and shuffles them."""
    num_words = int(lengths.sum())
    batches = []
    epochs = 0
    while num_words and (epochs < _EPOCHS or len(batches) < _LEAST_STEPS):
        bounds = np.union1d(
            lengths_to_offsets(lengths),
            rng.integers(num_words, size=num_words // _MEAN_RUN_WORDS),
        )
        order = rng.permutation(len(bounds) - 1)
        batches += np.split(
            concat_ranges(bounds[order], np.diff(bounds)[order]),
            range(_STEP_WORDS, num_words, _STEP_WORDS),
        )
        epochs += 1
    return batches


def _extract_features(
    words: pa.Array, lexicon: pa.Array, is_frequent: np.ndarray
) -> Iterator[Features]:
    """Yield lexicon, prefix, suffix and character n-gram features for the words, one feature type at a time."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), dtype="<u4"
    )
    offsets = lengths_to_offsets(lengths)
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)

    def hash_features(feature_type: int, ngram_hashes: np.ndarray) -> np.ndarray:
        return (
            (ngram_hashes + feature_type) * _HASH_MULTIPLIER >> 64 - _FEATURE_BITS
        ).astype(np.int32)

    lexicon_ids = pc.index_in(words, lexicon)
    matches, language_ids = np.nonzero(is_frequent[lexicon_ids.drop_null().to_numpy()])
    yield pc.indices_nonzero(lexicon_ids.is_valid()).to_numpy().astype(int)[
        matches
    ], 2**_FEATURE_BITS + language_ids
    ngram_hashes = np.zeros(len(code_points) + 1, dtype=np.uint64)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
        eligible_words = np.flatnonzero(lengths >= n)
        yield eligible_words, hash_features(
            _PREFIX, ngram_hashes[offsets[eligible_words]]
        )
        yield eligible_words, hash_features(
            _SUFFIX, ngram_hashes[offsets[eligible_words + 1] - n]
        )
        if n <= _LONGEST_NGRAM:
            within_word = word_indices[: len(ngram_hashes)] == word_indices[n - 1 :]
            yield word_indices[n - 1 :][within_word], hash_features(
                _NGRAM, ngram_hashes[within_word]
            )


def _compute_potentials(
    weights: np.ndarray, features: Iterable[Features], num_words: int
) -> np.ndarray:
    scores = np.zeros((num_words, len(weights)))
    for word_indices, cols in features:
        scores += np.stack(
            [np.bincount(word_indices, row.take(cols), num_words) for row in weights],
            axis=1,
        )
    return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
