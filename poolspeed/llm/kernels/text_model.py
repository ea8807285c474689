"""Document-level text features that need no language resources, and logistic regression on them."""

import numpy as np
import pyarrow as pa

from poolspeed.llm.kernels.ragged import RaggedArray, from_binary
from poolspeed.llm.kernels.words import hash_shingles, split_words

_BYTE_BINS = 129
_LENGTH_BINS = 24
_WORD_BINS = 128
_REPEAT_WIDTHS = (1, 3)
NUM_FEATURES = 1 + _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + len(_REPEAT_WIDTHS)

_L2_PENALTY = 0.01
_TOLERANCE = 1e-10


def extract_text_features(batch: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with values in [0, 1].

    The features are an intercept, the square roots of the relative frequencies of each ASCII
    character, word length and hashed word, and the fractions of duplicate words and word trigrams.
    Bounded features prevent outliers from getting extreme scores.
    """
    texts = from_binary(batch)
    starts, ends, words = split_words(texts)
    char_bins = RaggedArray(np.minimum(texts.values, _BYTE_BINS - 1), texts.bounds)
    length_bins = RaggedArray(np.minimum(ends - starts, _LENGTH_BINS) - 1, words.bounds)
    word_bins = RaggedArray((words.values % _WORD_BINS).view(np.int64), words.bounds)
    columns = [
        np.ones(len(batch)),
        _sqrt_frequencies(char_bins, _BYTE_BINS),
        _sqrt_frequencies(length_bins, _LENGTH_BINS),
        _sqrt_frequencies(word_bins, _WORD_BINS),
        *(_duplicate_fraction(hash_shingles(words, width)) for width in _REPEAT_WIDTHS),
    ]
    return np.column_stack(columns).astype(np.float32)


def fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by damped Newton steps. The loss is strictly convex."""
    features = features.astype(np.float64)

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = _L2_PENALTY / 2 * weights @ weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + penalty

    weights = np.zeros(features.shape[1])
    while True:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - targets) + _L2_PENALTY * weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return weights


def _sqrt_frequencies(rows: RaggedArray, num_bins: int) -> np.ndarray:
    counts = np.array(
        [np.bincount(row, minlength=num_bins) for row in rows.rows()]
    ).reshape(-1, num_bins)
    return np.sqrt(counts / np.maximum(rows.lengths, 1)[:, None])


def _duplicate_fraction(hashes: RaggedArray) -> np.ndarray:
    """Return the fraction of duplicate values in each non-empty row. Sorts the rows in place."""
    for row in hashes.rows():
        row.sort()
    is_duplicate = hashes.values == np.roll(hashes.values, 1)
    is_duplicate[hashes.bounds[:-1]] = False
    return (
        np.diff(np.searchsorted(np.flatnonzero(is_duplicate), hashes.bounds))
        / hashes.lengths
    )
