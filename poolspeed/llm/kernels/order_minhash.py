"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment."""

import numpy as np

from poolspeed.llm.kernels.words import mix64

# Hash values computed per chunk for one text, which limits memory use on very long texts.
_CELLS = 1 << 18
_FIRST_BAND, _BAND_GROWTH = 32, 8


def add_occurrence_labels(kmers: np.ndarray) -> np.ndarray:
    """Make a text's k-mers distinct by adding to each its number of previous occurrences."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence_index = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    labelled = np.empty_like(kmers)
    labelled[np.argsort(kmers, kind="stable")] = sorted_kmers + occurrence_index.view(
        np.uint64
    )
    return labelled


class BandHasher:
    """Hashes a text's k-mers into ``num_bands`` LSH keys of ``sketches_per_band`` sketches each.

    A sketch is the ``sketch_size`` smallest labelled k-mers under one random permutation, listed
    in text order. Two texts have equal sketches only if they share those k-mers *in the same order*.
    """

    def __init__(self, num_bands: int, sketches_per_band: int, sketch_size: int):
        self._bands, self._minima = num_bands, sketch_size
        seeds = (
            mix64(np.arange(num_bands * sketches_per_band * (1 + sketch_size))).reshape(
                -1, 1 + sketch_size
            )
            | 1
        )
        self._permutations = seeds[:, :1].astype(np.uint32)
        self._place_values = seeds[:, 1:]

    def keys(self, kmers: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Keys of different bands are independent."""
        labelled = mix64(add_occurrence_labels(kmers))
        hashes32 = labelled.astype(np.uint32)
        sketch_size = min(self._minima, len(kmers))
        positions = np.empty((len(self._permutations), sketch_size), np.int64)
        chunk_size = max(_CELLS // len(kmers), 1)
        for start in range(0, len(positions), chunk_size):
            permuted = self._permutations[start : start + chunk_size] * hashes32
            row_indices = np.arange(len(permuted))
            for rank in range(sketch_size):
                positions[start : start + chunk_size, rank] = min_positions = (
                    permuted.argmin(axis=1)
                )
                permuted[row_indices, min_positions] = 0xFFFFFFFF
        positions.sort(axis=1)
        terms = labelled[positions] * self._place_values[:, :sketch_size]
        return terms.reshape(self._bands, -1).sum(axis=1).view(np.int64)


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` items.

    Items found in only one sequence cannot match, and a common prefix or suffix always matches, so
    both are stripped. The rest is aligned in a narrow band first, and then in wider ones up to the
    widest that could succeed.
    """
    left, right = left[_is_in(left, right)], right[_is_in(right, left)]
    for _ in ("front", "back"):
        overlap = min(len(left), len(right))
        mismatches = np.flatnonzero(left[:overlap] != right[:overlap])
        prefix_length = mismatches[0] if len(mismatches) else overlap
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
        min_length = min_length - prefix_length
    if min_length <= 0:
        return True
    if min_length > min(len(left), len(right)):
        return False
    if (
        min_length
        > _is_in(add_occurrence_labels(left), add_occurrence_labels(right)).sum()
    ):
        return False

    band_radius = _FIRST_BAND
    max_radius = min(len(left), len(right)) - min_length
    while not _has_banded_alignment(
        left, right, min_length, min(band_radius, max_radius)
    ):
        if band_radius >= max_radius:
            return False
        band_radius *= _BAND_GROWTH
    return True


def _has_banded_alignment(
    left: np.ndarray, right: np.ndarray, min_length: int, band_radius: int
) -> bool:
    """Check for ``min_length`` matches within ``band_radius`` of the corner-to-corner diagonals."""
    lower_width = band_radius + max(len(left) - len(right), 0)
    upper_width = band_radius + max(len(right) - len(left), 0)
    lcs_lengths = np.zeros(len(right) + 1, np.int32)
    for row, item in enumerate(left):
        start = max(row - lower_width, 0)
        end = min(row + upper_width + 1, len(right))
        band = lcs_lengths[start + 1 : end + 1]
        extended = lcs_lengths[start:end] + (right[start:end] == item)
        np.maximum.accumulate(np.maximum(band, extended), out=band)
        if not min_length - (len(left) - row - 1) <= lcs_lengths[end] < min_length:
            return bool(lcs_lengths[end] >= min_length)
    return False


def _is_in(items: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    sorted_candidates = np.sort(candidates)
    return (
        sorted_candidates.take(sorted_candidates.searchsorted(items), mode="clip")
        == items
    )
