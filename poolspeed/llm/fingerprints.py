"""Document fingerprinting with one-permutation MinHash.

Each word shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies a non-empty one found through its own probe sequence (optimal
densification: Shrivastava, 2017). Only the low bits of each bin are stored, and comparisons
correct for the resulting chance collisions (b-bit MinHash: Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.kernels.ragged import RaggedArray, from_binary
from poolspeed.llm.kernels.words import mix64, hash_shingles, split_words
from poolspeed.llm.tasks import apply_text_kernel

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values of ``bits`` bits each.

    The defaults use 128 bytes per text and estimate the Jaccard similarity of two texts' shingles
    with a standard error of at most about 0.04. Fingerprints are comparable only if they were
    computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a whole text, packed into an array of 64-bit integers.

        The result is never null. Texts with the same words have the same fingerprint, so null,
        empty and blank texts share one. A text shorter than a shingle matches only its duplicates.
        """
        return apply_text_kernel(self._pack, "array<bigint>", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_pattern = sum(1 << bit for bit in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(low_bit_pattern).astype(np.int64))).cast("bigint")

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            shifted = (F.shiftrightunsigned(diff_bits, bit) for bit in range(self.bits))
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        collision_prob = 2.0**-self.bits

        def estimate_similarity(mismatches: Column) -> Column:
            estimate = 1 - mismatches / (self.bins * (1 - collision_prob))
            return F.when(estimate < 0, 0.0).otherwise(estimate)

        mismatch_counts = F.zip_with(left, right, count_mismatched_bins)
        return F.aggregate(
            mismatch_counts, F.lit(0), lambda acc, x: acc + x, estimate_similarity
        )

    def _pack(self, texts: pa.Array) -> pa.Array:
        hashes = hash_shingles(
            split_words(from_binary(texts)).hashes, self.shingle_words
        )
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        flat_indices = hashes.owners() * self.bins + self._bin_of(hashes.values)
        np.minimum.at(min_hashes, flat_indices, hashes.values >> 1)
        # Rehash per bin so that chance collisions between copied values are independent, as the
        # bias correction assumes. Otherwise two short texts could collide in every bin at once.
        values = mix64(self._densified(min_hashes) + mix64(np.arange(self.bins)))
        low_bits = (values & ((1 << self.bits) - 1)).reshape(-1, 64 // self.bits)
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=1)
        offsets = np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
        return RaggedArray(packed.view(np.int64), offsets).to_lists()

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
        # Fast path: with only one non-empty bin, every probe ends there and probing is slowest.
        signatures = min_hashes.reshape(-1, self.bins)
        has_single_bin = (signatures != _EMPTY_BIN).sum(axis=1) == 1
        signatures[has_single_bin] = signatures[has_single_bin].min(
            axis=1, keepdims=True
        )
        is_filled = min_hashes != _EMPTY_BIN
        pending = np.flatnonzero(~is_filled)
        pending_bins = pending % self.bins
        bin_ids = np.arange(self.bins)
        for attempt in count(1):
            if not len(pending):
                return signatures
            probe_offsets = self._bin_of(mix64(bin_ids + attempt * self.bins)) - bin_ids
            probed = pending + probe_offsets[pending_bins]
            hit = is_filled[probed]
            min_hashes[pending[hit]] = min_hashes[probed[hit]]
            pending = pending[~hit]
            pending_bins = pending_bins[~hit]

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)


def add_fingerprints(
    documents: DataFrame,
    fingerprinter: Fingerprinter | None = None,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add each text's fingerprint as ``output_col``, replacing any existing column of that name.

    Does not shuffle. All rows, including duplicates, and all other columns are preserved.
    """
    return documents.withColumn(
        output_col, (fingerprinter or Fingerprinter()).fingerprint(text_col)
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
