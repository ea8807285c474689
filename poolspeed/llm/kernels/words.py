"""Vectorized word splitting, 64-bit word hashing and rolling shingle hashes for batches of texts.

Words are delimited by ASCII whitespace (tab through carriage return, and space). Case and
punctuation are significant. Hashes depend only on the text, so they are stable across machines.
"""

from typing import NamedTuple

import numpy as np

from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """The byte span of every word in a batch of texts, and the word hashes grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed += ODD_MULTIPLIER
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def split_words(texts: RaggedArray) -> WordSpans:
    """Split UTF-8 texts into words and hash each word."""
    data, offsets = texts
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = RaggedArray(
        hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )
    return WordSpans(starts, ends, hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    lengths = ends - starts
    chunk_counts = np.maximum(lengths + 7, 8) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_index = np.arange(chunk_offsets[-1]) - np.repeat(
        chunk_offsets[:-1], chunk_counts
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunks = uint64_view[np.repeat(starts, chunk_counts) + (chunk_index << 3)]
    chunks[chunk_offsets[1:] - 1] <<= ((chunk_counts << 6) - (lengths << 3)).view(
        np.uint64
    )
    chunks += chunk_index.view(np.uint64) * ODD_MULTIPLIER
    prefix_sums = np.cumsum(mix64(chunks))[chunk_offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words, in text order.

    A text with fewer words, including an empty one, is zero-padded to produce a single shingle.
    """
    pad_counts = np.maximum(width - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0).astype(
        np.uint64
    )
    rolling_hashes = padded.copy()
    for shift in range(1, width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes[:-shift] += padded[shift:]
    lengths = words.lengths + pad_counts
    within_text = np.ones(len(padded), bool)
    within_text[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
    return RaggedArray(
        mix64(rolling_hashes[within_text]), lengths_to_offsets(lengths - width + 1)
    )
