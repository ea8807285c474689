"""Caching to tokenize each distinct piece of text once. Results never depend on cache state."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets, from_binary
from poolspeed.llm.kernels.words import hash_spans, is_space

EncodeFunction = Callable[[pa.Array], RaggedArray]

# Large enough that most words repeat, small enough that the distinct words fit in the CPU cache.
SLICE_BYTES = 2 << 20

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WORDS_PER_CALL = 128
_BYTES_PER_SLOT = 12


class PieceCache:
    """Caches the token ids of recently seen pieces of text in roughly ``capacity`` bytes.

    Pieces and their ids are stored in append-only logs indexed by a hash table. Hits are verified
    by comparing the piece itself, and the cache is cleared when the logs exceed the capacity.
    """

    def __init__(self, capacity: int = 80 << 20):
        self._capacity = capacity
        self._start_over()

    def ids_of(self, pieces: pa.Array, encode: EncodeFunction) -> RaggedArray:
        """Return the token ids of each piece in a binary array, using ``encode`` for cache misses."""
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of_distinct(dict_encoded.dictionary, encode).take(
            dict_encoded.indices
        )
        if self._pieces.size + self._ids.size > self._capacity:
            self._start_over()
        return from_binary(ids, np.int32)

    def _start_over(self) -> None:
        # Unused slots point to entry 0, a sentinel holding the empty piece and no ids.
        self._pieces, self._ids = _AppendOnlyLog(), _AppendOnlyLog()
        self._entry_at = np.zeros(self._capacity // _BYTES_PER_SLOT + 1, np.int32)

    def _ids_of_distinct(self, pieces: pa.Array, encode: EncodeFunction) -> pa.Array:
        data, offsets = from_binary(pieces)
        slots = (
            hash_spans(data, offsets[:-1], offsets[1:]) % len(self._entry_at)
        ).view(np.int64)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        self._ids.extend(encode(new_pieces).to_binary())
        self._pieces.extend(new_pieces)
        self._entry_at[slots[misses]] = entries[misses]
        return self._ids.take(entries)


class _AppendOnlyLog:
    """Binary values that support appends without copying existing entries. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def size(self) -> int:
        return len(self._data) + self._bounds.itemsize * len(self)

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        values = RaggedArray(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._bounds, np.int64)
        )
        return values.to_binary().take(indices)


class CachingEncoder:
    """Adds caching to a byte-level tokenizer whose pre-tokens end at word boundaries, as is typical.

    Texts are split at those boundaries, and only cache misses are passed to ``encode``.
    ``id_bytes`` holds the length in bytes of each token, indexed by id.
    """

    def __init__(self, encode: EncodeFunction, id_bytes: np.ndarray):
        self._encode, self._id_bytes = encode, id_bytes
        self._cache = PieceCache()

    def encode(self, batch: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces an empty row."""
        data, offsets = from_binary(batch)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids = self._cache.ids_of(
            RaggedArray(data, piece_offsets).to_binary(), self._encode_words
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(piece_offsets, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in chunks, concatenating them only where the tokenizer will split again."""
        data, offsets = from_binary(words)
        is_chunk_boundary = ~_find_word_boundaries(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            RaggedArray(data, offsets[is_chunk_boundary])
            .to_binary()
            .cast(pa.large_string())
        )
        ids = self._encode(chunks).values
        return RaggedArray(
            ids, np.searchsorted(lengths_to_offsets(self._id_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in ``[0, len(data)]`` where a pre-token is guaranteed to end.

    This holds where ASCII whitespace follows non-whitespace, or where a digit or punctuation
    character (``!`` through ``@``) follows an ASCII letter.
    """
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_whitespace[1:], is_whitespace[:-1], out=is_boundary[1:-1])
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[non_ascii_ends - 2].astype(np.uint16) << 8 | data[non_ascii_ends - 1]
    )
    space_suffixes = [
        int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
    ]
    is_boundary[non_ascii_ends[np.isin(suffixes, space_suffixes)]] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punct_or_digit = data - np.uint8(ord("!")) <= ord("@") - ord("!")
    is_boundary[1:-1] |= is_letter[:-1] & is_punct_or_digit[1:]
    return is_boundary
