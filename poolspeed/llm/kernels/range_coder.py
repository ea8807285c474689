"""Range coding of token ids in independently checksummed and decodable blocks.

Block layout (little-endian 32-bit fields unless noted otherwise):

    CRC-32 of the remaining bytes | number of ids | CRC-32 of the ids | alphabet size in bytes |
    alphabet: distinct ids, delta-encoded and deflated | range-coded payload, in big-endian words

Coding is sequential within a block, so it is vectorized across blocks, one per array element.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from poolspeed.llm.kernels.context_mixing import (
    CACHED_BLOCKS,
    PRECISION_BITS,
    TOTAL_FREQUENCY,
    MixingModel,
    compute_symbol_intervals,
)
from poolspeed.llm.kernels.ragged import lengths_to_offsets

MAX_BLOCK_IDS = 1 << 16
MAX_ID = (1 << 24) - 1
CHECKSUM_BYTES = 4

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
# The range fits in 62 bits. Below 30 bits, it is renormalized by shifting out a 32-bit word.
_LOW_BITS, _WORD_BITS = 30, 32
_MIN_RANGE = 1 << _LOW_BITS
_FULL_RANGE = (1 << (_LOW_BITS + _WORD_BITS)) - 1
_GAP_ESCAPE = 255


class CorruptDataError(ValueError):
    """Raised when stored token ids do not match their checksum or expected layout."""


def checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data`` as little-endian bytes."""
    return zlib.crc32(data).to_bytes(CHECKSUM_BYTES, "little")


def encode_blocks(ids: np.ndarray, ids_per_block: int) -> list[bytes]:
    """Encode ``ids`` in blocks of ``ids_per_block``. The last block may be shorter."""
    if not len(ids):
        return []
    if ids.min() < 0 or ids.max() > MAX_ID or not 0 < ids_per_block <= MAX_BLOCK_IDS:
        raise ValueError(
            f"ids must lie in [0, {MAX_ID}], at most {MAX_BLOCK_IDS} to a block"
        )
    blocks = np.split(
        ids.astype("<i4", copy=False), range(ids_per_block, len(ids), ids_per_block)
    )
    alphabets, symbols = _map_ids_to_symbols(blocks, int(ids.max()))
    payloads = _encode(
        symbols, [len(alphabet) for alphabet in alphabets], len(blocks[-1])
    )
    return [
        _pack_block(*parts) for parts in zip(blocks, alphabets, payloads, strict=True)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks and concatenate their ids. A corrupt block raises :class:`CorruptDataError`."""
    if not blocks:
        return np.zeros(0, "<i4")
    lengths, checksums, alphabets, payloads = zip(
        *map(_unpack_block, blocks), strict=True
    )
    model = MixingModel([len(alphabet) for alphabet in alphabets], max(lengths))
    by_block = zip(
        _decode_symbols(model, payloads, np.array(lengths)),
        alphabets,
        lengths,
        strict=True,
    )
    decoded = [
        alphabet.take(symbols[:length]) for symbols, alphabet, length in by_block
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptDataError("a block decodes to other ids than were stored")
    return np.concatenate(decoded)


def _map_ids_to_symbols(
    blocks: list[np.ndarray], max_id: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's sorted distinct ids and a ``(blocks, steps)`` matrix of model symbols."""
    alphabets = []
    id_to_symbol = np.zeros(max_id + 1, np.uint16)
    symbols = np.zeros((len(blocks), len(blocks[0])), np.uint16)
    for block, row in zip(blocks, symbols, strict=True):
        sorted_ids = np.sort(block)
        alphabet = np.append(
            sorted_ids[0], sorted_ids[1:].compress(sorted_ids[1:] != sorted_ids[:-1])
        )
        id_to_symbol.put(alphabet, np.arange(len(alphabet), dtype=np.uint16))
        row[: len(block)] = id_to_symbol.take(block)
        alphabets.append(alphabet)
    return alphabets, symbols


def _intervals_by_step(symbols: np.ndarray, alphabet_sizes: list[int]) -> np.ndarray:
    """Return symbol interval starts and sizes as a ``(steps, 2, blocks)`` array."""
    num_blocks, num_steps = symbols.shape
    intervals = np.empty((num_steps, 2, num_blocks), np.int32)
    for batch_start in range(0, num_blocks, CACHED_BLOCKS):
        batch = slice(batch_start, batch_start + CACHED_BLOCKS)
        start, size = compute_symbol_intervals(symbols[batch], alphabet_sizes[batch])
        intervals[:, 0, batch], intervals[:, 1, batch] = start.T, size.T
    return intervals


def _encode(
    symbols: np.ndarray, alphabet_sizes: list[int], last_block_length: int
) -> list[bytes]:
    num_blocks, num_steps = symbols.shape
    low = np.zeros(num_blocks, np.int64)
    range_size = np.full(num_blocks, _FULL_RANGE)
    max_words = num_steps * (PRECISION_BITS + 1) // _WORD_BITS + 1
    words = np.empty(num_blocks * max_words, np.int64)
    next_word = np.arange(num_blocks)
    for step, (start, size) in enumerate(_intervals_by_step(symbols, alphabet_sizes)):
        if step >= last_block_length:
            start[-1], size[-1] = 0, TOTAL_FREQUENCY
        range_size >>= PRECISION_BITS
        low += range_size * start
        range_size *= size
        (to_renormalize,) = (range_size < _MIN_RANGE).nonzero()
        write_pos = next_word[to_renormalize]
        pending_low = low[to_renormalize]
        words[write_pos] = pending_low >> _LOW_BITS
        low[to_renormalize] = (pending_low & (_MIN_RANGE - 1)) << _WORD_BITS
        range_size[to_renormalize] <<= _WORD_BITS
        next_word[to_renormalize] = write_pos + num_blocks
    word_counts = next_word // num_blocks
    words_by_block = _blocked_transpose(
        words.reshape(-1, num_blocks)[: word_counts.max()]
    )
    final_states = zip(words_by_block, word_counts, low.tolist(), strict=True)
    return [
        _propagate_carries(row[:count], final_low)
        for row, count, final_low in final_states
    ]


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    """Serialize the emitted words and ``low``, adding each word's carry to the preceding word."""
    digits = int.from_bytes(words.astype(">u4").tobytes())
    carries = int.from_bytes((words >> _WORD_BITS).astype(">u4").tobytes())
    total = digits + (carries << _WORD_BITS)
    return (total * (_FULL_RANGE + 1) + low).to_bytes(4 * len(words) + 8)


def _decode_symbols(
    model: MixingModel, payloads: Sequence[bytes], lengths: np.ndarray
) -> np.ndarray:
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.int64)
    next_word = lengths_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    value = words[next_word - 2] << _WORD_BITS | words[next_word - 1]
    range_size = np.full(len(payloads), _FULL_RANGE)
    min_length = lengths.min()
    for step in range(lengths.max()):
        if step >= min_length:
            value[lengths <= step] = 0
        range_size >>= PRECISION_BITS
        start, size = model.advance(value // range_size)
        value -= range_size * start
        range_size *= size
        (to_renormalize,) = (range_size < _MIN_RANGE).nonzero()
        read_pos = next_word[to_renormalize]
        value[to_renormalize] = value[to_renormalize] << _WORD_BITS | words.take(
            read_pos, mode="clip"
        )
        range_size[to_renormalize] <<= _WORD_BITS
        next_word[to_renormalize] = read_pos + 1
    return _blocked_transpose(model.symbols)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        transposed[:, start : start + 32] = matrix[start : start + 32].T
    return transposed


def _pack_block(ids: np.ndarray, alphabet: np.ndarray, payload: bytes) -> bytes:
    escape_counts, remainders = np.divmod(
        alphabet - np.append(0, alphabet[:-1]), _GAP_ESCAPE
    )
    ends = np.cumsum(escape_counts + 1)
    gaps = np.full(ends[-1], _GAP_ESCAPE, np.uint8)
    gaps[ends - 1] = remainders
    compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_HUFFMAN_ONLY)
    packed_alphabet = compressor.compress(gaps) + compressor.flush()
    body = (
        struct.pack(_HEADER, len(ids), zlib.crc32(ids), len(packed_alphabet))
        + packed_alphabet
        + payload
    )
    return checksum(body) + body


def _unpack_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    body = block[CHECKSUM_BYTES:]
    if len(body) < _HEADER_BYTES or not block.startswith(checksum(body)):
        raise CorruptDataError("a block does not match its checksum")
    length, ids_crc, alphabet_bytes = struct.unpack_from(_HEADER, body)
    payload_start = _HEADER_BYTES + alphabet_bytes
    gaps = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES:payload_start], wbits=-9), np.uint8
    )
    return (
        length,
        ids_crc,
        np.cumsum(gaps, dtype="<i4")[gaps != _GAP_ESCAPE],
        body[payload_start:],
    )
