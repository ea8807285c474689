"""Adaptive context-mixing model that predicts the next token id from orders 0, 1 and 2.

    P(x) = w0 * relative frequency of x + w1 * [x followed the last id when it was last seen]
                                        + w2 * [x followed the last two ids when they were last seen]

The weights are learned from each predictor's hit rate, separately for eight *mixer contexts*:
which of the two predictors were correct at the previous step, and whether they agree now. All
arithmetic is on integers, so a decoder on any machine reproduces the encoder's state exactly.

Each block starts with a fresh model. Its symbols are the 16-bit ranks of its distinct ids.
"""

from itertools import pairwise

import numpy as np

from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets

PRECISION_BITS = 24
TOTAL_FREQUENCY = 1 << PRECISION_BITS
# Number of blocks whose tables fit in the CPU cache.
CACHED_BLOCKS = 16

_SITUATIONS, _OUTCOMES = 8, 4
_PAIR_SLOTS = 2048
_PAIR_MULTIPLIER = 1265
# Order 0 keeps at least 1/64 of the weight, so that every id remains encodable.
_MAX_CONTEXT_FREQUENCY = TOTAL_FREQUENCY - TOTAL_FREQUENCY // 64
# Frequencies and weights converge over time, so the refresh interval grows geometrically.
_FIRST_REFRESH, _REFRESH_GROWTH = 80, 3


def compute_symbol_intervals(
    symbols: np.ndarray, alphabet_sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval start and size, out of ``TOTAL_FREQUENCY``, of every symbol.

    ``symbols`` is a block-by-step matrix. The encoder knows all symbols in advance, so the
    computation is vectorized across steps.
    """
    prev_symbols = _lag_one_step(symbols)
    pred1 = _last_successors(prev_symbols, symbols)
    pred2 = _last_successors(
        _pair_slot(_lag_one_step(prev_symbols), prev_symbols), symbols
    )
    hit1, hit2 = pred1 == symbols, pred2 == symbols
    outcomes = _prediction_outcome(hit1, hit2)
    contexts = _mixer_context(_lag_one_step(outcomes), pred1, pred2)

    tables = _FrequencyTables(alphabet_sizes)
    cum_freqs, counts, scale, weight1, weight2 = np.empty((5, *symbols.shape), np.int32)
    for begin, end in pairwise(_refreshes(symbols.shape[1])):
        span = np.s_[:, begin:end]
        entries = tables.first_entry[:, None] + symbols[span]
        mixer_indices = tables.first_situation[:, None] + contexts[span]
        cum_freqs[span], counts[span] = tables.edges.take(entries), tables.counts.take(
            entries
        )
        scale[span], weight1[span], weight2[span] = tables.mixtures.take(
            mixer_indices, axis=1
        )
        if end < symbols.shape[1]:
            tables.learn(symbols[span], contexts[span], outcomes[span])
    start = (
        scale * cum_freqs + weight1 * (pred1 < symbols) + weight2 * (pred2 < symbols)
    )
    return start, scale * counts + weight1 * hit1 + weight2 * hit2


class MixingModel:
    """Decoder-side models, advanced in lockstep so that each operation is vectorized over blocks.

    Each block has at most ``num_steps`` symbols. Decoded symbols are stored in the step-by-block
    matrix ``symbols``. Cache misses are much of the cost, so the tables use narrow dtypes, and a
    prediction is stored as its symbol's cumulative frequency (``edges``), which saves a lookup.
    """

    def __init__(self, alphabet_sizes: list[int], num_steps: int):
        num_blocks = len(alphabet_sizes)
        self._shares = _FrequencyTables(alphabet_sizes)
        self.symbols = np.empty((num_steps, num_blocks), np.uint16)
        self._situations = np.empty((num_steps + 1, num_blocks), np.uint8)
        dtype = np.uint16 if max(alphabet_sizes) + num_steps < 1 << 16 else np.int32
        # Interleave each symbol's cumulative frequency with its order-1 prediction.
        self._edges = np.zeros(2 * len(self._shares.counts), dtype)
        self._after_symbol, self._ends = self._edges[1:], self._edges[2:]
        self._after_pair = np.zeros(num_blocks * _PAIR_SLOTS, dtype)
        self._first_pair = np.arange(num_blocks) * _PAIR_SLOTS
        self._last = np.zeros(num_blocks, np.uint16)
        self._entry, self._pair = 2 * self._shares.first_entry, self._first_pair
        self._step = 0
        self._refreshes = _refreshes(num_steps)[1:-1]
        self._deal_tickets()
        self._predict(np.zeros(num_blocks, np.uint8))

    def advance(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each block's symbol whose interval contains ``target``; return start and size."""
        pred1, pred2 = self._guesses
        scale, weight1, weight2 = self._mixture
        self.symbols[self._step] = symbols = self._locate(target.astype(np.int32))
        entry = self._shares.first_entry + symbols
        entry += entry
        cum_freq = self._edges.take(entry)
        next_cum_freq = self._ends.take(entry)
        self._after_symbol[self._entry] = self._after_pair[self._pair] = cum_freq
        self._entry, self._pair = entry, self._first_pair + _pair_slot(
            self._last, symbols
        )
        self._last = symbols

        hit1, hit2 = pred1 == cum_freq, pred2 == cum_freq
        start = (
            scale * cum_freq
            + weight1 * (pred1 < cum_freq)
            + weight2 * (pred2 < cum_freq)
        )
        size = scale * (next_cum_freq - cum_freq) + weight1 * hit1 + weight2 * hit2
        self._step += 1
        self._predict(_prediction_outcome(hit1, hit2))
        return start, size

    def _locate(self, target: np.ndarray) -> np.ndarray:
        scale, weight1, weight2 = self._mixture
        start1 = scale * self._guesses[0]
        start2 = scale * self._guesses[1]
        # Each prediction's weight is inserted at its symbol's start. Subtracting the weight below
        # the target gives a position in the order-0 distribution, whichever prediction is lower.
        shifted_target = target - weight1
        position = np.minimum(
            np.maximum(np.minimum(target, start1), shifted_target), start2
        )
        np.maximum(position, np.minimum(target - weight2, start1), out=position)
        np.maximum(position, shifted_target - weight2, out=position)
        # Float64 division is exact in this range, and several times faster than integer division.
        slot = (position / scale).astype(np.int64)
        return self._ticket_holders.take(self._first_ticket + slot, mode="clip")

    def _predict(self, outcome: np.ndarray) -> None:
        self._guess()
        self._situations[self._step] = context = _mixer_context(outcome, *self._guesses)
        if self._step in self._refreshes:
            self._learn()
            self._guess()
        mixture = self._shares.mixtures.take(
            self._shares.first_situation + context, axis=1
        )
        self._mixture = mixture[0], mixture[1], mixture[2]

    def _guess(self) -> None:
        self._guesses = self._after_symbol.take(self._entry), self._after_pair.take(
            self._pair
        )

    def _learn(self) -> None:
        """Count steps since the last refresh and remap predictions to new cumulative frequencies."""
        tables = self._shares
        old_counts = self._shares.counts.copy()
        symbols = self.symbols[tables.seen : self._step].T
        contexts = self._situations[tables.seen : self._step + 1].T
        tables.learn(symbols, contexts[:, :-1], outcomes=contexts[:, 1:] // 2)
        old_to_new = np.repeat(tables.edges.astype(self._edges.dtype), old_counts)
        order1_tables = RaggedArray(
            self._after_symbol[::2], lengths_to_offsets(tables.entries)
        ).rows()
        order2_tables = self._after_pair.reshape(-1, _PAIR_SLOTS)
        for offset, *block_tables in zip(
            self._first_ticket, order1_tables, order2_tables, strict=True
        ):
            for predictions in block_tables:
                predictions[:] = old_to_new[offset:].take(predictions)
        self._deal_tickets()

    def _deal_tickets(self) -> None:
        tables = self._shares
        self._first_ticket = lengths_to_offsets(tables.tickets)[:-1]
        self._edges[::2] = tables.edges
        alphabet = np.arange(tables.entries.max(), dtype=np.uint16)
        symbols = np.concatenate(
            [alphabet[:count] for count in tables.entries.tolist()]
        )
        self._ticket_holders = np.repeat(symbols, tables.counts)


class _FrequencyTables:
    """Per-block symbol counts, with add-one smoothing, and mixing weights."""

    def __init__(self, alphabet_sizes: list[int]):
        # Each block has one entry per symbol, plus a sentinel that ends its cumulative frequencies.
        self.entries = np.array(alphabet_sizes) + 1
        offsets = lengths_to_offsets(self.entries)
        self.first_entry = offsets[:-1]
        self.counts = np.ones(offsets[-1], np.int32)
        self.counts[offsets[1:] - 1] = 0
        self.first_situation = np.arange(len(alphabet_sizes)) * _SITUATIONS
        self._outcomes = np.zeros(
            len(alphabet_sizes) * _SITUATIONS * _OUTCOMES, np.int32
        )
        self.seen = 0
        self._refresh()

    def learn(
        self, symbols: np.ndarray, contexts: np.ndarray, outcomes: np.ndarray
    ) -> None:
        """Update the counts and weights from new steps, given as block-by-step matrices."""
        _accumulate_counts(self.counts, self.first_entry, symbols)
        _accumulate_counts(
            self._outcomes,
            self.first_situation * _OUTCOMES,
            contexts * _OUTCOMES + outcomes,
        )
        self.seen += symbols.shape[1]
        self._refresh()

    def _refresh(self) -> None:
        self.tickets = self.entries - 1 + self.seen
        increments = np.roll(self.counts, 1)
        increments[self.first_entry[1:]] = -self.tickets[:-1]
        self.edges = np.cumsum(increments, out=increments)

        _, order1_only, order2_only, both = outcomes = self._outcomes.reshape(
            -1, _OUTCOMES
        ).T
        hit_scores = (
            32 * np.stack([order1_only, order2_only], dtype=np.int64) + 16 * both + 1
        )
        weights = (
            _MAX_CONTEXT_FREQUENCY * hit_scores // (32 * outcomes.sum(axis=0) + 32)
        )
        scale = (TOTAL_FREQUENCY - weights.sum(axis=0)) // np.repeat(
            self.tickets, _SITUATIONS
        )
        self.mixtures = np.vstack([scale, weights]).astype(np.int32, order="C")


def _accumulate_counts(
    counts: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> None:
    """Add the histogram of each row of ``values`` to ``counts``, starting at that row's offset."""
    for block in range(0, len(offsets), CACHED_BLOCKS):
        chunk = slice(block, block + CACHED_BLOCKS)
        base = offsets[block]
        histogram = np.bincount(
            (values[chunk] + (offsets[chunk, None] - base)).ravel("K")
        )
        counts[base : base + len(histogram)] += histogram


def _refreshes(num_steps: int) -> list[int]:
    """Return the steps before which frequencies and weights are refreshed, then ``num_steps``."""
    refresh_steps, step = [0], _FIRST_REFRESH
    while step < num_steps:
        refresh_steps.append(step)
        step *= _REFRESH_GROWTH
    return [*refresh_steps, num_steps]


def _last_successors(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """For each step, return the symbol that last followed the same context in its block, or 0."""
    num_blocks, num_steps = symbols.shape
    keys = contexts.astype(np.uint32) << 16 | np.arange(num_steps, dtype=np.uint32)
    keys.sort()
    order = (keys & 0xFFFF) + np.arange(num_blocks)[:, None] * num_steps
    keys >>= 16
    previous = _lag_one_step(symbols.take(order))
    previous[:, 1:] *= keys[:, 1:] == keys[:, :-1]
    successors = np.empty(symbols.size, np.uint16)
    successors[order.ravel()] = previous.ravel()
    return successors.reshape(symbols.shape)


def _lag_one_step(matrix: np.ndarray) -> np.ndarray:
    """Shift each row right by one step, padding with 0."""
    lagged = np.zeros_like(matrix)
    lagged[:, 1:] = matrix[:, :-1]
    return lagged


def _pair_slot(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (second_last * _PAIR_MULTIPLIER + last) & (_PAIR_SLOTS - 1)


def _prediction_outcome(hit1: np.ndarray, hit2: np.ndarray) -> np.ndarray:
    hit2_bit = hit2.view(np.uint8)
    return hit1.view(np.uint8) + hit2_bit + hit2_bit


def _mixer_context(
    outcome: np.ndarray, pred1: np.ndarray, pred2: np.ndarray
) -> np.ndarray:
    return outcome + outcome + (pred1 == pred2).view(np.uint8)
