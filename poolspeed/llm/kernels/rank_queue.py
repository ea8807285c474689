"""Byte-pair encoding (BPE) merges driven by a bucket queue over merge ranks."""

from collections.abc import Mapping
from heapq import heappop, heappush


class RankQueue:
    """Priority queue of positions with one bucket per rank, ordered by rank and then position.

    A three-level bitmap tracks the non-empty buckets: 64-bit leaf words mark buckets, branch words
    mark non-zero leaves, and the root marks non-zero branches. Finding the lowest rank takes three
    find-first-set operations regardless of queue size.
    """

    __slots__ = ("_buckets", "_leaves", "_branches", "_root")

    def __init__(self, num_ranks: int):
        self._buckets = [[] for _ in range(num_ranks)]
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Add ``position`` to the bucket for ``rank``."""
        bucket = self._buckets[rank]
        if not bucket:
            leaf = rank >> 6
            if not self._leaves[leaf]:
                self._branches[leaf >> 6] |= 1 << (leaf & 63)
                self._root |= 1 << (leaf >> 6)
            self._leaves[leaf] |= 1 << (rank & 63)
        heappush(bucket, position)

    def drain(self):
        """Yield ``(rank, position)`` until empty, including entries pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = branch << 6 | (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            lowest_bit = leaf_bits & -leaf_bits
            rank = leaf << 6 | lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf] = leaf_bits ^ lowest_bit
                if leaf_bits == lowest_bit:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        self._root = root & (root - 1)
            yield rank, position


class PairMerger:
    """Encodes a pre-token by repeatedly merging its lowest-ranked, leftmost pair.

    Tokens form a doubly linked list over byte positions, so a merge only updates its two
    neighbours and the running time is roughly linear in the length of the pre-token.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._rank_of = ranks.get
        self._queue = RankQueue(max(ranks.values()) + 1)

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids for one pre-token."""
        get_rank, push = self._rank_of, self._queue.push
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        size = len(piece)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # Rank of the pair currently starting at each position. A queue entry with a different rank
        # is stale: one of its tokens has since been merged into another.
        pair_ranks = [None] * size
        for start in range(size - 1):
            pair_ranks[start] = rank = get_rank(piece[start : start + 2])
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue
            right_start = next_pos[start]
            next_pos[start] = end = next_pos[right_start]
            prev_pos[end] = start
            pair_ranks[right_start] = pair_ranks[start] = None
            if end < size:
                pair_ranks[start] = right_rank = get_rank(piece[start : next_pos[end]])
                if right_rank is not None:
                    push(right_rank, start)
            if start:
                prev_start = prev_pos[start]
                pair_ranks[prev_start] = left_rank = get_rank(piece[prev_start:end])
                if left_rank is not None:
                    push(left_rank, prev_start)

        ids, start = [], 0
        while start < size:
            end = next_pos[start]
            ids.append(get_rank(piece[start:end]))
            start = end
        return ids
