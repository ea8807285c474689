"""Earliest-deadline-first Pfair scheduling, in windows of slots that can be computed independently.

The blocks still pending at the start of a window depend on all earlier slots, but only through
their *level minima*. A slot's level is the number of blocks released before it minus the number of
slots before it, and a minimum is a slot whose level is below every later one. Carrying the minima
across windows gives exactly the schedule of a single sequential run. All arithmetic is on integers.
"""

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

Level = tuple[int, int]


class ScheduledBlock(NamedTuple):
    """A source's ``turn``-th block, with its release time, deadline and assigned slot."""

    source_no: int
    turn: int
    release: int
    deadline: int
    slot: int
    selected: bool


def find_level_minima(levels: Iterable[Level]) -> list[Level]:
    """Return the suffix minima of (slot, level) pairs sorted by slot: at most one per source."""
    minima = []
    for slot, level in levels:
        while minima and minima[-1][1] >= level:
            minima.pop()
        if not minima or minima[-1][0] < slot:
            minima.append((slot, level))
    return minima


class PfairSchedule:
    """Schedule for sources with ``block_counts[i]`` blocks and weight ``quotas[i] / sum(quotas)``.

    Blocks are selected until a slot is idle or an exhausted source would lag by a whole block.
    """

    def __init__(self, quotas: list[int], block_counts: list[int]):
        self.quotas = quotas
        self.period = sum(quotas) or 1
        self.blocks = {
            source_no: count
            for source_no, count in enumerate(block_counts)
            if quotas[source_no]
        }
        exhaustion_deadlines = [
            self._deadline(source_no, count) for source_no, count in self.blocks.items()
        ]
        self._longest = min(exhaustion_deadlines, default=1) - 1
        self.horizon = max(exhaustion_deadlines, default=0)

    def window(self, index: int, size: int) -> tuple[int, int, list[Level]]:
        """Return the start, stop and level minima of a window releasing about ``size`` blocks."""
        start = self._slot_after(index * size)
        stop = self._slot_after((index + 1) * size)
        start_counts = self._released_before(start)
        stop_counts = self._released_before(stop)
        releases = sorted(
            self._release(source_no, turn)
            for source_no in self.blocks
            for turn in range(start_counts[source_no], stop_counts[source_no])
        )
        indexed_releases = enumerate([*releases, stop], sum(start_counts.values()))
        return (
            start,
            stop,
            find_level_minima((slot, count - slot) for count, slot in indexed_releases),
        )

    def turns(
        self, start: int, stop: int, minima: list[Level]
    ) -> Iterator[ScheduledBlock]:
        """Yield the blocks in slots ``[start, stop)``, given the level ``minima`` up to ``start``."""
        served = self._served_before(start, minima)
        release_queue = sorted(
            (self._release(source_no, turn), source_no, turn)
            for source_no, turn in served.items()
            if turn < self.blocks[source_no]
        )
        slot = start
        filled_slots = sum(served.values())
        ready_queue = []
        while slot < stop and (release_queue or ready_queue):
            while release_queue and release_queue[0][0] <= slot:
                release, source_no, turn = heapq.heappop(release_queue)
                heapq.heappush(
                    ready_queue,
                    (self._deadline(source_no, turn), source_no, turn, release),
                )
            if not ready_queue:
                slot = release_queue[0][0]
                continue
            deadline, source_no, turn, release = heapq.heappop(ready_queue)
            yield ScheduledBlock(
                source_no,
                turn,
                release,
                deadline,
                slot,
                filled_slots == slot < self._longest,
            )
            if turn + 1 < self.blocks[source_no]:
                heapq.heappush(
                    release_queue,
                    (self._release(source_no, turn + 1), source_no, turn + 1),
                )
            slot, filled_slots = slot + 1, filled_slots + 1

    def _release(self, source_no: int, turn: int) -> int:
        return turn * self.period // self.quotas[source_no]

    def _deadline(self, source_no: int, turn: int) -> int:
        return -(-(turn + 1) * self.period // self.quotas[source_no])

    def _released_before(self, slot: int) -> dict[int, int]:
        return {
            source_no: min(count, -(-slot * self.quotas[source_no] // self.period))
            for source_no, count in self.blocks.items()
        }

    def _slot_after(self, count: int) -> int:
        """Return the first slot before which ``count`` blocks are released, or else the horizon."""
        low, high = 0, self.horizon
        while low < high:
            middle = (low + high) // 2
            if sum(self._released_before(middle).values()) < count:
                low = middle + 1
            else:
                high = middle
        return low

    def _served_before(self, start: int, minima: list[Level]) -> dict[int, int]:
        """Return the number of blocks served per source in the slots before ``start``.

        Only blocks due after ``start`` can still be pending, and they have the lowest priority.
        Each minimum caps their number at the difference between its level and the lowest level.
        """
        served, pending = self._released_before(start), []
        latest_releases = [
            (self._release(source_no, count - 1), source_no)
            for source_no, count in served.items()
            if count
        ]
        latest_releases.sort(reverse=True)
        for slot, level in minima:
            while latest_releases and latest_releases[-1][0] < slot:
                _, source_no = latest_releases.pop()
                if (
                    deadline := self._deadline(source_no, served[source_no] - 1)
                ) > start:
                    heapq.heappush(pending, (deadline, source_no))
            while len(pending) > level - minima[0][1]:
                heapq.heappop(pending)
        for _, source_no in pending:
            served[source_no] -= 1
        return served
