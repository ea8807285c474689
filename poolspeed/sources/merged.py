"""Merge-on-read upserts for stored tables that are too large to rewrite on every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from poolspeed.sources.stored import StoredTable


class MergeOnReadTable:
    """A large keyed table whose upsert cost is proportional to the batch size.

    ``deduplicate`` reduces its input to one row per key, for example the latest. It must be
    commutative, associative and idempotent, so that late and replayed batches are safe. Each batch
    is appended as a delta and merged with the base data at read time. Once a partition has more
    than ``max_pending`` deltas, its most recent writes are compacted. Partition columns must be a
    subset of the key columns.
    """

    def __init__(
        self,
        table: StoredTable,
        key_cols: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        self.table = table
        self._keys = list(key_cols)
        self._resolve = deduplicate
        self._max_pending = max_pending

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch atomically."""
        self.table.append(self._for_writing(df), batch_id)
        self.table.rewrite_fragmented(self._max_pending + 1, self._for_writing)

    def compact(self) -> None:
        """Rewrite the table with exactly one row per key."""
        self.table.rewrite_fragmented(1, self._for_writing)

    def read(self, updates_df: DataFrame | None = None) -> DataFrame:
        """Return one row per key, optionally merging in ``updates_df`` without writing it."""
        writes = self.table.writes
        base_df = self.table.read_writes(writes[:1])
        if len(writes) <= 1 and updates_df is None:
            return base_df
        pending_df = self.table.read_writes(writes[1:])
        if updates_df is not None:
            pending_df = pending_df.unionByName(updates_df)
        changed_keys_df = pending_df.select(*self._keys).distinct()
        candidates_df = base_df.join(
            changed_keys_df, self._keys, "left_semi"
        ).unionByName(pending_df)
        return base_df.join(changed_keys_df, self._keys, "left_anti").unionByName(
            self._resolve(candidates_df)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which holds some or all of the key columns."""
        can_prune = self.table.partition_by and set(self.table.partition_by) <= set(
            keys_df.columns
        )
        stored_df = (
            self.table.read_partitions(keys_df) if can_prune else self.table.read()
        )
        return self._resolve(
            stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _for_writing(self, df: DataFrame) -> DataFrame:
        deduped_df = self._resolve(df)
        partition_by = self.table.partition_by
        return (
            deduped_df.hint("rebalance", *partition_by) if partition_by else deduped_df
        )
