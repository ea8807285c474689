"""Compute lifetime pool measures without exploding the input to one row per month.

A balance depends on all preceding months. In row form, that requires a sort and a window over
pools x scenarios x months. Instead, Spark partitions the pools, each task runs a vectorized numpy
function on one block at a time, and only that function's results become rows. Grouped results are
pre-aggregated per block, then per task, before the shuffle. Monthly results far outnumber the input
pools, so a group that fits in one task is fully aggregated there, without shuffling its results.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from poolspeed.models.base import LOAN_TERMS
from poolspeed.models.block import PoolBlock
from poolspeed.operators.partitioning import repartition_by_group, spread, task_count
from poolspeed.operators.scenarios import build_scenario_cases
from poolspeed.operators.sweep import TILE_KEY, cross_join_cases, partition_into_tiles

# Sized so that a block's matrices fit in one core's CPU cache.
_CELLS_PER_BLOCK = 1 << 14
# Approximate number of pool-months numpy processes in the time Spark takes to process one row.
_CELLS_PER_ROW = 20
# Groups above the pool threshold are split across tasks. Only the largest 4096 are split, since
# any other group holds less than 1/4096 of all pools.
_POOLS_PER_WHOLE_GROUP = 2048
_SHARED_GROUPS = 4096
# Grouping key types with the same equality semantics in Spark and Arrow.
_EXACT_TYPES = ("int", "bigint", "string")


@dataclass(frozen=True)
class Measure:
    """Specification of a per-pool computation.

    ``compute(block, rates)`` returns one array per name in ``columns``. Each array has one value
    per pool or, if ``step`` is set, one row of values per pool, with the zero-based index written
    to the column named by ``step``. A block contains the loan terms and any additional ``inputs``.

    A measure with ``all_paths`` has no ``step``. ``all_paths`` receives one row of rates per
    scenario and is called once for all blocks. Its result is passed to ``compute`` as ``rates``,
    and ``compute`` returns one value per pool and scenario.
    """

    compute: Callable[[PoolBlock, Any], Sequence[np.ndarray]]
    columns: Sequence[str]
    horizon: int
    step: str | None = None
    inputs: Sequence[str] = LOAN_TERMS
    all_paths: Callable[[np.ndarray], Any] | None = None


def iter_pool_blocks(
    batches: Iterable[pa.RecordBatch], horizon: int
) -> Iterator[PoolBlock]:
    """Split Arrow batches of pools into blocks of bounded size."""
    block_size = max(1, _CELLS_PER_BLOCK // horizon)
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            yield PoolBlock(batch.slice(start, block_size), horizon)


def compute_pool_measure(
    pools: DataFrame,
    measure: Measure,
    scenarios: DataFrame | None = None,
    keep: Sequence[str] = ("pool_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the measure per pool, and per valid scenario if given."""

    def partition_by_pool(df: DataFrame, fanout: float) -> DataFrame:
        return spread(df, fanout, "pool_id")

    return _run_measure_task(
        pools, _MeasureTask(measure, keep, summed=False), scenarios, partition_by_pool
    )


def measure_groups(
    pools: DataFrame,
    group_col: str,
    measure: Measure,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """Sum the measure over the pools in each group. Null keys form a single group."""

    def partition_groups(df: DataFrame, fanout: float) -> DataFrame:
        return repartition_by_group(df, fanout, group_col, "pool_id")

    def colocate_groups(df: DataFrame, fanout: float) -> DataFrame:
        return df.repartition(
            task_count(df, fanout), group_col, group_col
        ).sortWithinPartitions(group_col)

    def aggregate_across_tasks(df: DataFrame) -> DataFrame:
        partial_sums = _run_measure_task(df, task, scenarios, partition_groups)
        keys = [name for name in partial_sums.columns if name not in measure.columns]
        return partial_sums.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measure.columns)
        )

    task = _MeasureTask(measure, [group_col], summed=True)
    if not _can_aggregate_in_task(pools, group_col, measure, scenarios):
        return aggregate_across_tasks(pools)
    is_large = _large_group_condition(pools, group_col)
    small_groups = pools if is_large is None else pools.where(~is_large)
    totals = _run_measure_task(
        small_groups, replace(task, whole_groups=True), scenarios, colocate_groups
    )
    return (
        totals
        if is_large is None
        else aggregate_across_tasks(pools.where(is_large)).unionByName(totals)
    )


def _can_aggregate_in_task(
    pools: DataFrame, group_col: str, measure: Measure, scenarios: DataFrame | None
) -> bool:
    """Return whether full in-task aggregation is possible and avoids shuffling per-step rows."""
    if (
        not measure.step
        or pools.isStreaming
        or dict(pools.dtypes).get(group_col) not in _EXACT_TYPES
    ):
        return False
    if scenarios is None:
        return True
    return build_scenario_cases(scenarios, measure.horizon).as_json_if_few() is not None


def _large_group_condition(pools: DataFrame, group_col: str) -> Column | None:
    """Return a predicate for pools in groups too large for one task, or None if there are none."""
    key_hash = F.xxhash64(group_col)
    group_sizes = pools.groupBy(key_hash.alias("hashed")).count()
    large_groups = group_sizes.where(F.col("count") > _POOLS_PER_WHOLE_GROUP).orderBy(
        F.desc("count"), "hashed"
    )
    large_hashes = [row.hashed for row in large_groups.take(_SHARED_GROUPS)]
    return key_hash.isin(large_hashes) if large_hashes else None


@dataclass(frozen=True)
class _MeasureTask:
    """Executor-side evaluation of a measure."""

    measure: Measure
    keep: Sequence[str]
    summed: bool
    whole_groups: bool = False

    def run(
        self, batches: Iterable[pa.RecordBatch], scenarios: Sequence[dict] | None
    ) -> Iterator[pa.RecordBatch]:
        blocks = iter_pool_blocks(batches, self.measure.horizon)
        if self.measure.all_paths and scenarios:
            scenario_ids = [row["scenario_id"] for row in scenarios]
            prepared_rates = self.measure.all_paths(
                np.array([row["mortgage_rate"] for row in scenarios])
            )
            return (self._rows(block, scenario_ids, prepared_rates) for block in blocks)
        rate_paths = {None: None}
        if scenarios is not None:
            rate_paths = {
                row["scenario_id"]: np.array(row["mortgage_rate"]) for row in scenarios
            }
        results = (self._under_all(block, rate_paths) for block in blocks if rate_paths)
        return self._across_blocks(results) if self.whole_groups else results

    def run_paired(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scenario_id in pc.unique(batch["scenario_id"]):
                scenario_batch = batch.filter(
                    pc.equal(batch["scenario_id"], scenario_id)
                )
                yield from self.run(
                    [scenario_batch], scenario_batch.slice(0, 1).to_pylist()
                )

    def _under_all(self, block: PoolBlock, rate_paths: dict) -> pa.RecordBatch:
        return pa.concat_batches(
            [self._rows(block, *path) for path in rate_paths.items()]
        )

    def _across_blocks(
        self, partial_sums: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial sums sorted by group, since a group may span consecutive blocks."""
        group_col, pending = self.keep[0], None
        for sums in partial_sums:
            keys = sums[group_col]
            if pending is not None and pending[group_col][:1].equals(keys[:1]):
                is_first_group = pc.is_in(keys, keys[:1]).to_numpy(zero_copy_only=False)
                for name in self.measure.columns:
                    total = sums[name].to_numpy().copy()
                    total[is_first_group] += pending[name].to_numpy()
                    sums = sums.set_column(
                        sums.schema.get_field_index(name), name, pa.array(total)
                    )
            elif pending is not None:
                yield pending
            is_last_group = pc.is_in(keys, keys[-1:])
            pending = sums.filter(is_last_group)
            if len(pending) < len(sums):
                yield sums.filter(pc.invert(is_last_group))
        if pending is not None:
            yield pending

    def _rows(
        self, block: PoolBlock, scenario_id: int | list[int] | None, rates: Any
    ) -> pa.RecordBatch:
        values = [
            np.asarray(value, dtype=float)
            for value in self.measure.compute(block, rates)
        ]
        row_indices = np.arange(block.shape[0])
        if self.summed:
            run_ends = pc.run_end_encode(block.rows[self.keep[0]]).run_ends.to_numpy()
            row_indices = np.insert(run_ends[:-1], 0, 0)
            values = [np.add.reduceat(value, row_indices, axis=0) for value in values]
        n_steps = (
            values[0].shape[1] if self.measure.step or self.measure.all_paths else 1
        )
        columns = {
            name: block.rows[name].take(np.repeat(row_indices, n_steps))
            for name in self.keep
        }
        if scenario_id is not None:
            columns["scenario_id"] = np.full(
                values[0].shape, scenario_id, dtype=np.int64
            ).ravel()
        if self.measure.step:
            columns[self.measure.step] = np.tile(np.arange(n_steps), len(row_indices))
        columns |= {
            name: value.ravel() for name, value in zip(self.measure.columns, values)
        }
        return pa.record_batch(columns)


def _run_measure_task(
    pools: DataFrame,
    task: _MeasureTask,
    scenarios: DataFrame | None,
    partitioner: Callable[[DataFrame, float], DataFrame],
) -> DataFrame:
    measure = task.measure
    input_df = pools.select(
        *dict.fromkeys(["pool_id", *task.keep, *LOAN_TERMS, *measure.inputs])
    )
    index_cols = ["scenario_id"] * (scenarios is not None) + [measure.step] * bool(
        measure.step
    )
    schema = StructType(
        [StructField(name, input_df.schema[name].dataType) for name in task.keep]
        + [StructField(name, LongType()) for name in index_cols]
        + [StructField(name, DoubleType()) for name in measure.columns]
    )
    fanout = measure.horizon / _CELLS_PER_ROW
    if scenarios is None:
        return partitioner(input_df, fanout).mapInArrow(
            lambda batches: task.run(batches, None), schema
        )

    cases = build_scenario_cases(scenarios, measure.horizon)
    json_cases = cases.as_json_if_few()
    if json_cases is not None:
        paths = [json.loads(case) for case in json_cases]
        partitioned_df = partitioner(input_df, fanout * len(paths))
        return partitioned_df.mapInArrow(
            lambda batches: task.run(batches, paths), schema
        )

    if input_df.isStreaming:
        # Streaming DataFrames do not support cogroup, so cross join the scenarios onto the pools.
        return cross_join_cases(input_df, ["pool_id"], cases, fanout).mapInArrow(
            task.run_paired, schema
        )
    group_col = task.keep[0] if task.summed else None

    def run_tile(tile_pools: pa.Table, tile_paths: pa.Table) -> pa.Table:
        tile_pools = tile_pools.sort_by(group_col) if group_col else tile_pools
        results = list(task.run(tile_pools.to_batches(), tile_paths.to_pylist()))
        return (
            pa.Table.from_batches(results)
            if results
            else to_arrow_schema(schema).empty_table()
        )

    tiled_pools, tiled_paths = partition_into_tiles(
        input_df, ["pool_id"], cases, group_col
    )
    cogrouped = tiled_pools.groupBy(*TILE_KEY).cogroup(tiled_paths.groupBy(*TILE_KEY))
    return cogrouped.applyInArrow(run_tile, schema)
