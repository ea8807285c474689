"""Cross joins of rows with cases, where a case is a scenario, a configuration or a cohort.

The cases are counted first. If they fit within ``spark.poolspeed.inlineValues``, they are inlined
in the query plan as a literal, which avoids a join. Otherwise both sides are hashed into blocks,
and each pair of blocks (a tile) is a bounded unit of work for one task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from poolspeed.operators.partitioning import (
    repartition_by_group,
    join_summary,
    spread,
    clamp_task_count,
)

INLINE_VALUES_CONF_KEY = "spark.poolspeed.inlineValues"
TILE_KEY = ["row_block", "case_block"]

_DEFAULT_MAX_INLINE_VALUES = 1 << 17
_ROWS_PER_TILE = 1024


class Cases(NamedTuple):
    """A table of cases, each with a unique ``key`` and at most ``width`` numeric values."""

    table: DataFrame
    key: Sequence[str]
    width: int

    @property
    def block_size(self) -> int:
        """The maximum number of cases per task."""
        max_values = int(
            self.table.sparkSession.conf.get(
                INLINE_VALUES_CONF_KEY, str(_DEFAULT_MAX_INLINE_VALUES)
            )
        )
        return max(1, max_values // self.width)

    def as_json_if_few(self) -> list[str] | None:
        """Collect all cases as JSON strings, or return None if they exceed one block."""
        json_rows = self.table.select(F.to_json(F.struct("*"))).take(
            self.block_size + 1
        )
        return (
            [row[0] for row in json_rows] if len(json_rows) <= self.block_size else None
        )


def cross_join_cases(
    df: DataFrame,
    key: Sequence[str],
    cases: Cases,
    growth: float,
    group: str | None = None,
) -> DataFrame:
    """Cross join ``df`` with the cases, partitioned for ``growth`` rows of work per output row.

    Pass a ``group`` column of ``df`` if the results will be aggregated or stored by it, so that
    each task holds few groups. Columns of ``df`` that share a name with a case column are dropped.
    """
    df = df.drop(*cases.table.columns)
    group = None if group in cases.key or df.isStreaming else group
    inline_cases = cases.as_json_if_few()
    if inline_cases is None:
        tiled_rows, tiled_cases = partition_into_tiles(df, key, cases, group)
        return tiled_rows.join(tiled_cases.hint("merge"), TILE_KEY).drop(*TILE_KEY)
    cases_literal = F.from_json(
        F.lit(f"[{','.join(inline_cases)}]"), ArrayType(cases.table.schema)
    )
    growth *= len(inline_cases)
    if inline_cases:
        df = (
            repartition_by_group(df, growth, group, *key)
            if group
            else spread(df, growth, *key)
        )
    return df.select("*", F.inline(cases_literal))


def partition_into_tiles(
    df: DataFrame, key: Sequence[str], cases: Cases, group: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Co-partition ``df`` and the cases so that each row-case pair falls in exactly one tile.

    Each ``group`` spans as few blocks as its size allows. A streaming DataFrame cannot be counted,
    so each micro-batch is split into one block per core.
    """
    if df.isStreaming:
        num_row_blocks = df.sparkSession.sparkContext.defaultParallelism
    else:
        num_row_blocks = max(1, math.ceil(df.count() / _ROWS_PER_TILE))
    num_case_blocks = math.ceil(cases.table.count() / cases.block_size)
    num_partitions = clamp_task_count(df, num_row_blocks * num_case_blocks)
    blocked_rows = spread(
        _with_row_block(df, key, num_row_blocks, group), num_case_blocks
    )
    tiled_rows = blocked_rows.withColumn(
        "case_block", explode_block_ids(num_case_blocks)
    )
    tiled_cases = spread(cases.table, num_row_blocks).select(
        "*",
        explode_block_ids(num_row_blocks).alias("row_block"),
        assign_block(cases.key, num_case_blocks).alias("case_block"),
    )
    return tiled_rows.repartition(num_partitions, *TILE_KEY), tiled_cases.repartition(
        num_partitions, *TILE_KEY
    )


def assign_block(key: Sequence[str], num_blocks: int | Column) -> Column:
    """Hash the ``key`` columns to a block ID in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(*key), F.lit(num_blocks))


def explode_block_ids(num_blocks: int | Column) -> Column:
    """Return a generator that replicates a row for each block ID on the other side of a join."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("bigint") - 1))


def _with_row_block(
    df: DataFrame, key: Sequence[str], num_blocks: int, group: str | None
) -> DataFrame:
    if group is None:
        return df.withColumn("row_block", assign_block(key, num_blocks))
    hashed_rows = df.withColumn("home_block", assign_block([group], num_blocks))
    block_spans = hashed_rows.groupBy("home_block").agg(
        F.ceil(F.count("*") / _ROWS_PER_TILE).alias("span")
    )
    row_block = (
        F.col("home_block") + assign_block(key, block_spans["span"])
    ) % num_blocks
    blocked_rows = join_summary(hashed_rows, block_spans, "home_block").withColumn(
        "row_block", row_block
    )
    return blocked_rows.drop("home_block", block_spans["span"])
