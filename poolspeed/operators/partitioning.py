"""Repartitioning ahead of row expansion, and joins on skewed keys.

Spark sizes tasks by input bytes and does not account for one pool exploding into thousands of
monthly values. Shuffling the narrow input rows is far cheaper than shuffling the output, and
avoids further shuffles downstream.

Partition keys must be ids or other exact values. A floating-point sum can differ in its last digit
when a lost task is retried, which would send its row to a different partition.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TARGET_EXPANDED_BYTES_PER_TASK = 512 << 20
# Up to this expanded task size, repartitioning into smaller tasks is not worth the shuffle.
_MAX_EXPANDED_BYTES_PER_TASK = 8 << 30
_MAX_TASKS = 200_000
_UNKNOWN_SIZE_BYTES = 1 << 62
_ROWS_PER_SALT = 20_000
# Any key outside the top 256 has under 1/256 of the rows; adaptive execution splits it if needed.
_SALTED_KEYS = 256


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` from plan statistics, without running a job.

    Checkpoints and streaming micro-batches are excluded, as Spark can greatly overestimate them.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        int(source.stats().sizeInBytes())
        for source in sources
        if "Relation" in source.nodeName()
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def clamp_task_count(df: DataFrame, n_tasks: float) -> int:
    """Clamp ``n_tasks`` so that every core is used and Spark can still schedule the stage."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, min(math.ceil(n_tasks), _MAX_TASKS))


def task_count(df: DataFrame, growth: float) -> int:
    """Return the number of tasks needed if the work per row expands by a factor of ``growth``."""
    return clamp_task_count(
        df, estimate_input_bytes(df) * growth / _TARGET_EXPANDED_BYTES_PER_TASK
    )


def spread(df: DataFrame, growth: float, *keys: str) -> DataFrame:
    """Repartition evenly, by ``keys`` if given, unless ``df`` is streaming or has enough splits."""
    if df.isStreaming or _has_enough_input_splits(df, growth):
        return df
    # Repeating the keys does not change the grouping, but stops Spark from reusing an earlier
    # shuffle on them and then coalescing its partitions, which look small before expansion.
    return df.repartition(task_count(df, growth), *keys, *keys)


def repartition_by_group(
    df: DataFrame, growth: float, group: str, *keys: str
) -> DataFrame:
    """Range-partition ``df`` evenly, keeping each group's rows contiguous.

    Small groups stay in one task, where they are aggregated before any shuffle. Large groups are
    split by a hash of ``keys`` across a number of tasks proportional to their size.
    """
    partitioned = df.repartitionByRange(
        task_count(df, growth), group, F.xxhash64(*keys)
    )
    return partitioned.sortWithinPartitions(group)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per key.

    Spark broadcasts the summary if it is small. Otherwise adaptive execution splits the hot key
    across tasks, but only if the join itself shuffles both sides, so the summary is rebalanced to
    discard the partitioning left by its aggregation.
    """
    return df.join(summary.hint("rebalance"), key, how)


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per ``key``, salting the hot keys.

    ``count_col`` holds each key's row count. Rows of a hot key are hashed on ``salt_by`` into
    buckets of bounded size, and only hot keys have their summary row replicated per bucket. The
    summary is read twice, so it should be materialized or cheap to compute.
    """
    hot_keys = summary.where(F.col(count_col) > _ROWS_PER_SALT).orderBy(
        F.desc(count_col), key
    )
    n_salts = F.lit(1)
    if salt_counts := hot_keys.select(
        key, F.ceil(F.col(count_col) / _ROWS_PER_SALT)
    ).take(_SALTED_KEYS):
        n_salts_by_key = F.create_map(
            *(F.lit(value) for pair in salt_counts for value in pair)
        )
        n_salts = F.coalesce(F.try_element_at(n_salts_by_key, F.col(key)), n_salts)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), n_salts).cast("int"))
    replicated_summary = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_summary, [key, "salt"], how).drop("salt")


def _has_enough_input_splits(df: DataFrame, growth: float) -> bool:
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    n_splits = estimate_input_bytes(df) / split_bytes
    saturates_cores = n_splits >= 4 * spark.sparkContext.defaultParallelism
    return saturates_cores and (
        split_bytes * growth <= _MAX_EXPANDED_BYTES_PER_TASK or n_splits >= _MAX_TASKS
    )
