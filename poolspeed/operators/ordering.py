"""Skew-tolerant deduplication, range bucketing, order statistics and ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.columns import double_array
from poolspeed.operators.partitioning import task_count

_MAX_RANGE_BUCKETS = 4096


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    grouped = df.groupBy(*keys)
    if len(order_cols) == 1:
        # Plain columns, unlike a struct, let Spark use hash aggregation instead of sorting.
        latest_values = (
            F.max_by(name, order_cols[0]).alias(name) for name in value_cols
        )
        return grouped.agg(
            F.max(order_cols[0]).alias(order_cols[0]), *latest_values
        ).select(*df.columns)
    latest_df = grouped.agg(F.max(F.struct(*order_cols, *value_cols)).alias("winner"))
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def range_bucket_id(df: DataFrame, value: Column, slices: int | None = None) -> Column:
    """Return the id of the approximate quantile bucket containing ``value``; nulls map to 0.

    This limits a window partitioned by (key, bucket) to about one task's share of the rows.
    ``slices`` is the number of buckets, derived from the input size by default.
    """
    slices = slices or min(task_count(df, growth=4), _MAX_RANGE_BUCKETS)
    value = value.cast("double")
    probabilities = [i / slices for i in range(slices)]
    boundaries = df.select(
        F.percentile_approx(value, double_array(probabilities), 10 * slices)
    ).first()[0]
    boundaries = sorted(set(boundaries or []))

    def binary_search_step(position: Column, stride: Column) -> Column:
        reaches_boundary = (
            F.get(double_array(boundaries), position + stride - 1) <= value
        )
        return F.when(reaches_boundary, position + stride).otherwise(position)

    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    return F.aggregate(F.lit(strides), F.lit(0), binary_search_step)


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact k-th smallest ``value_col`` per key for each named, 1-based rank k.

    Rank expressions may reference ``n``, the key's row count; ``n`` and ``mean`` are also returned.
    A histogram locates the bucket containing each rank, and only those buckets are sorted.
    ``df`` is read three times, so it should be cheap or checkpointed. It must not contain nulls.
    """
    bucketed = df.select(
        *keys, value_col, range_bucket_id(df, F.col(value_col)).alias("slice")
    )
    key_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "slice")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("total"))
        .withColumns(
            {
                "n": F.sum("size").over(key_window),
                "mean": F.sum("total").over(key_window)
                / F.sum("size").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("slice"))
                - F.col("size"),
            }
        )
    )
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("size")),
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(value_col)
    rank_aggs = (
        F.min(F.when(F.col("up_to") >= k, F.col(value_col))).alias(name)
        for name, k in ranks.items()
    )
    return (
        bucketed.groupBy(*keys, "slice", value_col)
        .agg(F.count("*").alias("ties"))
        .join(histogram.where(contains_rank), [*keys, "slice"])
        .withColumn("up_to", F.col("below") + F.sum("ties").over(bucket_window))
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), F.max("mean").alias("mean"), *rank_aggs)
    )


def rank_descending(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add the global descending rank of ``value``. Ties share a rank and nulls get a null rank.

    ``df`` is read three times, so it should be cheap or checkpointed.
    """
    bucketed = df.withColumn("slice", range_bucket_id(df, -value))
    bucket_sizes = dict(bucketed.groupBy("slice").agg(F.count(value)).collect())
    offsets = [0]
    for bucket_id in range(max(bucket_sizes, default=0)):
        offsets.append(offsets[-1] + bucket_sizes.get(bucket_id, 0))
    local_rank = F.rank().over(
        Window.partitionBy("slice").orderBy(value.desc_nulls_last())
    )
    global_rank = (
        F.get(double_array(offsets), F.col("slice")).cast("bigint") + local_rank
    )
    return bucketed.withColumn(output_col, F.when(value.isNotNull(), global_rank)).drop(
        "slice"
    )
