"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Rows are first split into partitions. Under a uniform permutation, the row counts sent from each
partition to each shard follow a multivariate hypergeometric distribution. Sampling that matrix,
permuting within each partition, exchanging rows, and permuting within each shard therefore gives a
uniform permutation without a global sort (Gustedt, 2003). Every step, including the sampling, runs
in Spark SQL.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.llm.frames import (
    bound,
    number_by_slices,
    row_hash,
    prefix_sums,
    salted_hash,
    materialize,
    unwrap_row,
)
from poolspeed.operators.partitioning import clamp_task_count

_ROWS_PER_PARTITION = 1024
# The first draw holds all partition sizes in a single array; this limit caps it at 2 MB.
_MAX_SEARCH_STEPS = 18
_SEARCH_STEPS_PER_STAGE = 6
# Outcomes this far from the mean have a total probability below 1e-19.
_TAIL_DEVIATIONS, _TAIL_MARGIN = 10, 30


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Shard row counts differ by at most one, with the extra rows in the lowest-numbered shards. The
    result depends only on the rows and ``seed``, not on input partitioning or task retries: rows
    are partitioned by a hash of ``key``, salted for skewed keys, and permuted by a hash of the full
    row. ``rows`` is scanned four times, but only once in full if no key is skewed. Sampling the
    matrix is quadratic in ``shards``, which is practical up to a few thousand shards.

    Every row gets a unique position, including duplicates and rows with a null key or other null
    columns. Existing ``shard`` and ``slot`` columns are overwritten. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    num_rows = rows.count()
    depth = min((num_rows // _ROWS_PER_PARTITION).bit_length(), _MAX_SEARCH_STEPS)
    partitioned = rows.select(
        F.struct("*").alias("row"),
        F.pmod(salted_hash(rows, key, seed), F.lit(1 << depth)).alias("partition"),
        row_hash(rows, seed).alias("luck"),
    )
    quotas = [
        num_rows // shards + (shard < num_rows % shards) for shard in range(shards)
    ]
    partition_sizes = partitioned.groupBy("partition").count()
    matrix = materialize(
        communication_matrix(partition_sizes, depth, quotas, seed), "shard-matrix"
    )

    position = (
        F.row_number()
        .over(Window.partitionBy("partition").orderBy("luck"))
        .cast("bigint")
        - 1
    )
    permuted = partitioned.withColumn("place", position).join(
        _add_shard_end_offsets(matrix), "partition"
    )
    # Derive the row count of each destination from the matrix to avoid another scan of the input.
    all_positions = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.element_at("ends", -1) - 1)
    )
    placeholders = (
        _add_shard_end_offsets(matrix)
        .repartition("partition")
        .withColumn("place", all_positions)
    )

    route = partial(
        _route_to_shards, shards=shards, slices=-(-(1 << depth) // shards), seed=seed
    )
    sharded = number_by_slices(
        route(permuted), "shard", "luck", "slot", counted=route(placeholders)
    )
    return unwrap_row(sharded, "shard", "slot")


def write_shards(
    rows: DataFrame, output_dir: str, shards: int, key: str = "doc_id", seed: int = 0
) -> None:
    """Write :func:`assign_shards` output to a new directory.

    The Parquet files are partitioned by shard and sorted by slot.
    """
    sharded = assign_shards(rows, shards, key, seed)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def communication_matrix(
    partition_sizes: DataFrame, depth: int, quotas: list[int], seed: int
) -> DataFrame:
    """Return each non-empty ``partition`` with ``sent``, an array of its row counts per shard.

    ``partition_sizes`` has the row ``count`` of each of ``2 ** depth`` partitions, and ``quotas``
    has the row count of each shard. Partitions are bisected recursively, and one multivariate
    hypergeometric draw splits each group's quotas between its halves, which distributes the
    sampling across the cluster.
    """
    all_partitions = partition_sizes.sparkSession.range(1 << depth).toDF("partition")
    size_list = F.collect_list(
        F.struct("partition", F.coalesce("count", F.lit(0)).alias("count"))
    )
    groups = all_partitions.join(partition_sizes, "partition", "left").select(
        F.lit(1).cast("bigint").alias("node"),
        F.sort_array(size_list)["count"].alias("sizes"),
        F.lit(quotas).cast("array<bigint>").alias("sent"),
    )

    node = F.col("node")
    half = F.shiftright(F.size("sizes"), 1)
    lower = F.slice("sizes", 1, half)
    upper = F.slice("sizes", half + 1, half)
    lower_quotas = _sample_multivariate_hypergeometric(
        F.col("sent"), _array_sum(lower), F.xxhash64(F.lit(seed), node)
    )
    upper_quotas = F.zip_with("sent", "drawn", lambda quota, drawn: quota - drawn)
    children = F.array(
        F.struct(
            (2 * node).alias("node"), lower.alias("sizes"), F.col("drawn").alias("sent")
        ),
        F.struct(
            (2 * node + 1).alias("node"),
            upper.alias("sizes"),
            upper_quotas.alias("sent"),
        ),
    )
    for level in range(depth):
        if level and not level % _SEARCH_STEPS_PER_STAGE:
            groups = groups.repartition(
                clamp_task_count(groups, (1 << level) / 64), "node"
            )
        groups = groups.withColumn("drawn", lower_quotas).select(F.inline(children))
    leaves = groups.where(F.get("sizes", 0) > 0)
    return leaves.select((node - (1 << depth)).alias("partition"), "sent")


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from ``population`` without replacement.

    A single pass accumulates each outcome's log-probability from its ratio to the previous outcome
    and takes the argmax after adding Gumbel noise. This Gumbel-max trick gives an exact sample.
    """
    success_rate = successes / F.greatest(population, F.lit(1))
    radius = (
        _TAIL_DEVIATIONS * F.sqrt(draws * success_rate * (1 - success_rate))
        + _TAIL_MARGIN
    )
    failures_minus_draws = population - successes - draws
    min_k = F.greatest(
        F.lit(0), -failures_minus_draws, F.floor(draws * success_rate - radius)
    )
    max_k = F.least(draws, successes, F.ceil(draws * success_rate + radius))

    def make_state(log_prob: Column, best_score: Column, best_k: Column) -> Column:
        return F.struct(
            log_prob.alias("level"), best_score.alias("best"), best_k.alias("winner")
        )

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        score = acc["level"] - F.log(-F.log(uniform))
        ratio = (successes - k) / (k + 1) * (draws - k) / (failures_minus_draws + k + 1)
        next_log_prob = acc["level"] + F.log(ratio)
        return F.when(
            score > acc["best"], make_state(next_log_prob, score, k)
        ).otherwise(make_state(next_log_prob, acc["best"], acc["winner"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), min_k)
    return F.aggregate(F.sequence(min_k, max_k), initial_state, update_argmax)["winner"]


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items per category in ``draws``, given the category ``counts``."""

    def make_state(population: Column, draws_left: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("total"),
            draws_left.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(k: Column) -> Column:
            return make_state(
                acc["total"] - count, acc["wanted"] - k, F.array_append(acc["taken"], k)
            )

        category_seed = F.xxhash64(seed, F.size(acc["taken"]))
        return bound(
            sample_hypergeometric(count, acc["total"], acc["wanted"], category_seed),
            update_state,
        )

    initial_state = make_state(
        _array_sum(counts), draws, F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _add_shard_end_offsets(matrix: DataFrame) -> DataFrame:
    """Return the end offset of each shard's rows within each partition."""
    return matrix.select("partition", prefix_sums(F.col("sent")).alias("ends"))


def _route_to_shards(rows: DataFrame, shards: int, slices: int, seed: int) -> DataFrame:
    """Find each position's shard by binary search, then assign a random slice and sort key."""
    rows = rows.withColumn("shard", F.lit(0))
    shard = F.col("shard")
    for bit in reversed(range(shards.bit_length())):
        is_past_end = F.get("ends", shard + (1 << bit) - 1) <= F.col("place")
        rows = rows.withColumn(
            "shard", F.when(is_past_end, shard + (1 << bit)).otherwise(shard)
        )
    position_hash = F.xxhash64(F.lit(seed), "partition", "place")
    shuffle_cols = {
        "slice": F.pmod(position_hash, F.lit(slices)),
        "luck": F.struct(position_hash, "partition", "place"),
    }
    return rows.withColumns(shuffle_cols).drop("ends")
