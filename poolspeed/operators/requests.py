"""Projection requests, each specifying a book, configuration, horizon and optional scenario."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.columns import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    explode_literals,
)
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    is_false_or_null,
    first_failure_reason,
)
from poolspeed.models import ConfiguredModel
from poolspeed.operators.configs import (
    MODEL_COLUMNS,
    config_rules,
    conform_configs,
    is_rate_driven,
)
from poolspeed.operators.partitioning import join_salted, join_summary
from poolspeed.operators.projection import expand_monthly_speeds
from poolspeed.operators.scenarios import months_covered
from poolspeed.operators.sweep import assign_block, explode_block_ids
from poolspeed.operators.tape import filter_valid_pools

REQUEST_STATUS_COLUMNS = ("request_id", "status", "status_code", "n_pools")

_TILE_KEY = ["book_id", "request_block", "pool_block"]
_REQUESTS_PER_TILE = 64
_POOLS_PER_TILE = 256
# Time bucket sizes for joining requests to updates: about 1 minute, 2 hours and 12 days.
_TIME_BUCKET_MICROS = [MICROS_PER_SECOND << bits for bits in (6, 13, 20)]


def validate_requests(
    requests: DataFrame, configs: DataFrame, scenarios: DataFrame, pools: DataFrame
) -> DataFrame:
    """Deduplicate requests and add each one's configuration and validation status.

    ``n_pools`` is the number of valid pools in the request's book. The scenario is only validated
    for rate-driven models.
    """
    pool_counts = (
        filter_valid_pools(pools, needs_scenario=True).groupBy("book_id").count()
    )
    model_configs = conform_configs(configs).select(
        *MODEL_COLUMNS,
        (~is_false_or_null(all_rules_pass(config_rules()))).alias("is_valid_config"),
    )
    scenario_coverage = scenarios.select(
        "scenario_id", months_covered().alias("months_covered")
    )
    is_valid = F.col("is_valid_config")
    horizon = F.col("horizon")
    path_length = F.col("months_covered")
    rules = [
        ValidationRule(
            status.NULL_ARGUMENT, F.col("book_id").isNotNull() & is_valid.isNotNull()
        ),
        ValidationRule(
            status.INVALID_ARGUMENT, is_valid & (horizon >= 1) & (F.col("n_pools") > 0)
        ),
        ValidationRule(status.UNSUPPORTED, ~is_rate_driven() | path_length.isNotNull()),
        ValidationRule(status.SHORT_PATH, ~is_rate_driven() | (path_length >= horizon)),
    ]
    status_codes = F.map_from_arrays(
        F.lit(list(status.CODES)), F.lit(list(status.CODES.values()))
    )
    return (
        join_summary(
            requests.dropDuplicates(["request_id"]), pool_counts, "book_id", "left"
        )
        .join(model_configs, "config_id", "left")
        .join(scenario_coverage, "scenario_id", "left")
        .withColumn("n_pools", F.coalesce("count", F.lit(0)))
        .withColumn("status", F.coalesce(first_failure_reason(rules), F.lit(status.OK)))
        .withColumn("status_code", status_codes[F.col("status")])
        .select(
            *REQUEST_STATUS_COLUMNS, "book_id", "scenario_id", "horizon", *MODEL_COLUMNS
        )
    )


def project_requests(
    valid_requests: DataFrame,
    scenarios: DataFrame,
    pools: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Project monthly speeds, with lineage columns, for requests that passed ``validate_requests``.

    Each book's requests and pools are hashed into blocks, so a book with many pools or requests is
    split into tiles of bounded size, distributed over ``num_partitions`` partitions. The joins
    that attach the per-book block counts are salted to handle the same skew.
    """
    book_stats = valid_requests.groupBy("book_id").agg(
        F.count("*").alias("book_requests"),
        F.max("n_pools").alias("book_pools"),
        F.ceil(F.count("*") / _REQUESTS_PER_TILE).alias("request_blocks"),
        F.ceil(F.max("n_pools") / _POOLS_PER_TILE).alias("pool_blocks"),
    )
    tiled_requests = (
        join_salted(
            valid_requests,
            book_stats,
            "book_id",
            "book_requests",
            F.col("request_id"),
            "inner",
        )
        .withColumn("scenario_id", F.when(is_rate_driven(), F.col("scenario_id")))
        .join(scenarios.select("scenario_id", "mortgage_rate"), "scenario_id", "left")
        .withColumn("mortgage_rate", F.slice("mortgage_rate", 1, F.col("horizon")))
        .withColumn(
            "request_block", assign_block(["request_id"], F.col("request_blocks"))
        )
        .withColumn("pool_block", explode_block_ids(F.col("pool_blocks")))
    )
    valid_pools = filter_valid_pools(pools, needs_scenario=True).select(
        "book_id", "pool_id", "age", "wac"
    )
    tiled_pools = (
        join_salted(
            valid_pools, book_stats, "book_id", "book_pools", F.col("pool_id"), "inner"
        )
        .withColumn("pool_block", assign_block(["pool_id"], F.col("pool_blocks")))
        .withColumn("request_block", explode_block_ids(F.col("request_blocks")))
        .select(*_TILE_KEY, "pool_id", "age", "wac")
    )
    request_pool_pairs = tiled_requests.repartition(num_partitions, *_TILE_KEY).join(
        tiled_pools.repartition(num_partitions, *_TILE_KEY).hint("merge"), _TILE_KEY
    )
    return expand_monthly_speeds(
        ConfiguredModel(), request_pool_pairs, F.col("horizon")
    ).select(
        "request_id", "pool_id", "config_id", "model_version", "scenario_id", "t", "smm"
    )


def summarize_runs(speeds: DataFrame) -> DataFrame:
    """Return the lineage columns, month count, mean SMM and last SMM per request and pool."""
    return speeds.groupBy("request_id", "pool_id", "model_version", "scenario_id").agg(
        F.count("*").alias("n_months"),
        F.avg("smm").alias("mean_smm"),
        F.max_by("smm", "t").alias("last_smm"),
    )


def stale_requests(
    requests: DataFrame, updates: DataFrame, within_hours: int, salts: int = 8
) -> DataFrame:
    """Find requests made after an update to their book took effect but before it was received.

    The update must be received within ``within_hours`` of the request. Supports both batch and
    streaming DataFrames. This is a bucketed range join: each update is assigned to the one or two
    time buckets that cover its stale interval, using the smallest bucket size that fits, and each
    request to one bucket of every size. The join cost is therefore proportional to the number of
    output pairs, even within a single very large book.

    The largest buckets hold most of the pairs, and a streaming join cannot split a hot key
    automatically. Updates in those buckets are therefore hashed across ``salts`` salt values, and
    requests are replicated for each value.
    """
    if salts < 1:
        raise ValueError(f"salts must be at least 1, got {salts}")
    num_salts = F.when(
        F.col("cell_length") == _TIME_BUCKET_MICROS[-1], salts
    ).otherwise(1)
    received_at = F.unix_micros("received_at")
    requested_at = F.unix_micros("requested_at")
    bucket_size = F.col("cell_length")
    stale_from = F.col("blind_from")
    bucketed_requests = (
        requests.where(F.col("book_id").isNotNull())
        .select("request_id", "book_id", "requested_at")
        .dropDuplicates(["request_id"])
        .withColumn("cell_length", explode_literals(_TIME_BUCKET_MICROS))
        .withColumn("cell", floor_div(requested_at, bucket_size))
        .withColumn("salt", explode_block_ids(num_salts))
    )
    bucket_ids = F.sequence(
        floor_div(stale_from, bucket_size), floor_div(received_at - 1, bucket_size)
    )
    lookback_start = received_at - within_hours * MICROS_PER_HOUR
    bucketed_updates = (
        updates.withColumn(
            "blind_from", F.greatest(F.unix_micros("changed_at"), lookback_start)
        )
        .where(F.col("book_id").isNotNull() & (stale_from < received_at))
        .select("update_id", "book_id", "pool_id", "received_at", "blind_from")
        .dropDuplicates(["update_id"])
        .withColumn("cell_length", _smallest_covering_bucket(received_at - stale_from))
        .withColumn("cell", F.explode(bucket_ids))
        .withColumn("salt", assign_block(["update_id"], num_salts))
    )
    return (
        bucketed_requests.join(
            bucketed_updates, ["book_id", "cell_length", "cell", "salt"]
        )
        .where((stale_from <= requested_at) & (requested_at < received_at))
        .select("request_id", "update_id", "book_id", "pool_id", "received_at")
    )


def _smallest_covering_bucket(duration_micros: Column) -> Column:
    candidate_sizes = (
        F.when(duration_micros <= size, size) for size in _TIME_BUCKET_MICROS
    )
    return F.coalesce(*candidate_sizes, F.lit(_TIME_BUCKET_MICROS[-1]))
