"""Summarize pools as fixed cohorts, representative lines (rep lines) and peer clusters."""

import heapq
import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.amortization import months_left
from poolspeed.functions.columns import weighted_mean
from poolspeed.functions.speeds import RAMP_MONTHS
from poolspeed.models import FormulaModel, Model, PoolBlock
from poolspeed.operators.blocks import Measure, compute_pool_measure
from poolspeed.operators.cashflows import compute_block_runoff
from poolspeed.operators.ordering import compute_order_statistics
from poolspeed.operators.projection import expand_monthly_speeds
from poolspeed.operators.sweep import Cases, cross_join_cases
from poolspeed.operators.tape import filter_live_pools
from poolspeed.sources.shared_folder import checkpoint_reliably

CLUSTER_FEATURES = ("ramp_age", "wac", "months_left")

_GRID_CELL_KEY = ["coupon_cell", "age_cell", "term_cell"]
# Scheduled principal is negligible for loans with a longer remaining term than this.
_MAX_TERM_MONTHS = 60_000


def compute_survival_by_cohort(
    model: FormulaModel, pools: DataFrame, paths: DataFrame, horizon: int
) -> DataFrame:
    """Compute each cohort's mean and exact percentiles of survival (share not prepaid) over paths.

    Cohorts are defined by 25 bp coupon band and age in whole years, capped at 3. ``paths`` are
    scenarios that cover the horizon. They are the large side of the cross join here, so the
    cohorts are replicated to them.
    """
    cohort_keys = {
        "coupon_bp": F.floor(F.col("wac") * 400) * 25,
        "age_years": F.least(F.floor(F.col("age") / 12), F.lit(3)),
    }
    cohorts = (
        filter_live_pools(pools)
        .groupBy(
            *(value.cast("int").alias(name) for name, value in cohort_keys.items())
        )
        .agg(*(weighted_mean(name, "balance").alias(name) for name in ("wac", "age")))
    )
    cohort_paths = cross_join_cases(
        paths, ["scenario_id"], Cases(cohorts, list(cohort_keys), width=4), growth=1
    )
    survival = (
        expand_monthly_speeds(model, cohort_paths, horizon)
        .groupBy("scenario_id", *cohort_keys)
        .agg(F.product(1.0 - F.col("smm")).alias("survival"))
    )
    ranks = {
        f"p{percentile:02d}": F.ceil(F.col("n") * percentile / 100)
        for percentile in (5, 50, 95)
    }
    summary = compute_order_statistics(
        checkpoint_reliably(survival), list(cohort_keys), "survival", ranks
    )
    return summary.withColumnsRenamed({"n": "n_paths", "mean": "mean_survival"})


def assign_rep_lines(pools: DataFrame, max_lines: int) -> DataFrame:
    """Return the live pools, each with the ``line_id`` of its rep line.

    Spark aggregates the tape onto a fixed grid of coupon, age and remaining term, which has fewer
    than 500,000 cells regardless of tape size. The grid is then repeatedly bisected where the
    balance-weighted variance is highest, so lines are most granular where balance is concentrated.
    """
    # Axes are scaled so that one cell along any axis has a similar effect on a pool's runoff.
    coordinates = [
        F.log(F.col("wac") + 0.02) * 64,
        _ramp_age() / 3,
        F.log(_capped_remaining_term()) * 12,
    ]
    binned_pools = filter_live_pools(pools).withColumns(
        dict(zip(_GRID_CELL_KEY, map(F.floor, coordinates)))
    )
    grid = (
        binned_pools.groupBy(*_GRID_CELL_KEY)
        .agg(F.sum("balance").alias("balance"))
        .toArrow()
    )
    grid = grid.sort_by([(name, "ascending") for name in _GRID_CELL_KEY])
    points = np.column_stack([grid[name].to_numpy() for name in _GRID_CELL_KEY])
    line_ids = _split_by_variance(points, grid["balance"].to_numpy(), max_lines)
    line_lookup = pools.sparkSession.createDataFrame(
        grid.select(_GRID_CELL_KEY).append_column("line_id", pa.array(line_ids))
    )
    return binned_pools.join(F.broadcast(line_lookup), _GRID_CELL_KEY).drop(
        *_GRID_CELL_KEY
    )


def build_rep_line_tape(assigned_pools: DataFrame) -> DataFrame:
    """Aggregate pools into a rep line tape. Age is capped at 30 months, where speeds plateau."""
    age = F.round(weighted_mean(_ramp_age(), "balance")).cast("bigint")
    remaining_term = F.round(
        F.exp(weighted_mean(F.log(_capped_remaining_term()), "balance"))
    ).cast("bigint")
    return assigned_pools.groupBy(F.col("line_id").alias("pool_id")).agg(
        age.alias("age"),
        (age + remaining_term).alias("original_term"),
        F.sum("balance").alias("balance"),
        weighted_mean("wac", "balance").alias("wac"),
        F.count("*").alias("n_pools"),
    )


def project_yearly_balance(
    model: Model, rep_lines: DataFrame, scenarios: DataFrame, years: int
) -> DataFrame:
    """Project the total outstanding balance of a rep line tape per scenario and year (from 0)."""

    def compute_year_end_balances(
        block: PoolBlock, rates: np.ndarray
    ) -> list[np.ndarray]:
        return [
            block["balance"]
            * compute_block_runoff(model, block, rates).balance[:, ::12]
        ]

    measure = Measure(
        compute_year_end_balances, ["end_balance"], 12 * years, "year", model.inputs
    )
    return (
        compute_pool_measure(filter_live_pools(rep_lines), measure, scenarios)
        .groupBy("scenario_id", F.col("year").cast("int").alias("year_no"))
        .agg(F.count("*").alias("n_lines"), F.sum("end_balance").alias("end_balance"))
    )


def build_peer_clusters(
    pools: DataFrame, n_clusters: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster the live pools with k-means on their standardized ``CLUSTER_FEATURES``.

    Returns two DataFrames: each pool's cluster and distance from the centroid, and each cluster's
    size and feature means.
    """
    feature_exprs = [_ramp_age(), F.col("wac"), F.least(months_left(), F.lit(360))]
    features_df = filter_live_pools(pools).select(
        "pool_id",
        *(
            value.cast("double").alias(name)
            for name, value in zip(CLUSTER_FEATURES, feature_exprs)
        ),
    )
    feature_stats = features_df.select(
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in CLUSTER_FEATURES
        )
    ).first()
    scaled_features = F.array(
        *(
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                CLUSTER_FEATURES, feature_stats
            )
        )
    )
    assignments = features_df.withColumn("cluster_no", F.lit(0))
    if any(has_variance for _, _, has_variance in feature_stats):
        feature_vector = array_to_vector(scaled_features).alias("features")
        training_df = (
            features_df.groupBy(*CLUSTER_FEATURES)
            .count()
            .select(feature_vector, "count")
        )
        kmeans = KMeans(
            k=n_clusters,
            weightCol="count",
            predictionCol="cluster_no",
            maxIter=100,
            tol=0.02,
        )
        kmeans_model = kmeans.setSeed(seed).fit(checkpoint_reliably(training_df))
        assignments = kmeans_model.transform(features_df.select("*", feature_vector))

    clusters = checkpoint_reliably(
        assignments.groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_pools"),
            *(F.avg(name).alias(name) for name in CLUSTER_FEATURES),
        )
        .withColumn("center", scaled_features)
    )
    squared_diffs = (
        F.pow(scaled_features[i] - F.col("center")[i], 2)
        for i in range(len(CLUSTER_FEATURES))
    )
    joined_df = assignments.join(
        F.broadcast(clusters.select("cluster_no", "center")), "cluster_no"
    )
    return (
        joined_df.select(
            "pool_id", "cluster_no", F.sqrt(sum(squared_diffs)).alias("distance")
        ),
        clusters,
    )


def _ramp_age() -> Column:
    return F.least("age", F.lit(RAMP_MONTHS))


def _capped_remaining_term() -> Column:
    return F.least(months_left(), F.lit(_MAX_TERM_MONTHS))


def _split_by_variance(
    points: np.ndarray, weights: np.ndarray, max_groups: int
) -> np.ndarray:
    """Label distinct integer points by repeatedly bisecting the highest-variance group."""
    labels = np.zeros(len(points), dtype=np.int64)
    heap, tiebreaker = [], itertools.count()

    def push_split(indices: np.ndarray) -> None:
        if len(indices) > 1:
            group_points = points[indices]
            group_weights = weights[indices]
            centroid = np.average(group_points, axis=0, weights=group_weights)
            variance = np.where(
                np.ptp(group_points, axis=0) > 0,
                group_weights @ (group_points - centroid) ** 2,
                -1.0,
            )
            axis_values = group_points[:, variance.argmax()]
            above_split = axis_values > np.clip(
                centroid[variance.argmax()], axis_values.min(), axis_values.max() - 1
            )
            heapq.heappush(
                heap, (-variance.max(), next(tiebreaker), indices, above_split)
            )

    push_split(np.arange(len(points)))
    for new_label in range(1, min(max_groups, len(points))):
        _, _, indices, above_split = heapq.heappop(heap)
        labels[indices[above_split]] = new_label
        push_split(indices[above_split])
        push_split(indices[~above_split])
    return labels
