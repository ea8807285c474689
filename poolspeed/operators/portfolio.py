"""Portfolio composition and refinancing exposure for the live pools on a tape."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.columns import explode_literals
from poolspeed.functions.roots import bisect_first_true
from poolspeed.functions.speeds import smm_to_cpr
from poolspeed.models import AgeDrivenModel, Behavioral, PoolBlock, RefiSCurve
from poolspeed.models.age_driven import SEASONED_AGE
from poolspeed.models.base import cpr_array_to_smm
from poolspeed.operators.blocks import Measure, measure_groups
from poolspeed.operators.tape import filter_live_pools

ALL_VALUES = -1


def stratify(model: AgeDrivenModel, pools: DataFrame) -> DataFrame:
    """Summarize the tape and next month's speed by term, half-point coupon band and seasoning.

    All subtotals are included, with rolled-up dimensions set to ``ALL_VALUES``.
    """
    dimensions = {
        "original_term": F.col("original_term"),
        "coupon_bp": (F.floor(F.col("wac") * 200) * 50).cast("int"),
        "seasoned": (F.col("age") >= SEASONED_AGE).cast("int"),
    }
    metrics = {
        "wac": F.col("wac"),
        "wala": F.col("age"),
        "smm": model.mean_smm(F.col("age"), 1),
    }
    balance = F.col("balance")
    # Pre-aggregate at the finest grain so the cube does not replicate the tape eight times.
    pre_aggregated = (
        filter_live_pools(pools)
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            F.count("*").alias("n_pools"),
            F.sum(balance).alias("balance"),
            *(F.sum(expr * balance).alias(name) for name, expr in metrics.items()),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.sum("n_pools").alias("n_pools"),
            F.sum(balance).alias("balance"),
            *((F.sum(name) / F.sum(balance)).alias(name) for name in metrics),
        )
        .fillna(ALL_VALUES, list(dimensions))
        .withColumn("cpr", smm_to_cpr("smm"))
    )


def compute_refi_exposure(
    pools: DataFrame, group: str, rates_bp: Sequence[int], threshold_bp: int
) -> DataFrame:
    """Compute the in-the-money pool count, balance and balance share per group and market rate.

    A pool is in the money when its coupon is at least ``threshold_bp`` above the market rate.
    """
    in_the_money = F.col("coupon_bp") - F.col("rate_bp") >= threshold_bp
    n_pools, balance = (
        F.sum(F.when(in_the_money, F.col(c)).otherwise(0)) for c in ("n", "owed")
    )
    return (
        filter_live_pools(pools)
        .groupBy(group, F.floor(F.col("wac") * 10_000 + 0.5).alias("coupon_bp"))
        .agg(F.count("*").alias("n"), F.sum("balance").alias("owed"))
        # Each group now has at most 10,001 rows; repartition here to avoid shuffling exploded rows.
        .repartition(group)
        .withColumn("rate_bp", explode_literals(rates_bp))
        .groupBy(group, "rate_bp")
        .agg(
            n_pools.alias("n_pools"),
            balance.alias("balance"),
            (balance / F.sum("owed")).alias("balance_share"),
        )
    )


def compute_speed_attribution(
    model: Behavioral, pools: DataFrame, scenarios: DataFrame, group: str, horizon: int
) -> DataFrame:
    """Decompose each group's balance-weighted monthly CPR into turnover + refinancing - burnout."""

    def compute_weighted_components(
        block: PoolBlock, rates: np.ndarray
    ) -> list[np.ndarray]:
        turnover, refinancing, burnout = model.components(block, rates)
        components = (
            turnover,
            refinancing,
            refinancing * (1.0 - burnout),
            np.ones(block.shape),
        )
        return [block["balance"] * component for component in components]

    component_cols = ["turnover_cpr", "refi_cpr", "burnout_cpr"]
    turnover, refinancing, burnout_cpr = map(F.col, component_cols)
    measure = Measure(
        compute_weighted_components, [*component_cols, "weight"], horizon, step="t"
    )
    return (
        measure_groups(filter_live_pools(pools), group, measure, scenarios)
        .withColumns({name: F.col(name) / F.col("weight") for name in component_cols})
        .withColumn("total_cpr", turnover + refinancing - burnout_cpr)
        .drop("weight")
    )


def solve_trigger_rates(
    model: RefiSCurve,
    pools: DataFrame,
    group: str,
    target_cpr: float,
    highest_rate: float,
) -> DataFrame:
    """Solve for the market rate in [0, highest_rate] at which each group prepays at ``target_cpr``.

    The rate is null if there is no solution. To avoid scanning the tape once per iteration, a
    single pass evaluates each group's speed at fixed Chebyshev nodes, and bisection runs on the
    interpolating polynomial. There are enough nodes to match the true curve to about 13 digits.
    """
    # The logistic's poles lie pi/steepness off the real axis, which sets the rate of convergence.
    convergence_rate = math.asinh(
        2.0 * math.pi / max(abs(model.steepness) * highest_rate, 1.0)
    )
    n_nodes = math.ceil(30.0 / convergence_rate) + 1
    nodes = highest_rate * (1.0 - np.cos(np.linspace(0.0, math.pi, n_nodes))) / 2.0
    target_smm = float(cpr_array_to_smm(target_cpr))

    def compute_excess_prepayment(block: PoolBlock, _: None) -> list[np.ndarray]:
        smm = model.smm_at(block["wac"] - nodes, block["age"] + 1.0)
        return [block["balance"] * (smm - target_smm), np.ones(block.shape)]

    @F.arrow_udf("double")
    def find_trigger_rate(curves: pa.Array) -> pa.Array:
        return _find_decreasing_root(
            nodes, curves.flatten().to_numpy().reshape(-1, n_nodes)
        )

    measure = Measure(
        compute_excess_prepayment, ["excess", "n_pools"], n_nodes, step="point"
    )
    curve = F.sort_array(F.collect_list(F.struct("point", "excess")))["excess"]
    return (
        measure_groups(filter_live_pools(pools), group, measure)
        .groupBy(group)
        .agg(F.max("n_pools").cast("bigint").alias("n_pools"), curve.alias("curve"))
        .select(group, "n_pools", find_trigger_rate("curve").alias("trigger_rate"))
    )


def _find_decreasing_root(nodes: np.ndarray, curves: np.ndarray) -> pa.Array:
    """Find the root of each decreasing curve sampled at Chebyshev nodes; null if not bracketed."""
    barycentric_weights = np.resize([1.0, -1.0], len(nodes))
    barycentric_weights[[0, -1]] /= 2.0

    def is_nonpositive(x: np.ndarray) -> np.ndarray:
        diffs = x[:, None] - nodes
        terms = barycentric_weights / np.where(diffs == 0.0, 1e-30, diffs)
        return (terms * curves).sum(axis=1) / terms.sum(axis=1) <= 0.0

    low, high = (np.full(len(curves), endpoint) for endpoint in nodes[[0, -1]])
    is_bracketed = (curves[:, 0] >= 0.0) & (curves[:, -1] <= 0.0)
    return pa.array(bisect_first_true(is_nonpositive, low, high), mask=~is_bracketed)
