"""Valuation of projected cash flows, and solvers for implied yields, spreads and speeds.

Only live pools are valued. Any balance remaining at the horizon is repaid in the final month.
Prices are per 100 of balance, rates compound monthly, and durations are in years.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.amortization import months_left
from poolspeed.functions.rules import is_fraction
from poolspeed.models import Model, PoolBlock, psa
from poolspeed.operators.blocks import Measure, measure_groups, compute_pool_measure
from poolspeed.operators.cashflows import compute_block_runoff
from poolspeed.operators.scenarios import build_scenario_cases, filter_usable_scenarios
from poolspeed.operators.tape import filter_live_pools
from poolspeed.sources.shared_folder import checkpoint_reliably

# Market prices outside this range are treated as data errors.
PRICE_RANGE = (50.0, 200.0)

# The monthly discount factor is at least 2 here, so any price in range implies a higher spread.
_MIN_SPREAD = -7.0
# Newton's method converges quadratically, so a step this small gives about 13 correct digits.
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100


def compute_average_life(
    pools: DataFrame, psa_ladder: Sequence[int], horizon: int
) -> DataFrame:
    """Compute each pool's weighted-average life at each PSA speed (100 is 1x)."""
    models = [psa(speed / 100) for speed in psa_ladder]

    def compute_block_lives(block: PoolBlock, _: None) -> list[np.ndarray]:
        # Principal stays in the opening balance until repaid, so the sum is the life in months.
        life_months = [
            compute_block_runoff(model, block, None).opening.sum(axis=1)
            for model in models
        ]
        return [np.column_stack(life_months) / 12.0]

    measure = Measure(compute_block_lives, ["average_life"], horizon, step="rung")
    return compute_pool_measure(filter_live_pools(pools), measure).select(
        "pool_id", _ladder_value(psa_ladder).alias("psa"), "average_life"
    )


def compute_price_and_duration(
    model: Model, pools: DataFrame, yields_bp: Sequence[int], horizon: int
) -> DataFrame:
    """Compute each pool's price and Macaulay duration at each yield, given in basis points."""
    months = np.arange(1.0, horizon + 1)[:, None]
    discount = (1.0 + np.array(yields_bp) / 120_000) ** -months

    def price_block(block: PoolBlock, _: None) -> list[np.ndarray]:
        cashflows = compute_block_runoff(model, block, None).cash
        pv = cashflows @ discount
        return [100.0 * pv, cashflows @ (discount * months) / (12.0 * pv)]

    measure = Measure(
        price_block, ["model_price", "duration"], horizon, "rung", model.inputs
    )
    return compute_pool_measure(filter_live_pools(pools), measure).select(
        "pool_id", _ladder_value(yields_bp).alias("yield_bp"), "model_price", "duration"
    )


def effective_duration(
    model: Model, pools: DataFrame, rates: Sequence[float], shift: float
) -> DataFrame:
    """Compute each pool's effective duration and convexity under a parallel rate shift.

    The shift applies to both prepayment speeds and discounting.
    """
    paths = [np.array(rates) + offset for offset in (0.0, -shift, shift)]

    def price_block(block: PoolBlock, _: None) -> list[np.ndarray]:
        return [
            100.0
            * compute_block_runoff(model, block, path).cash
            @ discount_factors(path)
            for path in paths
        ]

    columns = ["price_base", "price_down", "price_up"]
    base, down, up = map(F.col, columns)
    measure = Measure(price_block, columns, len(rates), inputs=model.inputs)
    return compute_pool_measure(filter_live_pools(pools), measure).withColumns(
        {
            "duration": (down - up) / (2.0 * shift * base),
            "convexity": (down + up - 2.0 * base) / (shift**2 * base),
        }
    )


def compute_strip_values(
    model: Model, pools: DataFrame, scenarios: DataFrame, group_col: str, horizon: int
) -> DataFrame:
    """Compute the present value of each group's interest and principal strips per scenario."""

    def value_block_strips(block: PoolBlock, rates: np.ndarray) -> list[np.ndarray]:
        runoff = compute_block_runoff(model, block, rates)
        balance = block["balance"][:, 0]
        strips = (runoff.interest, runoff.principal_with_balloon)
        return [
            *(balance * (strip @ discount_factors(rates)) for strip in strips),
            balance,
        ]

    columns = ["interest_value", "principal_value", "face"]
    interest, principal, face = map(F.col, columns)
    measure = Measure(value_block_strips, columns, horizon, inputs=model.inputs)
    usable_scenarios = filter_usable_scenarios(scenarios, horizon, is_fraction)
    return (
        measure_groups(filter_live_pools(pools), group_col, measure, usable_scenarios)
        .withColumn("model_price", 100.0 * (interest + principal) / face)
        .drop("face")
    )


def solve_yield_from_price(model: Model, pools: DataFrame, horizon: int) -> DataFrame:
    """Solve for the annual yield that discounts each priced pool's cash flows to its market price."""

    def solve_block(block: PoolBlock, _: None) -> list[np.ndarray]:
        cashflows = compute_block_runoff(model, block, None).cash
        return [
            _solve_spread(
                [cashflows], [np.zeros(horizon)], block["price"][:, 0] / 100.0
            )
        ]

    measure = Measure(
        solve_block, ["annual_yield"], horizon, inputs=[*model.inputs, "price"]
    )
    return compute_pool_measure(_filter_priced_pools(pools), measure)


def solve_equivalent_flat_cpr(
    model: Model, pools: DataFrame, horizon: int
) -> DataFrame:
    """Solve for the flat CPR that gives each pool the same average life as ``model``.

    The result is null for a pool with one month left, since every speed gives the same life.
    """

    def solve_block(block: PoolBlock, _: None) -> list[np.ndarray]:
        # Reuse the yield solver: a flat speed scales scheduled balances like a discount factor.
        scheduled = block.scheduled_factor[:, 1:-1]
        life = compute_block_runoff(model, block, None).opening[:, 1:].sum(axis=1)
        rate = np.zeros_like(life)
        rate[life > 0] = _solve_spread(
            [scheduled[life > 0]], [np.zeros(1)], life[life > 0]
        )
        return [1.0 - (1.0 + rate / 12.0) ** -12]

    tape = filter_live_pools(pools).withColumn("is_determined", months_left() > 1)
    measure = Measure(solve_block, ["flat_cpr"], horizon, inputs=model.inputs)
    return compute_pool_measure(
        tape, measure, keep=["pool_id", "is_determined"]
    ).select(
        "pool_id", F.when(F.col("is_determined"), F.col("flat_cpr")).alias("flat_cpr")
    )


def solve_option_adjusted_spread(
    model: Model, pools: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    """Solve for the spread at which each priced pool's mean present value equals its market price.

    If all rate paths fit in one task, each pool is solved in a single pass. Otherwise, each
    solver iteration runs as a Spark job over blocks of pools and paths.
    """
    tape = _filter_priced_pools(pools).select("pool_id", "price", *model.inputs)
    cases = build_scenario_cases(
        filter_usable_scenarios(scenarios, horizon, is_fraction), horizon
    )
    paths = [
        np.array(row.mortgage_rate) for row in cases.table.take(cases.block_size + 1)
    ]
    if len(paths) > cases.block_size:
        return _solve_spread_distributed(model, tape, cases.table, horizon)

    def solve_block(block: PoolBlock, _: None) -> list[np.ndarray]:
        cashflows = [compute_block_runoff(model, block, rates).cash for rates in paths]
        return [_solve_spread(cashflows, paths, block["price"][:, 0] / 100.0)]

    measure = Measure(solve_block, ["spread"], horizon, inputs=tape.columns)
    return compute_pool_measure(tape if paths else tape.limit(0), measure)


def _solve_spread_distributed(
    model: Model, tape: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    def value_block(block: PoolBlock, rates: np.ndarray) -> np.ndarray:
        return _present_value_and_sensitivity(
            compute_block_runoff(model, block, rates).cash, rates, block["spread"][:, 0]
        )

    measure = Measure(
        value_block, ["value", "fall"], horizon, inputs=[*model.inputs, "spread"]
    )
    pv, sensitivity = F.avg("value"), F.avg("fall")
    step = F.log(100.0 * pv / F.col("price")) * pv / sensitivity
    next_spread = F.greatest(F.col("spread") + F.col("step"), F.lit(_MIN_SPREAD))
    estimates = tape.withColumn("spread", F.lit(0.0))
    state_columns = estimates.columns
    for _ in range(_MAX_ITERATIONS):
        estimates = checkpoint_reliably(
            compute_pool_measure(estimates, measure, scenarios, keep=state_columns)
            .groupBy(*state_columns)
            .agg(step.alias("step"))
            .withColumn("spread", next_spread)
        )
        if estimates.where(F.abs("step") >= _CONVERGENCE_TOLERANCE).isEmpty():
            return estimates.select("pool_id", "spread")
    raise ArithmeticError(f"spreads did not converge in {_MAX_ITERATIONS} steps")


def _solve_spread(
    cashflows: Sequence[np.ndarray], paths: Sequence[np.ndarray], target_pv: np.ndarray
) -> np.ndarray:
    """Solve for the spread at which the mean present value equals ``target_pv``.

    Uses Newton's method on the log of the mean, which is convex and decreasing in the spread.
    """
    spread = np.zeros_like(target_pv)
    for _ in range(_MAX_ITERATIONS):
        pv, sensitivity = np.mean(
            [
                _present_value_and_sensitivity(*pair, spread)
                for pair in zip(cashflows, paths)
            ],
            axis=0,
        )
        step = np.log(pv / target_pv) * pv / sensitivity
        spread = np.maximum(spread + step, _MIN_SPREAD)
        if np.all(np.abs(step) < _CONVERGENCE_TOLERANCE):
            return spread
    raise ArithmeticError(f"spreads did not converge in {_MAX_ITERATIONS} steps")


def _present_value_and_sensitivity(
    cashflows: np.ndarray, rates: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each pool's present value at ``rates + spread`` and its sensitivity, -dPV/dspread."""
    monthly_discount = np.broadcast_to(
        12.0 / (12.0 + rates + spread[:, None]), cashflows.shape
    )
    discounted = cashflows * np.cumprod(monthly_discount, axis=1)
    sensitivity = (
        np.einsum("pt,pt->p", discounted, np.cumsum(monthly_discount, axis=1)) / 12.0
    )
    return np.array([discounted.sum(axis=1), sensitivity])


def discount_factors(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative discount factor at the end of each month."""
    return 1.0 / np.cumprod(1.0 + rates / 12.0)


def _filter_priced_pools(pools: DataFrame) -> DataFrame:
    return filter_live_pools(pools).where(F.col("price").between(*PRICE_RANGE))


def _ladder_value(ladder: Sequence[int]) -> Column:
    return F.lit(list(ladder))[F.col("rung")]
