"""Value at risk by historical simulation, using past market rate changes as shocks."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.columns import double_array, floor_div
from poolspeed.functions.rules import is_fraction
from poolspeed.models import Model, PoolBlock, RefiSCurve
from poolspeed.operators.blocks import Measure, measure_groups
from poolspeed.operators.cashflows import compute_block_runoff
from poolspeed.operators.tape import filter_live_pools
from poolspeed.operators.valuation import discount_factors
from poolspeed.sources.tables import create_local_df

# Sentinel ID for the base case. Shocked paths are keyed by epoch day, which is never this low.
_NO_SHOCK_KEY = -(1 << 40)
# Minimum average occurrences per rate for a speed lookup table to justify its memory.
_USES_PER_RATE = 16
# A factor within exp(+/-300) is too moderate to offset another that has overflowed or underflowed.
_MAX_SAFE_EXPONENT = 300.0


def compute_rate_shocks(market_rates: DataFrame) -> DataFrame:
    """Compute the ``shock`` per ``shock_month`` as the rate change from the prior calendar month."""
    valid_rates = market_rates.where(is_fraction(F.col("mortgage_rate")))
    rate = F.col("mortgage_rate")
    prior_rates = valid_rates.select(F.add_months("report_month", 1), rate).toDF(
        "report_month", "earlier"
    )
    rate_changes = valid_rates.join(prior_rates, "report_month").select(
        "report_month", rate - F.col("earlier")
    )
    return rate_changes.toDF("shock_month", "shock")


def compute_shocked_values(
    model: Model,
    pools: DataFrame,
    group: str,
    rates: Sequence[float],
    shocks: DataFrame,
) -> DataFrame:
    """Compute each group's ``value`` under each shock, applied as a parallel shift to ``rates``.

    Shocks affect both prepayment speeds and discounting. The row with a null ``shock_month`` is
    the unshocked base case.
    """

    def present_value(block: PoolBlock, path: np.ndarray) -> list[np.ndarray]:
        return [
            block["balance"][:, 0]
            * (compute_block_runoff(model, block, path).cash @ discount_factors(path))
        ]

    base_case = create_local_df(
        pools.sparkSession, [(_NO_SHOCK_KEY, 0.0)], "scenario_id bigint, shock double"
    )
    all_shocks = base_case.union(shocks.select(F.unix_date("shock_month"), "shock"))
    shocked_path = F.transform(double_array(rates), lambda rate: rate + F.col("shock"))
    paths_factory = _RatePaths if type(model) is RefiSCurve else None
    value_fn = (
        partial(_value_by_backward_induction, model) if paths_factory else present_value
    )
    measure = Measure(
        value_fn, ["value"], len(rates), inputs=model.inputs, all_paths=paths_factory
    )
    scenarios = all_shocks.withColumn("mortgage_rate", shocked_path)
    scenario_id = F.col("scenario_id")
    shock_month = F.when(
        scenario_id != _NO_SHOCK_KEY, F.date_from_unix_date(scenario_id.cast("int"))
    )
    values = measure_groups(filter_live_pools(pools), group, measure, scenarios)
    return values.select(group, shock_month.alias("shock_month"), "value")


def value_at_risk(
    values: DataFrame, group: str, tail_denominator: int = 100
) -> DataFrame:
    """Compute VaR and expected shortfall per group from the output of ``compute_shocked_values``.

    These are the minimum and mean of the worst ``ceil(n_shocks / tail_denominator)`` losses. A
    group has one row per month of market history, which bounds the size of its window partition.
    """
    group_window = Window.partitionBy(group)
    shock_month = F.col("shock_month")
    group_stats = {
        "n_shocks": F.count(shock_month).over(group_window),
        "base_value": F.max(F.when(shock_month.isNull(), F.col("value"))).over(
            group_window
        ),
    }
    loss = F.col("base_value") - F.col("value")
    return (
        values.withColumns(group_stats)
        .where(shock_month.isNotNull())
        .withColumn("place", F.row_number().over(group_window.orderBy("value")))
        .where(
            F.col("place")
            <= floor_div(F.col("n_shocks") + tail_denominator - 1, tail_denominator)
        )
        .groupBy(group, *group_stats)
        .agg(
            F.min(loss).alias("value_at_risk"), F.avg(loss).alias("expected_shortfall")
        )
    )


class _RatePaths:
    """Precomputed rate path data shared by all pools, with paths and rates deduplicated."""

    def __init__(self, paths: np.ndarray):
        paths, self.path_of = np.unique(paths, axis=0, return_inverse=True)
        self.rates = np.unique(paths)
        self.rate_of = np.searchsorted(self.rates, paths.T)
        # Present value of one month's interest at 100% and at the market rate, by month and path.
        self.interest = np.empty((*self.rate_of.shape, 2))
        for path_index, path in enumerate(paths):
            unit_interest_pv = discount_factors(path) / 12.0
            self.interest[:, path_index] = np.column_stack(
                [unit_interest_pv, unit_interest_pv * path]
            )


def _value_by_backward_induction(
    curve: RefiSCurve, block: PoolBlock, paths: _RatePaths
) -> list[np.ndarray]:
    """Value each pool on each path by monthly backward induction, vectorized over pools and paths.

    Scheduled and prepaid principal are both worth par. A pool's premium over its balance is
    therefore this month's coupon minus interest at the market rate, plus next month's premium on
    the surviving fraction.
    """
    wac = block["wac"][:, 0]
    scheduled_factor = block.scheduled_factor.T
    loan_month = block.loan_month.T
    interest_weights = np.ascontiguousarray(
        np.stack([scheduled_factor * wac, -scheduled_factor], axis=1)
    )
    is_unseasoned = loan_month < curve.seasoning_months
    seasoned_survival_fn = _make_seasoned_survival_fn(curve, wac, paths)
    premium = np.zeros((paths.rate_of.shape[1], len(wac)))
    for t in np.flatnonzero(scheduled_factor[:-1].any(axis=1))[::-1]:
        survival = seasoned_survival_fn(paths.rate_of[t])
        if len(unseasoned_idx := is_unseasoned[t].nonzero()[0]):
            incentive = wac[unseasoned_idx, None] - paths.rates[paths.rate_of[t]]
            survival[:, unseasoned_idx] = (
                1.0 - curve.smm_at(incentive, loan_month[t, unseasoned_idx, None]).T
            )
        premium *= survival
        premium += paths.interest[t] @ interest_weights[t]
    return [block["balance"] * (1.0 + premium[paths.path_of].T)]


def _make_seasoned_survival_fn(
    curve: RefiSCurve, wac: np.ndarray, paths: _RatePaths
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function mapping indices into ``paths.rates`` to 1 - SMM, by rate and seasoned pool.

    The curve's exponential is the product of a per-rate factor and a per-pool factor. When rates
    repeat often, as quoted rates do, the results are precomputed into a lookup table.
    """
    rates = paths.rates[:, None]
    n_paths = paths.rate_of.shape[1]
    if abs(curve.steepness) * np.ptp(rates) > _MAX_SAFE_EXPONENT:
        return lambda rate_idx: 1.0 - curve.smm_at(wac - rates[rate_idx], np.inf)
    with np.errstate(over="ignore"):
        pool_exp = np.exp(-curve.steepness * (wac - rates[:1] - curve.midpoint))

    def compute_survival(rate_idx: np.ndarray | slice) -> np.ndarray:
        rate_exp = np.exp(curve.steepness * (rates[rate_idx] - rates[:1]))
        with np.errstate(all="ignore"):
            response = 1.0 / (1.0 + rate_exp.dot(pool_exp))
            cpr = curve.floor + (curve.ceiling - curve.floor) * response
            return np.exp(np.log(1.0 - cpr) * (1.0 / 12.0))

    if len(rates) * _USES_PER_RATE > paths.rate_of.size:
        return compute_survival
    lookup_table = np.empty((len(rates), len(wac)))
    for start in range(0, len(rates), n_paths):
        chunk = slice(start, start + n_paths)
        lookup_table[chunk] = compute_survival(chunk)
    return partial(lookup_table.take, axis=0)
