"""Fit the S-curve to servicer reports, optionally with seasoning, burnout and seasonality.

The loss surface has local minima, so fitting takes two stages regardless of the input size. Spark
first aggregates the reports into a bounded number of grid cells, which makes a multi-start search
cheap. The best candidates are then refined together in passes over the full dataset, which also
gives the exact error.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.calibration.least_squares import (
    minimize,
    make_distributed_evaluator,
    search,
)
from poolspeed.functions.columns import clip_upper, clip, weighted_mean
from poolspeed.models import Behavioral, RefiSCurve
from poolspeed.models.base import cpr_array_to_smm
from poolspeed.models.rate_driven import logistic, seasoning_ramp
from poolspeed.operators.observed import aggregate_reports
from poolspeed.operators.partitioning import task_count
from poolspeed.operators.reports import cumulative_prior_incentive

# Bounds in parameter vector order; twelve month weights follow. The floor is fitted as a fraction
# of the ceiling, which guarantees floor <= ceiling. The month weights multiply the ceiling and are
# rescaled only if they push its mean above 1, so each month can vary independently.
_PARAM_RANGES = {
    "floor_share": (0.0, 1.0),
    "ceiling": (0.0, 1.0),
    "midpoint": (-0.05, 0.05),
    "steepness": (0.0, 2000.0),
    "seasoning_months": (1.0, 60.0),
    "beta": (0.0, 50.0),
}
_BOUNDS = np.array([*_PARAM_RANGES.values(), *[(1e-6, 12.0)] * 12]).T
_CURVE_ONLY, _EVERYTHING = 4, 18

_NUM_STARTS = 128
_TOLERANCE = 1e-5
# Given enough data, the search uses between 50% and 100% of this many cells.
_MAX_SEARCH_CELLS = 4096
# Maximum number of minima to refine, and their maximum error relative to the best one.
_FINALISTS, _FINALIST_MARGIN = 4, 1.05
_GROUP_COLUMNS = ("loan_month", "incentive", "passed_up")


class FitResult(NamedTuple):
    """A fitted model with its exposure-weighted mean squared error over ``n_reports``."""

    model: RefiSCurve | Behavioral
    n_reports: int
    mse: float


def fit_scurve(reports_df: DataFrame, seasoning_months: float) -> FitResult | None:
    """Fit floor, ceiling, midpoint and steepness to reports with rates; return None if empty."""
    observations_df = aggregate_reports(
        reports_df, capped_loan_month(seasoning_months), "incentive"
    )
    return fit_aggregated_scurve(observations_df, seasoning_months)


def capped_loan_month(seasoning_months: float) -> Column:
    """Cap ``loan_month`` at the seasoning period, after which it no longer affects the curve."""
    return clip_upper(F.col("loan_month"), max(seasoning_months, 1.0)).alias(
        "loan_month"
    )


def fit_aggregated_scurve(
    observations_df: DataFrame, seasoning_months: float
) -> FitResult | None:
    """Like ``fit_scurve``, for reports already aggregated by ``loan_month`` and ``incentive``."""
    with_defaults_df = observations_df.withColumns(
        {"passed_up": F.lit(0.0), "calendar": F.lit(0)}
    )
    fit = _fit_parameters(with_defaults_df, seasoning_months, _CURVE_ONLY)
    return fit and fit._replace(model=fit.model.curve)


def fit_behavioral(reports_df: DataFrame) -> FitResult | None:
    """Jointly fit all behavioral model parameters; return None if there are no reports."""
    observations_df = reports_df.withColumns(
        {
            "passed_up": cumulative_prior_incentive(),
            "calendar": F.month("report_month") - 1,
            "n_reports": F.lit(1),
            "scatter": F.lit(0.0),
        }
    )
    return _fit_parameters(observations_df, 30.0, _EVERYTHING)


def _fit_parameters(
    observations_df: DataFrame, seasoning_months: float, n_free: int
) -> FitResult | None:
    """Fit the first ``n_free`` parameters and hold the rest at their neutral defaults."""
    defaults = np.array([0.05, 0.45, 0.0, 0.0, seasoning_months, 0.0, *[1.0] * 12])

    def pad_with_defaults(free_params: np.ndarray) -> np.ndarray:
        return np.concatenate([free_params, defaults[len(free_params) :]])

    def compute_gram(free_params: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        return _compute_gram_matrix(
            pad_with_defaults(free_params), len(free_params), batch
        )

    required_columns = [*_GROUP_COLUMNS, "calendar", "exposure", "smm"]
    num_partitions = task_count(observations_df, growth=4)
    cached_df = (
        observations_df.select(*required_columns, "n_reports", "scatter")
        .coalesce(num_partitions)
        .persist()
    )
    try:
        grid = _aggregate_to_grid(cached_df)
        n_reports, exposure, within_group_sse = (
            grid[name].to_numpy().sum() for name in ("n_reports", "exposure", "scatter")
        )
        if not n_reports:
            return None
        bounds = _BOUNDS[:, :n_free]
        draw_starts = partial(_sample_initial_points, n_free)
        minima = search(
            cached_df.sparkSession,
            compute_gram,
            _coarsen_grid(grid),
            draw_starts,
            bounds,
            _TOLERANCE,
        )
        max_error = _FINALIST_MARGIN * minima[0].squared_error
        candidates = [
            minimum.parameters
            for minimum in minima[:_FINALISTS]
            if minimum.squared_error <= max_error
        ]
        best = minimize(
            make_distributed_evaluator(
                compute_gram, cached_df.select(*required_columns)
            ),
            candidates,
            bounds,
            _TOLERANCE,
        )
    finally:
        cached_df.unpersist()
    mse = (best.squared_error + within_group_sse) / exposure
    return FitResult(
        _model(pad_with_defaults(best.parameters)), int(n_reports), float(mse)
    )


def _aggregate_to_grid(observations_df: DataFrame) -> pa.Table:
    """Aggregate into at most 12 calendar month x 21 age x 161 incentive x 13 burnout bins."""
    scaled_features = (
        clip_upper(F.col("loan_month"), 60.0) / 3,
        clip(F.col("incentive"), -0.08, 0.08) * 1000,
        clip_upper(F.sqrt("passed_up"), 1.2) * 10,
    )
    bins = [
        F.floor(scaled).alias(f"{name}_step")
        for name, scaled in zip(_GROUP_COLUMNS, scaled_features, strict=True)
    ]
    means = [
        weighted_mean(name, "exposure").alias(name) for name in (*_GROUP_COLUMNS, "smm")
    ]
    sums = [F.sum(name).alias(name) for name in ("exposure", "n_reports", "scatter")]
    grid = observations_df.groupBy("calendar", *bins).agg(*means, *sums).toArrow()
    return grid.sort_by([(name, "ascending") for name in grid.column_names])


def _coarsen_grid(grid: pa.Table) -> pa.RecordBatch:
    """Reduce the grid to at most ``_MAX_SEARCH_CELLS`` cells, finest where exposure is highest.

    Each calendar month starts as one cell. Every cell is then repeatedly split at the weighted mean
    of its highest-variance feature, until the limit could be exceeded or no cell can be split.
    """
    bins = np.column_stack([grid[f"{name}_step"] for name in _GROUP_COLUMNS])
    exposure = grid["exposure"].to_numpy()
    _, first_rows, cell_ids = np.unique(
        grid["calendar"], return_index=True, return_inverse=True
    )

    def mean_by_cell(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_ids, exposure * values) / np.bincount(
            cell_ids, exposure
        )

    prev_cell_count = 0
    while prev_cell_count < len(first_rows) <= _MAX_SEARCH_CELLS // 2:
        prev_cell_count = len(first_rows)
        deviations = (
            bins
            - np.column_stack([mean_by_cell(feature) for feature in bins.T])[cell_ids]
        )
        split_axis = np.argmax(
            [mean_by_cell(feature**2) for feature in deviations.T], axis=0
        )
        above_mean = deviations[np.arange(len(cell_ids)), split_axis[cell_ids]] > 0
        _, first_rows, cell_ids = np.unique(
            2 * cell_ids + above_mean, return_index=True, return_inverse=True
        )
    means = {
        name: mean_by_cell(grid[name].to_numpy()) for name in (*_GROUP_COLUMNS, "smm")
    }
    calendar_month = grid["calendar"].to_numpy()[first_rows]
    return pa.record_batch(
        {
            **means,
            "calendar": calendar_month,
            "exposure": np.bincount(cell_ids, exposure),
        }
    )


def _sample_initial_points(n_free: int, chance: np.random.Generator) -> np.ndarray:
    """Sample points within the bounds, favoring central midpoints and low seasoning and burnout."""
    unit_samples = chance.random((_NUM_STARTS, len(_PARAM_RANGES))) ** [
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    unit_samples[:, 2] = chance.beta(3, 3, _NUM_STARTS)
    low, high = _BOUNDS[:, : len(_PARAM_RANGES)]
    month_weights = 3.0 ** (
        chance.uniform(-1, 1, (_NUM_STARTS, 12)) * chance.random((_NUM_STARTS, 1))
    )
    return np.hstack([low + unit_samples * (high - low), month_weights])[:, :n_free]


def _model(parameters: np.ndarray) -> Behavioral:
    floor_share, ceiling, midpoint, steepness, seasoning_months, beta = parameters[
        :6
    ].tolist()
    mean_weight = float(parameters[6:].mean())
    ceiling = min(ceiling * mean_weight, 1.0)
    seasonal_factors = parameters[6:] / mean_weight
    curve = RefiSCurve(
        floor_share * ceiling, ceiling, midpoint, steepness, seasoning_months
    )
    return Behavioral(curve, beta, tuple(seasonal_factors.tolist()))


def _compute_gram_matrix(
    parameters: np.ndarray, n_free: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute the weighted Gram matrix of the SMM Jacobian augmented with the residuals."""
    floor_share, ceiling, midpoint, steepness, seasoning_months, beta = parameters[:6]
    (
        loan_month,
        incentive,
        cumulative_incentive,
        calendar_month,
        exposure,
        observed_smm,
    ) = (
        batch[name].to_numpy()
        for name in (*_GROUP_COLUMNS, "calendar", "exposure", "smm")
    )
    floor = floor_share * ceiling
    month_weights = parameters[6:]
    normalizer = max(ceiling * month_weights.mean(), 1.0)
    scale = (
        seasoning_ramp(loan_month, seasoning_months)
        * month_weights[calendar_month]
        / normalizer
    )
    response = logistic(steepness * (incentive - midpoint))
    refi_propensity = response * np.exp(-beta * cumulative_incentive)
    refi_cpr = scale * (ceiling - floor) * refi_propensity
    cpr = np.minimum(scale * floor + refi_cpr, 1.0)
    smm = cpr_array_to_smm(cpr)

    cpr_partials = [
        scale * ceiling * (1.0 - refi_propensity),
        scale
        * (refi_propensity + floor_share * (1.0 - refi_propensity))
        * (normalizer == 1.0),
        refi_cpr * (1.0 - response) * -steepness,
        refi_cpr * (1.0 - response) * (incentive - midpoint),
    ]
    sqrt_weight = np.sqrt(exposure)
    weighted_dsmm_dcpr = (
        sqrt_weight * (1.0 - smm) / (12.0 * np.maximum(1.0 - cpr, 1e-12))
    )
    augmented_jacobian = np.empty((n_free + 1, len(cpr)))
    if n_free == _EVERYTHING:
        cpr_partials += [-cpr * (loan_month < seasoning_months) / seasoning_months]
        cpr_partials += [-refi_cpr * cumulative_incentive]
        augmented_jacobian[6:-1] = (
            -cpr * weighted_dsmm_dcpr / month_weights.sum() * (normalizer > 1.0)
        )
        augmented_jacobian[6 + calendar_month, np.arange(len(cpr))] += (
            cpr * weighted_dsmm_dcpr / month_weights[calendar_month]
        )
    np.multiply(
        cpr_partials, weighted_dsmm_dcpr, out=augmented_jacobian[: len(cpr_partials)]
    )
    augmented_jacobian[-1] = (observed_smm - smm) * sqrt_weight
    return augmented_jacobian @ augmented_jacobian.T
