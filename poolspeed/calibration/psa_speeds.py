"""Fit one PSA multiple per group of servicer reports."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.roots import bisect_first_true
from poolspeed.functions.speeds import (
    RAMP_MONTHS,
    RAMP_STEP,
    cpr_to_smm,
    psa_cpr,
    ramp_month,
)
from poolspeed.models.base import cpr_array_to_smm
from poolspeed.operators.observed import aggregate_reports, mean_squared_error

# Keep the search below 16.67, the multiple at which CPR reaches 1.
MAX_SPEED = 16.0

_UNIT_CPR = RAMP_STEP * np.arange(1, RAMP_MONTHS + 1)
_SPEED_GRID = np.linspace(0.0, MAX_SPEED, 321)


def fit_psa_speeds(reports_df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's best-fit PSA multiple and its exposure-weighted mean squared error.

    The ramp has 30 steps, so a group of any size aggregates losslessly to at most 30 rows.
    """
    best_speed_udf = F.arrow_udf(_find_best_speeds, "double")
    step_struct = F.struct("month", "exposure", "smm", "n_reports", "scatter")
    return (
        aggregate_reports(
            reports_df, group_col, ramp_month("loan_month").cast("int").alias("month")
        )
        .groupBy(group_col)
        .agg(F.collect_list(step_struct).alias("steps"))
        .withColumn("psa_speed", best_speed_udf("steps"))
        .select(group_col, "psa_speed", F.inline("steps"))
        .groupBy(group_col)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.max("psa_speed").alias("psa_speed"),
            mean_squared_error(cpr_to_smm(psa_cpr("psa_speed", "month"))).alias("mse"),
        )
    )


def _find_best_speeds(groups: pa.Array) -> pa.Array:
    """Grid search each group's speed, then refine it by bisection on the error's derivative."""
    steps = groups.flatten()
    group_indices = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    indices = (group_indices, steps.field("month").to_numpy() - 1)
    exposure, observed_smm = np.zeros((2, len(groups), RAMP_MONTHS))
    exposure[indices], observed_smm[indices] = steps.field("exposure"), steps.field(
        "smm"
    )

    grid_smm = cpr_array_to_smm(np.outer(_UNIT_CPR, _SPEED_GRID))
    best_index = (
        exposure @ grid_smm**2 - 2.0 * (exposure * observed_smm) @ grid_smm
    ).argmin(axis=1)

    def is_gradient_nonnegative(speed: np.ndarray) -> np.ndarray:
        cpr = np.outer(speed, _UNIT_CPR)
        smm = cpr_array_to_smm(cpr)
        return (
            exposure * (smm - observed_smm) * _UNIT_CPR * (1 - smm) / (1 - cpr)
        ).sum(axis=1) >= 0

    low, high = (
        _SPEED_GRID.take(best_index + offset, mode="clip") for offset in (-1, 1)
    )
    return pa.array(bisect_first_true(is_gradient_nonnegative, low, high))
