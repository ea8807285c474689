"""Forecast a pool's monthly prepayment speed from data available at the start of the month.

The forecast is a 100 PSA baseline plus a weighted ridge regression on prepayment drivers, so it
falls back to 100 PSA without training data. To avoid target leakage, no feature uses the forecast
month's own repayment.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.calibration.linear import LinearModel, sigmoid, train_linear_model
from poolspeed.functions.columns import clip
from poolspeed.functions.speeds import RAMP_MONTHS, cpr_to_smm, psa_cpr, ramp_month
from poolspeed.operators.reports import cumulative_prior_incentive, pool_history_window

_MIDPOINTS_BP = (0, 50, 100, 150)
_SEASONAL_FEATURES = ("seasoning", "unspent_refi")
_BURNOUT_STRENGTH = 3.0
# Shrinkage prior: a pool's history gets 50% weight once cumulative expected SMM reaches this value.
_PRIOR_SHARE = 0.12

FEATURES = [
    *_SEASONAL_FEATURES,
    *(f"refi_from_{midpoint}bp" for midpoint in _MIDPOINTS_BP),
    *(
        f"{feature}_{suffix}"
        for feature in _SEASONAL_FEATURES
        for suffix in ("sin", "cos")
    ),
    "own_record",
]


def add_features(reports_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to reports with rates, without looking ahead to later reports."""
    seasoning = F.col("seasoning")
    burnout_adjusted_refi = F.col("unspent_refi")
    refi_features = {
        f"refi_from_{midpoint}bp": seasoning
        * sigmoid(400 * (F.col("incentive") - midpoint / 1e4))
        for midpoint in _MIDPOINTS_BP
    }
    burnout = F.exp(-_BURNOUT_STRENGTH * cumulative_prior_incentive())
    angle = F.month("report_month") * (2 * math.pi / 12)
    seasonal_features = {
        f"{feature}_{suffix}": F.col(feature) * trig_fn(angle)
        for feature in _SEASONAL_FEATURES
        for suffix, trig_fn in (("sin", F.sin), ("cos", F.cos))
    }
    # Measure the pool's historical deviation from the expected SMM of a comparable pool.
    expected_smm = 0.005 * seasoning + 0.04 * burnout_adjusted_refi
    prior_window = pool_history_window().rowsBetween(Window.unboundedPreceding, -1)
    cumulative_residual = F.sum(F.least("smm", F.lit(0.2)) - expected_smm).over(
        prior_window
    )
    relative_deviation = cumulative_residual / (
        F.sum(expected_smm).over(prior_window) + _PRIOR_SHARE
    )
    return (
        reports_df.withColumn("seasoning", ramp_month("loan_month") / RAMP_MONTHS)
        .withColumns(refi_features)
        .withColumn("unspent_refi", F.col("refi_from_100bp") * burnout)
        .withColumns(
            {
                **seasonal_features,
                "own_record": expected_smm * F.coalesce(relative_deviation, F.lit(0.0)),
            }
        )
    )


def train_forecast_model(features_df: DataFrame) -> LinearModel:
    """Fit an exposure-weighted ridge regression to the SMM residuals from 100 PSA."""
    if features_df.isEmpty():
        return LinearModel(0.0, {})
    ridge = LinearRegression(weightCol="exposure", solver="normal", regParam=1e-4)
    return train_linear_model(
        ridge, features_df.withColumn("label", F.col("smm") - _baseline_smm()), FEATURES
    )


def forecast_smm(model: LinearModel) -> Column:
    """Predict SMM from a report's feature columns, clipped to [0, 1]."""
    return clip(_baseline_smm() + model.score(), 0.0, 1.0)


def _baseline_smm() -> Column:
    return cpr_to_smm(psa_cpr(1.0, "loan_month"))
