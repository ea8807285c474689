"""Standard runs that fit models to historical data. Each saves its model as a new version."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from poolspeed.jobs import calibration
from poolspeed.plans.house import SCURVE
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables

_FIRST_FORECAST_MONTH = dt.date(2025, 3, 1)
_MODEL_METADATA_COLUMNS = ("config_id", "model_name", "model_type", "model_version")


def fit_psa_speed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a PSA multiple to each servicer's remittance reports."""
    remittances = read_table(spark, data_dir, "remittances")
    fits = calibration.calibrate_psa_speeds(
        remittances, output or new_output_path(spark, "psa_fits")
    )
    return fits.select("servicer_id", "n_reports", "psa_speed", "mse")


def fit_scurve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an S-curve with 30 months of seasoning to all remittance reports."""
    tables = read_tables(spark, data_dir, "remittances", "market_rates")
    output = output or new_output_path(spark, "scurve_fits")
    fit = calibration.calibrate_scurve(*tables, SCURVE.seasoning_months, output)
    return fit.drop("scurve_seasoning_months", *_MODEL_METADATA_COLUMNS)


def fit_behavioral(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the behavioral model to all remittance reports."""
    tables = read_tables(spark, data_dir, "remittances", "market_rates")
    fit = calibration.calibrate_behavioral(
        *tables, output or new_output_path(spark, "behavioral_fits")
    )
    return fit.drop(*_MODEL_METADATA_COLUMNS)


def next_month_speed_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each pool's forecast and realized speed from March 2025, training on earlier months."""
    tables = read_tables(spark, data_dir, "remittances", "market_rates")
    output = output or new_output_path(spark, "speed_forecast")
    return calibration.forecast_out_of_time(*tables, _FIRST_FORECAST_MONTH, output)


def loan_payoff_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each loan's out-of-sample probability of paying off within a year."""
    loans = read_table(spark, data_dir, "loans")
    return calibration.score_loan_payoffs(
        loans, output or new_output_path(spark, "payoff_model")
    )
