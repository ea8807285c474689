"""Jobs that fit a model and append it to the ``models`` table as a new version."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.calibration.curves import fit_behavioral, fit_scurve
from poolspeed.calibration.forecast import (
    FEATURES,
    forecast_smm,
    train_forecast_model,
    add_features,
)
from poolspeed.calibration.linear import LINEAR_SCHEMA
from poolspeed.calibration.payoff import score_loans, train_payoff_models
from poolspeed.calibration.psa_speeds import fit_psa_speeds
from poolspeed.jobs.registry import publish_version
from poolspeed.models.configured import BEHAVIORAL, PSA, REFI_SCURVE, SCURVE_SCHEMA
from poolspeed.operators.reports import (
    REPORT_KEY,
    get_reports_with_age,
    get_reports_with_incentive,
)
from poolspeed.sources.output import Output
from poolspeed.sources.tables import create_local_df

_CURVE_SCHEMA = f"n_reports bigint, {SCURVE_SCHEMA}"


def calibrate_psa_speeds(remittances: DataFrame, output: str) -> DataFrame:
    """Fit a PSA multiple per servicer and store each as a model config keyed by servicer id."""
    config_columns = {
        "config_id": F.col("servicer_id"),
        "model_name": F.format_string("psa_servicer_%d", "servicer_id"),
        "model_type": F.lit(PSA),
        "param": F.col("psa_speed"),
    }
    fits = fit_psa_speeds(get_reports_with_age(remittances), "servicer_id")
    return publish_version(fits.withColumns(config_columns), output)


def calibrate_scurve(
    remittances: DataFrame,
    market_rates: DataFrame,
    seasoning_months: float,
    output: str,
) -> DataFrame:
    """Fit the S-curve for a given seasoning period and store it as a model config."""
    fit = fit_scurve(
        get_reports_with_incentive(remittances, market_rates), seasoning_months
    )
    rows = [(fit.n_reports, *fit.model.parameters, fit.mse, REFI_SCURVE)] if fit else []
    schema = f"{_CURVE_SCHEMA}, mse double, model_type string"
    fit_df = create_local_df(remittances.sparkSession, rows, schema)
    return publish_version(fit_df, output, name="fitted_scurve")


def calibrate_behavioral(
    remittances: DataFrame, market_rates: DataFrame, output: str
) -> DataFrame:
    """Jointly fit the S-curve, seasoning, burnout and month factors; see ``load_version``."""
    rows = []
    if fit := fit_behavioral(get_reports_with_incentive(remittances, market_rates)):
        curve_params = fit.model.curve.parameters
        month_factors = list(fit.model.month_factors)
        rows.append(
            (fit.n_reports, *curve_params, fit.model.beta, month_factors, fit.mse)
        )
    schema = f"{_CURVE_SCHEMA}, beta double, month_factors array<double>, mse double"
    fit_df = create_local_df(remittances.sparkSession, rows, schema)
    model_df = fit_df.withColumn("model_type", F.lit(BEHAVIORAL))
    return publish_version(model_df, output, name="fitted_behavioral")


def forecast_out_of_time(
    remittances: DataFrame, market_rates: DataFrame, first_month: dt.date, output: str
) -> DataFrame:
    """Train on the months before ``first_month``, and forecast every valid report from then on.

    Also writes the ``features`` table, which training and scoring share and auditors can inspect.
    """
    out = Output(remittances.sparkSession, output)
    features_df = add_features(get_reports_with_incentive(remittances, market_rates))
    features_df = out.store(
        "features",
        features_df.select(*REPORT_KEY, "loan_month", "exposure", "smm", *FEATURES),
    )
    is_training = F.col("report_month") < first_month
    model = train_forecast_model(features_df.where(is_training))
    model_df = create_local_df(out.spark, [model], LINEAR_SCHEMA)
    publish_version(model_df.withColumn("trained_before", F.lit(first_month)), output)
    return features_df.where(~is_training).select(
        *REPORT_KEY,
        F.col("smm").alias("actual_smm"),
        forecast_smm(model).alias("forecast_smm"),
    )


def score_loan_payoffs(loans: DataFrame, output: str) -> DataFrame:
    """Train and store the payoff models, one row per fold, and score every valid loan."""
    models = train_payoff_models(loans)
    rows = [(fold, *model) for fold, model in enumerate(models)]
    publish_version(
        create_local_df(loans.sparkSession, rows, f"fold int, {LINEAR_SCHEMA}"), output
    )
    return score_loans(models, loans)
