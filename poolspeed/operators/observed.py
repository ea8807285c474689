"""Observed prepayment speeds by age, incentive and servicer, and model backtests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.columns import weighted_mean
from poolspeed.functions.rules import is_fraction
from poolspeed.functions.speeds import RAMP_MONTHS, psa_multiple, ramp_month, smm_to_cpr
from poolspeed.models import ConfiguredModel, FormulaModel, Month, RefiSCurve
from poolspeed.operators.configs import (
    build_config_cases,
    is_rate_driven,
    filter_valid_configs,
)
from poolspeed.operators.ordering import rank_descending
from poolspeed.operators.reports import (
    get_reports_with_age,
    exact_exposure,
    get_valid_reports,
    pool_history_window,
    get_reports_with_incentive,
)
from poolspeed.operators.sweep import cross_join_cases
from poolspeed.sources.shared_folder import checkpoint_reliably

# A month counts as very fast if its SMM exceeds 1 / VERY_FAST_ONE_IN.
VERY_FAST_ONE_IN = 25

# Quantiles have a relative rank error of at most 1/5000; distinct counts are within about 1%.
_QUANTILE_ACCURACY = 5000
_SKETCH_BITS = 13


def modelled_smm(model: FormulaModel) -> Column:
    """Return the model's predicted SMM for a report joined to its market rate."""
    return model.smm(Month(F.lit(0), F.col("loan_month"), F.col("mortgage_rate")))


def aggregate_reports(reports: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate reports by ``keys``, keeping the sufficient statistics for squared error.

    Each output row has ``n_reports``, the total ``exposure``, the weighted mean ``smm``, and
    ``scatter``, the weighted sum of squared deviations from that mean.
    """
    smm, exposure = F.col("smm"), F.col("exposure")
    sum_of_squares = F.sum(exposure * smm * smm) - F.sum("prepaid") * _pooled_smm()
    return reports.groupBy(*keys).agg(
        *_report_total_aggs(),
        _pooled_smm().alias("smm"),
        F.when((F.min(smm) < F.max(smm)) & (sum_of_squares > 0), sum_of_squares)
        .otherwise(0.0)
        .alias("scatter"),
    )


def mean_squared_error(predicted: Column) -> Column:
    """Return the exposure-weighted MSE of ``predicted`` over ``aggregate_reports`` output."""
    residual = F.col("smm") - predicted
    return F.sum(F.col("scatter") + F.col("exposure") * residual * residual) / F.sum(
        "exposure"
    )


def compute_seasoning_curve(remittances: DataFrame) -> DataFrame:
    """Compute the pooled speed and its PSA multiple for each loan month."""
    loan_month = F.try_add("age", F.lit(1)).alias("loan_month")
    speeds_by_age = _aggregate_pooled_speeds(
        get_reports_with_age(remittances), loan_month
    )
    return speeds_by_age.withColumn("psa_speed", psa_multiple("cpr", "loan_month"))


def compute_servicer_scurves(
    remittances: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Compute the pooled speed of seasoned pools per servicer and 25 bp incentive bucket."""
    seasoned = get_reports_with_incentive(remittances, market_rates).where(
        F.col("loan_month") >= RAMP_MONTHS
    )
    incentive_bucket = (F.floor(F.col("incentive") * 400) * 25).cast("int")
    return _aggregate_pooled_speeds(
        seasoned, "servicer_id", incentive_bucket.alias("incentive_bp")
    )


def compute_burnout_curve(
    model: RefiSCurve, remittances: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Compare actual and modelled SMM of in-the-money pools, by prior months in the money.

    A pool is in the money when its incentive exceeds the model's midpoint.
    """
    return (
        get_reports_with_incentive(remittances, market_rates)
        .where(F.col("incentive") > model.midpoint)
        .withColumn(
            "prior_months",
            (F.row_number().over(pool_history_window()) - 1).cast("bigint"),
        )
        .groupBy("prior_months")
        .agg(
            F.count("*").alias("n_reports"),
            _pooled_smm().alias("actual_smm"),
            weighted_mean(modelled_smm(model), "exposure").alias("model_smm"),
        )
        .withColumn("ratio", F.try_divide("actual_smm", "model_smm"))
    )


def backtest(
    configs: DataFrame, remittances: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Compute actual SMM, modelled SMM and RMSE per valid configuration and month.

    Reports with identical model inputs are pre-aggregated. For rate-independent models this
    leaves at most thirty rows per month, regardless of the number of pools.
    """
    reports = get_reports_with_incentive(remittances, market_rates)
    age_only_reports = reports.withColumns(
        {
            "loan_month": ramp_month("loan_month"),
            "wac": F.lit(0.0),
            "mortgage_rate": F.lit(0.0),
        }
    )

    def cross_join_configs(df: DataFrame, config_filter: Column) -> DataFrame:
        group_keys = ["report_month", "loan_month", "wac", "mortgage_rate"]
        cases = build_config_cases(filter_valid_configs(configs).where(config_filter))
        return cross_join_cases(
            aggregate_reports(df, *group_keys), group_keys, cases, growth=1
        )

    return (
        cross_join_configs(reports, is_rate_driven())
        .unionByName(cross_join_configs(age_only_reports, ~is_rate_driven()))
        .withColumn("modelled", modelled_smm(ConfiguredModel()))
        .groupBy("config_id", "report_month")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            weighted_mean("smm", "exposure").alias("actual_smm"),
            weighted_mean("modelled", "exposure").alias("model_smm"),
            F.sqrt(mean_squared_error(F.col("modelled"))).alias("rmse"),
        )
    )


def rank_servicers(remittances: DataFrame) -> DataFrame:
    """Rank servicers by the ratio of actual prepayments to those expected from cohort speeds.

    Cohorts span all servicers and are defined by report month, half-point coupon band and age in
    whole years, capped at 3.
    """
    cohort_keys = {
        "report_month": F.col("report_month"),
        "coupon_band": F.floor(F.col("wac") * 200),
        "age_years": F.least(F.floor(F.col("age") / 12), F.lit(3)),
    }
    cohort_window = Window.partitionBy(*cohort_keys)
    servicers = (
        get_reports_with_age(remittances)
        .where(is_fraction(F.col("wac")))
        .groupBy(
            "servicer_id", *(expr.alias(name) for name, expr in cohort_keys.items())
        )
        .agg(F.sum("prepaid").alias("prepaid"), F.sum("exposure").alias("exposure"))
        .withColumn(
            "cohort_smm",
            F.sum("prepaid").over(cohort_window)
            / F.sum("exposure").over(cohort_window),
        )
        .groupBy("servicer_id")
        .agg(
            F.sum("prepaid").alias("actual"),
            F.sum(F.col("exposure") * F.col("cohort_smm")).alias("expected"),
        )
        .withColumn("ratio", F.try_divide("actual", "expected"))
    )
    return rank_descending(checkpoint_reliably(servicers), F.round("ratio", 6), "place")


def estimate_speed_quantiles(remittances: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each servicer's monthly CPRs."""
    quantiles = F.percentile_approx("smm", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        get_valid_reports(remittances)
        .groupBy("servicer_id")
        .agg(
            F.count("*").alias("n_reports"),
            *(
                smm_to_cpr(quantiles[i]).alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def estimate_fast_pool_counts(remittances: DataFrame) -> DataFrame:
    """Estimate distinct counts of all pools and of pools with a very fast month.

    Returns one row per servicer and year, plus totals with null in the rolled-up dimensions.
    Totals merge the HyperLogLog sketches, so a pool that appears in several years is counted once.
    """
    is_very_fast = F.col("prepaid_principal") * VERY_FAST_ONE_IN > exact_exposure()
    sketch_inputs = {
        "n_pools": F.col("pool_id"),
        "n_fast_pools": F.when(is_very_fast, F.col("pool_id")),
    }
    return (
        get_valid_reports(remittances)
        .groupBy("servicer_id", F.year("report_month").alias("report_year"))
        .agg(
            F.count("*").alias("n_reports"),
            *(
                F.hll_sketch_agg(pool_id, _SKETCH_BITS).alias(name)
                for name, pool_id in sketch_inputs.items()
            ),
        )
        .cube("servicer_id", "report_year")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def _report_total_aggs() -> list[Column]:
    return [F.count("*").alias("n_reports"), F.sum("exposure").alias("exposure")]


def _pooled_smm() -> Column:
    return F.sum("prepaid") / F.sum("exposure")


def _aggregate_pooled_speeds(reports: DataFrame, *keys: str | Column) -> DataFrame:
    pooled = reports.groupBy(*keys).agg(
        *_report_total_aggs(), _pooled_smm().alias("smm")
    )
    return pooled.withColumn("cpr", smm_to_cpr("smm"))
