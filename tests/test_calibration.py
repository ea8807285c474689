"""Calibration tests: parameter recovery, reported error and out-of-sample performance."""

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from poolspeed import Output, RefiSCurve, project, project_models
from poolspeed.calibration import least_squares
from poolspeed.calibration.payoff import train_payoff_models
from poolspeed.jobs.calibration import forecast_out_of_time, score_loan_payoffs
from poolspeed.jobs.registry import load_version, merge_into_registry
from poolspeed.operators.configs import filter_valid_configs
from poolspeed.operators.loans import filter_valid_loans
from poolspeed.plans import fits
from poolspeed.sources.tables import read_table, stream_table
from poolspeed.streaming.report_feed import Recalibration, has_drifted
from tests.support.awkward import MONTHS, BASE_TIMESTAMP, to_arrow_table, write_tables
from tests.support.compare import assert_results_equal, query_rows
from tests.support.plain import cpr_to_smm
from tests.support.stops import stopped_before_commit

MARKET_RATES = [(month, 0.06 + 0.01 * np.sin(i)) for i, month in enumerate(MONTHS)]
FLAT_SEASONALITY = (1.0,) * 12


def predict_smm(
    reports,
    floor,
    ceiling,
    midpoint,
    steepness,
    seasoning=30,
    beta=0,
    month_factors=FLAT_SEASONALITY,
):
    refi_response = np.exp(-beta * reports["passed_up"]) / (
        1 + np.exp(-steepness * (reports["incentive"] - midpoint))
    )
    seasonality = np.take(month_factors, reports["month"] - 1, axis=-1)
    scale = np.minimum((reports["age"] + 1) / seasoning, 1) * seasonality
    return cpr_to_smm(
        np.minimum(1, scale * (floor + (ceiling - floor) * refi_response))
    )


def generate_noise_free_reports(*params, first_id=0):
    """Generate remittance reports whose prepayments exactly follow the given model parameters."""
    rng, rows = random.Random(1), []
    for pool_id in range(60):
        wac = rng.uniform(0.04, 0.085)
        initial_age = rng.randrange(50)
        cumulative_incentive = 0.0
        for age, (month, rate) in enumerate(MARKET_RATES, initial_age):
            features = {"age": age, "month": month.month, "incentive": wac - rate}
            smm = predict_smm({**features, "passed_up": cumulative_incentive}, *params)
            amounts = (Decimal(10**11), Decimal(0), Decimal(int(smm * 10**11)))
            rows.append(
                (
                    first_id + len(rows),
                    pool_id,
                    1,
                    month,
                    BASE_TIMESTAMP,
                    age,
                    wac,
                    *amounts,
                )
            )
            cumulative_incentive += max(wac - rate, 0)
    return rows


def load_reports_with_rates(data_dir):
    query = """SELECT pool_id, report_month, age, incentive, smm, exposure::DOUBLE AS exposure,
            month(report_month) AS month,
            sum(greatest(incentive, 0)) OVER (PARTITION BY pool_id ORDER BY report_month)
                - greatest(incentive, 0) AS passed_up
        FROM rated_reports"""
    return pd.DataFrame(query_rows(data_dir, query))


def weighted_mse(predicted_smm, reports):
    return np.average((predicted_smm - reports.smm) ** 2, weights=reports.exposure)


def psa_speeds(speed, reports):
    return cpr_to_smm(speed * 0.002 * np.minimum(reports.age + 1, 30))


def test_scurve_fit_recovers_known_parameters_and_publishes_new_version(
    spark, tmp_path, output
):
    curves = [(0.03, 0.6, 0.012, 250.0), (0.0, 0.3, -0.01, 1500.0)]
    for i, curve in enumerate(curves):
        tables = {
            "remittances": generate_noise_free_reports(*curve),
            "market_rates": MARKET_RATES,
        }
        fit = fits.fit_scurve(
            spark, write_tables(tmp_path / str(i), tables), output
        ).first()
        assert fit[1:5] == pytest.approx(curve, rel=1e-5, abs=1e-8)
    versions_df = filter_valid_configs(Output(spark, output).read("models")).orderBy(
        "model_version"
    )
    assert [row.model_version for row in versions_df.collect()] == [1, 2]
    assert [row.scurve_ceiling for row in versions_df.collect()] == pytest.approx(
        [0.6, 0.3]
    )


def test_behavioral_fit_recovers_known_parameters(spark, tmp_path):
    params = (0.04, 0.55, 0.005, 300.0, 22.5, 8.0)
    month_factors = (0.8, 0.9, 1.1, 1.2) * 3
    tables = {
        "remittances": generate_noise_free_reports(*params, month_factors),
        "market_rates": MARKET_RATES,
    }
    fit = fits.fit_behavioral(spark, write_tables(tmp_path, tables)).first()
    assert fit[1:7] == pytest.approx(params, rel=1e-5)
    assert fit.month_factors == pytest.approx(month_factors, rel=1e-5)


@pytest.mark.parametrize("run", [fits.fit_scurve, fits.fit_behavioral])
def test_fit_reports_correct_mse_and_is_coordinatewise_optimal(spark, data_dir, run):
    n_reports, *params, mse = run(spark, data_dir).first()
    reports = load_reports_with_rates(data_dir)
    assert n_reports == len(reports)
    assert mse == pytest.approx(
        weighted_mse(predict_smm(reports, *params), reports), rel=1e-9
    )
    param_bounds = [
        (0, params[1]),
        (params[0], 1),
        (-0.05, 0.05),
        (0, 2000),
        (1, 60),
        (0, 50),
    ]
    for i, (value, (low, high)) in enumerate(zip(params, param_bounds)):
        assert low <= value <= high
        for candidate in np.linspace(low, high, 41):
            perturbed_params = [*params[:i], candidate, *params[i + 1 :]]
            assert mse <= 1.001 * weighted_mse(
                predict_smm(reports, *perturbed_params), reports
            )


def multistart_min_error(reports, n_free, starts):
    """Return the lowest MSE of an independent search with its own bounds and finite differences."""
    columns = {name: reports[name].to_numpy() for name in reports}
    sqrt_weights = np.sqrt(columns["exposure"] / columns["exposure"].sum())

    def compute_residuals(points):
        """Return weighted residuals for each point, sine-transformed into bounded parameters."""
        unit_points = (1 + np.sin(points)) / 2
        unit = unit_points.T[..., None]
        month_weights = unit_points[:, 6:]
        params = [unit[0] * unit[1], unit[1], unit[2] / 10 - 0.05, 2000 * unit[3]]
        if n_free > 4:
            params += [
                1 + 59 * unit[4],
                50 * unit[5],
                month_weights / month_weights.mean(1, keepdims=True),
            ]
        with np.errstate(over="ignore"):
            return (predict_smm(columns, *params) - columns["smm"]) * sqrt_weights

    def run_levenberg_marquardt(point):
        (residuals,), identity = compute_residuals([point]), np.eye(n_free)
        while True:
            jacobian = (compute_residuals(point + 1e-6 * identity) - residuals) / 1e-6
            hessian = jacobian @ jacobian.T
            mse = residuals @ residuals
            dampings = (np.trace(hessian) + 1e-30) * np.logspace(-7, 1, 9)
            steps = np.linalg.solve(
                hessian + dampings[:, None, None] * identity, jacobian @ residuals
            )
            trial_residuals = compute_residuals(point - steps)
            best_index = np.square(trial_residuals).sum(axis=1).argmin()
            point = point - steps[best_index]
            residuals = trial_residuals[best_index]
            if residuals @ residuals > (1 - 1e-6) * mse:
                return min(residuals @ residuals, mse)

    return min(
        map(
            run_levenberg_marquardt,
            np.random.default_rng(7).uniform(-1.2, 1.2, (starts, n_free)),
        )
    )


ERROR_BOUNDS = [(fits.fit_scurve, 4, 1.001), (fits.fit_behavioral, 18, 1.005)]


@pytest.mark.parametrize(("run", "n_free", "bound"), ERROR_BOUNDS)
def test_fit_matches_reference_optimizer_on_large_dataset(
    spark, larger_dir, run, n_free, bound
):
    reference_mse = multistart_min_error(
        load_reports_with_rates(larger_dir), n_free, starts=6
    )
    assert run(spark, larger_dir).first().mse <= bound * reference_mse


@pytest.mark.parametrize("subset", range(4))
def test_fit_matches_reference_optimizer_with_many_payoffs(
    spark, sample_dir, tmp_path, setting, subset
):
    # Searching a rough loss surface is slow, so parallelize the starting points across all cores.
    setting("spark.sql.leafNodeDefaultParallelism", os.cpu_count())
    # Turn 10% of the reports into synthetic full payoffs, which makes the loss surface rougher.
    payoff_expr = """if(pmod(xxhash64(report_id, 1), 10) = 0,
        cast(begin_balance - scheduled_principal AS decimal(15,2)), prepaid_principal)"""
    remittances_df = read_table(spark, sample_dir, "remittances")
    subset_df = remittances_df.where(f"pmod(xxhash64(pool_id), 8) = {subset}")
    with_payoffs_df = subset_df.withColumn("prepaid_principal", F.expr(payoff_expr))
    with_payoffs_df.write.parquet(f"{tmp_path}/remittances.parquet")
    read_table(spark, sample_dir, "market_rates").write.parquet(
        f"{tmp_path}/market_rates.parquet"
    )
    for run, n_free, bound in ERROR_BOUNDS:
        reference_mse = multistart_min_error(
            load_reports_with_rates(tmp_path), n_free, starts=150
        )
        assert run(spark, str(tmp_path)).first().mse <= bound * reference_mse


def test_unconverged_fit_is_not_published(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_STEPS", 1)
    with pytest.raises(least_squares.NotConvergedError):
        fits.fit_scurve(spark, sample_dir, output)
    assert Output(spark, output).table("models").version == 0


def test_fits_are_registered_reloaded_and_projected(spark, table, tmp_path):
    params = (0.04, 0.55, 0.005, 300.0, 30.0, 0.0)
    month_factors = (0.8, 0.9, 1.1, 1.2) * 3
    tables = {
        "remittances": generate_noise_free_reports(*params, month_factors),
        "market_rates": MARKET_RATES,
    }
    data_dir = write_tables(tmp_path, tables)
    scurve_dir = f"{tmp_path}/a"
    behavioral_dir = f"{tmp_path}/b"
    projection_args = table("pools"), 3, table("scenarios")
    columns = ["pool_id", "scenario_id", "t", "smm", "model_version"]

    fits.fit_scurve(spark, data_dir, scurve_dir)
    store = Output(spark, scurve_dir)
    assert (
        merge_into_registry(store.read("models"), scurve_dir).first().outcome
        == "registered"
    )
    reloaded_df = project(
        load_version(spark, scurve_dir), *projection_args, skip_invalid=True
    ).select(columns)
    for table_name in ("models", "registry"):
        assert_results_equal(
            project_models(store.read(table_name), *projection_args).select(columns),
            reloaded_df,
        )

    fits.fit_behavioral(spark, data_dir, behavioral_dir)
    reloaded_df = project(
        load_version(spark, behavioral_dir, 1, start_month=4),
        *projection_args,
        skip_invalid=True,
    )
    baseline_df = project(RefiSCurve(*params[:5]), *projection_args, skip_invalid=True)
    april_cpr, baseline_cpr = (
        df.where("t = 0").agg(F.sum("cpr")).first()[0]
        for df in (reloaded_df, baseline_df)
    )
    assert april_cpr == pytest.approx(1.2 * baseline_cpr, rel=1e-5)
    with pytest.raises(ValueError, match="version 2"):
        load_version(spark, behavioral_dir, 2)


def test_fitted_psa_speed_minimizes_mse_per_servicer(spark, data_dir, output):
    query = """SELECT servicer_id, age, smm, exposure::DOUBLE AS exposure
        FROM kept_reports WHERE age >= 0"""
    fits_by_servicer = {
        row.servicer_id: row
        for row in fits.fit_psa_speed(spark, data_dir, output).collect()
    }
    assert filter_valid_configs(Output(spark, output).read("models")).count() == len(
        fits_by_servicer
    )
    for servicer_id, reports in pd.DataFrame(query_rows(data_dir, query)).groupby(
        "servicer_id"
    ):
        _, n_reports, speed, mse = fits_by_servicer.pop(servicer_id)
        assert n_reports == len(reports)
        assert mse == pytest.approx(
            weighted_mse(psa_speeds(speed, reports), reports), rel=1e-9
        )
        assert speed == 0 or reports.smm.any()
        for candidate in np.clip([*range(17), speed - 1e-4, speed + 1e-4], 0, 16):
            assert mse <= weighted_mse(psa_speeds(candidate, reports), reports) * (
                1 + 1e-12
            )
    assert not fits_by_servicer


def test_forecast_outperforms_100_psa_out_of_time(spark, larger_dir, output):
    forecasts = fits.next_month_speed_forecast(spark, larger_dir, output).toPandas()
    reports = load_reports_with_rates(larger_dir)
    holdout = reports[reports.report_month >= dt.date(2025, 3, 1)].merge(
        forecasts, how="outer"
    )
    np.testing.assert_allclose(holdout.actual_smm, holdout.smm, equal_nan=False)
    assert holdout.forecast_smm.between(0, 1).all()
    assert weighted_mse(holdout.forecast_smm, holdout) < 0.95 * weighted_mse(
        psa_speeds(1, holdout), holdout
    )
    assert Output(spark, output).read("models").first().model_version == 1


def test_forecast_has_no_target_or_lookahead_leakage(table, output):
    def run_forecast(remittances_df):
        forecast_df = forecast_out_of_time(
            remittances_df, table("market_rates"), MONTHS[14], output
        )
        return forecast_df.where(F.col("report_month") <= MONTHS[15]).drop("actual_smm")

    prepaid = F.col("prepaid_principal")
    remittances_df = table("remittances")
    in_range = prepaid.between(0, F.col("begin_balance") - F.col("scheduled_principal"))
    masked_prepaid = F.when(
        in_range & (F.col("report_month") == MONTHS[15]), 0
    ).otherwise(prepaid)
    truncated_df = remittances_df.where(F.col("report_month") <= MONTHS[15])
    assert_results_equal(
        run_forecast(truncated_df.withColumn("prepaid_principal", masked_prepaid)),
        run_forecast(remittances_df),
    )


def test_payoff_model_auc_and_calibration_out_of_fold(spark, larger_dir, output):
    scored = fits.loan_payoff_model(spark, larger_dir, output).toPandas()
    np.testing.assert_allclose(scored.smm, cpr_to_smm(scored.payoff_probability))
    labelled = scored.dropna(subset="paid_off").astype({"paid_off": bool})
    paid_off = labelled.paid_off
    ranks = labelled.payoff_probability.rank()
    auc = (ranks[paid_off].mean() - (paid_off.sum() + 1) / 2) / (~paid_off).sum()
    assert auc > 0.70
    assert labelled.payoff_probability.mean() == pytest.approx(
        paid_off.mean(), abs=0.005
    )
    assert {row.fold for row in Output(spark, output).read("models").collect()} == {
        0,
        1,
    }


def test_loan_score_is_independent_of_its_own_label(table, awkward_dir, output):
    def collect_scores(loans_df):
        scored_df = score_loan_payoffs(loans_df, output).select(
            "loan_id", "payoff_probability"
        )
        return dict(scored_df.collect())

    scores_before = collect_scores(table("loans"))
    valid_loans_query = """FROM loans WHERE balance > 0 AND isfinite(balance + note_rate)
        AND age BETWEEN 0 AND 4294967295 AND note_rate BETWEEN 0 AND 1"""
    assert scores_before.keys() == {
        loan["loan_id"] for loan in query_rows(awkward_dir, valid_loans_query)
    }
    assert all(0 < probability < 1 for probability in scores_before.values())
    modified_label = F.when(F.col("loan_id") == 400, True).otherwise(F.col("paid_off"))
    scores_after = collect_scores(table("loans").withColumn("paid_off", modified_label))
    assert scores_after[400] == pytest.approx(scores_before[400], rel=1e-12)
    assert scores_after != pytest.approx(scores_before)


@pytest.mark.parametrize("payoffs", [0, 1, 9, 10])
def test_full_model_is_trained_given_at_least_one_payoff(spark, sample_dir, payoffs):
    loans_df = filter_valid_loans(read_table(spark, sample_dir, "loans"))
    fold_window = Window.partitionBy(F.pmod(F.xxhash64("loan_id"), F.lit(2))).orderBy(
        "loan_id"
    )
    labelled_df = loans_df.withColumn(
        "paid_off", F.row_number().over(fold_window) <= payoffs
    )
    coefficient_counts = {
        len(model.coefficients) for model in train_payoff_models(labelled_df)
    }
    assert coefficient_counts == {19 if payoffs else 0}


def test_drift_threshold_decreases_with_sample_size():
    def find_drift_threshold(n_reports):
        gains = np.geomspace(0.001, 100, 2000)
        return next(
            (gain for gain in gains if has_drifted(1 + gain, 1, n_reports, 0.01)), None
        )

    assert find_drift_threshold(4) is None
    assert (
        find_drift_threshold(10)
        > find_drift_threshold(100)
        > find_drift_threshold(499)
        > find_drift_threshold(10**6)
        > 0.01
    )
    assert find_drift_threshold(499) == pytest.approx(
        find_drift_threshold(500), rel=0.01
    )


def test_new_version_is_published_exactly_once_and_only_on_drift(
    spark, tmp_path, output
):
    baseline_curve = (0.05, 0.45, 0.0075, 400.0)
    drifted_curve = (0.08, 0.3, 0.002, 200.0)
    data_dir = write_tables(tmp_path, {"market_rates": MARKET_RATES})
    source_dir = tmp_path / "remittances.parquet"
    source_dir.mkdir()

    def write_batch(curve, first_id):
        # One pool misreports a payoff, so that no curve fits exactly.
        payoff = (
            MONTHS[-1],
            BASE_TIMESTAMP,
            40,
            0.06,
            Decimal(10**7),
            Decimal(0),
            Decimal(10**7),
        )
        rows = [
            *generate_noise_free_reports(*curve, first_id=first_id),
            (-1, -1, 1, *payoff),
        ]
        pq.write_table(
            to_arrow_table("remittances", rows), source_dir / f"{first_id}.parquet"
        )

    def run_recalibration():
        model = RefiSCurve(*baseline_curve, 30, model_version=3)
        job = Recalibration(
            spark, output, model, read_table(spark, data_dir, "market_rates")
        )
        return job.catch_up(stream_table(spark, data_dir, "remittances")).orderBy(
            "model_version"
        )

    write_batch(baseline_curve, 0)
    (initial,) = run_recalibration().collect()
    write_batch(drifted_curve, 10_000)
    with stopped_before_commit("versions", 2):
        run_recalibration()
    unchanged, published = run_recalibration().collect()
    assert unchanged == initial
    assert (published.model_version, published.through_month) == (4, MONTHS[-1])
    assert published[2:6] == pytest.approx(drifted_curve, rel=0.01)

    store = Output(spark, output)
    files_before = set(store.read("cells").inputFiles())
    correction = generate_noise_free_reports(*drifted_curve, first_id=20_000)[-1]
    pq.write_table(
        to_arrow_table("remittances", [correction]), source_dir / "correction.parquet"
    )
    assert run_recalibration().count() == 2
    assert len(files_before - set(store.read("cells").inputFiles())) == 1
    evaluations_df = store.read("evaluations").select(
        "batch", "tested_version", "drifted"
    )
    assert sorted(evaluations_df.collect()) == [
        (0, 3, False),
        (1, 3, True),
        (2, 4, False),
    ]
