"""Tests for prepayment speed projections through the DataFrame API and SQL."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from poolspeed import (
    Behavioral,
    RefiSCurve,
    const_cpr,
    cpr_to_smm,
    project,
    project_paths,
    psa,
    register_sql,
    smm_to_cpr,
    tape_from_columns,
)
from poolspeed.operators.blocks import Measure, compute_pool_measure
from poolspeed.operators.tape import filter_live_pools
from poolspeed.sources.tables import stream_table
from tests.support.compare import assert_results_equal

SEASONED_CURVE = RefiSCurve(seasoning_months=30)


def close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def to_matrix(speeds_df, column="smm"):
    """Pivot speeds into a NumPy array with one row per pool and one column per month."""
    return (
        speeds_df.toPandas()
        .pivot(index="pool_id", columns="t", values=column)
        .to_numpy()
    )


@pytest.fixture
def aged(spark):
    return lambda *ages: tape_from_columns(
        spark, {"age": ages, "wac": [0.065] * len(ages)}
    )


@pytest.fixture
def rates(spark):
    schema = "scenario_id bigint, mortgage_rate array<double>"
    return lambda *paths: spark.createDataFrame(list(enumerate(paths)), schema)


def test_psa_ramps_for_thirty_months_then_plateaus(aged):
    speeds_df = project(psa(), aged(0, 12, 40, 2**32 - 1), 40)
    new_cpr, ramping_cpr, *seasoned_cprs = to_matrix(speeds_df, "cpr")
    close(new_cpr, [0.002 * month for month in range(1, 31)] + [0.06] * 10)
    close(ramping_cpr[:28], new_cpr[12:])
    close(seasoned_cprs, 0.06)
    assert (np.diff(to_matrix(speeds_df)[0, :30]) > 0).all()


@pytest.mark.parametrize("speed", [0.0, 0.5, 2.0, 4.0, 10.0])
def test_psa_speed_scales_the_annual_rate(aged, speed):
    speeds_df = project(psa(speed), aged(0), 20).withColumn("cpr", smm_to_cpr("smm"))
    close(to_matrix(speeds_df, "cpr")[0], speed * 0.002 * np.arange(1, 21))


@pytest.mark.parametrize(
    ("model", "age", "t", "smm"),
    [
        (psa(), 0, 0, 0.000166819639946),
        (psa(), 12, 0, 0.002192923301014),
        (psa(1.5), 0, 29, 0.007828420342483),
        (psa(20), 0, 23, 0.235275508668270),
        (const_cpr(0.06), 5, 3, 0.005143012831823),
    ],
)
def test_speeds_match_reference_values(aged, model, age, t, smm):
    close(to_matrix(project(model, aged(age), t + 1))[0, t], smm)


@pytest.mark.parametrize(
    ("model", "smm"),
    [
        (psa(0), 0),
        (const_cpr(0), 0),
        (const_cpr(1), 1),
        (psa(math.inf), 1),
        (psa(500), 1),
    ],
)
def test_extreme_speeds_are_exact(aged, model, smm):
    assert (to_matrix(project(model, aged(0, 60), 3)) == smm).all()


@pytest.mark.parametrize(
    ("age", "rate", "smm"),
    [
        (60, 0.0575, 0.023688424222607),
        (0, 0.0575, 0.000697111044323),
        (60, 0.065, 0.005937648238673),
    ],
)
def test_scurve_speeds_match_reference_values(aged, rates, age, rate, smm):
    close(to_matrix(project(SEASONED_CURVE, aged(age), 1, rates([rate]))), smm)


@pytest.mark.parametrize("months", [-3, 0, 1])
def test_seasoning_of_at_most_one_month_has_no_effect(aged, rates, months):
    speeds_df = project(
        RefiSCurve(seasoning_months=months), aged(0), 1, rates([0.0575])
    )
    close(to_matrix(speeds_df, "cpr"), 0.25)


def test_pool_projection_is_independent_of_other_pools(aged):
    combined_smm = to_matrix(project(psa(), aged(0, 15, 60), 24))
    for i, age in enumerate([0, 15, 60]):
        assert (to_matrix(project(psa(), aged(age), 24))[0] == combined_smm[i]).all()


def test_smm_cpr_conversion_round_trips(aged):
    speeds_df = project(psa(10), aged(0, 15, 60), 12)
    close(
        to_matrix(speeds_df.withColumn("smm", cpr_to_smm(smm_to_cpr("smm")))),
        to_matrix(speeds_df),
    )


def test_model_version_and_unused_scenario_do_not_affect_speeds(aged, rates):
    versioned_df = project(psa(model_version=9), aged(3), 6, rates([]))
    assert {row.model_version for row in versioned_df.collect()} == {9}
    assert (to_matrix(versioned_df) == to_matrix(project(psa(), aged(3), 6))).all()


def test_behavioral_without_burnout_or_seasonality_matches_scurve(aged, rates):
    scenarios_df = rates([0.07 - t / 1000 for t in range(40)])
    scurve_smm, behavioral_smm = (
        to_matrix(project(model, aged(0, 50), 40, scenarios_df))
        for model in (SEASONED_CURVE, Behavioral(SEASONED_CURVE))
    )
    close(behavioral_smm, scurve_smm)


def test_invalid_arguments_fail_fast(aged, rates):
    with pytest.raises(ValueError, match="horizon"):
        project(psa(), aged(0), 0)
    with pytest.raises(KeyError, match="age"):
        project(psa(), aged(0).drop("age"), 1)
    with pytest.raises(ValueError, match="unsupported operation"):
        project(SEASONED_CURVE, aged(0), 1)
    with pytest.raises(ValueError, match="short path: scenario 1 covers 1 of 2"):
        project(SEASONED_CURVE, aged(0), 2, rates([0.05, 0.05], [0.05, math.nan]))


@pytest.mark.parametrize("age", [None, -1, 2**32])
def test_invalid_pool_fails_the_job_unless_skipped(aged, age):
    with pytest.raises(PySparkException, match="cannot project pool 1: age"):
        project(const_cpr(0.06), aged(0, age), 2).select("smm").collect()
    assert project(psa(), aged(0, age), 2, skip_invalid=True).count() == 2


def test_invalid_pool_dropped_by_upstream_join_does_not_raise(spark, aged):
    filtered_df = aged(0, -1).join(
        spark.range(1).toDF("pool_id").repartition(2), "pool_id"
    )
    assert len(project(psa(), filtered_df, 2).collect()) == 2


@pytest.mark.parametrize("inline_values", ["100000", "30"], ids=["inlined", "tiled"])
def test_streaming_projection_matches_batch(
    spark, awkward_dir, table, setting, inline_values
):
    def project_speeds(pools_df):
        speeds_df = project(
            SEASONED_CURVE, pools_df, 12, table("scenarios"), skip_invalid=True
        )
        return speeds_df.select("update_id", "scenario_id", "t", "smm")

    def compute_incentives(pools_df):
        measure = Measure(
            lambda block, path: [block["wac"] - path], ["incentive"], 12, step="t"
        )
        return compute_pool_measure(
            filter_live_pools(pools_df), measure, table("scenarios"), keep=["update_id"]
        )

    setting("spark.poolspeed.inlineValues", inline_values)
    for transform in (project_speeds, compute_incentives):
        writer = transform(stream_table(spark, awkward_dir, "pool_updates")).writeStream
        writer.trigger(availableNow=True).start(
            format="memory", queryName="out"
        ).awaitTermination()
        assert_results_equal(spark.table("out"), transform(table("pool_updates")))


@pytest.mark.parametrize(
    ("model", "call"),
    [
        (psa(20), "project_psa(age, 20, 31)"),
        (const_cpr(0.06), "project_const_cpr(0.06, 31)"),
        (
            SEASONED_CURVE,
            "project_refi_scurve(age, wac, array_repeat(0.05D, 31), .05, .45, .0075, 400, 30, 31)",
        ),
    ],
)
def test_sql_functions_match_dataframe_api_exactly(spark, aged, rates, model, call):
    register_sql(spark)
    sql_df = spark.sql(
        f"SELECT pool_id, m.* FROM {{tape}}, LATERAL {call} m", tape=aged(0, 20)
    )
    api_df = project(model, aged(0, 20), 31, rates([0.05] * 31))
    for column in ("smm", "cpr"):
        assert (to_matrix(sql_df, column) == to_matrix(api_df, column)).all()


@pytest.mark.parametrize(
    ("call", "message"),
    [
        ("project_psa(0, -1, 3)", "speed multiple must be >= 0, got -1.000000"),
        ("project_psa(0, double('NaN'), 3)", "speed multiple"),
        ("project_psa(0, 1, 0)", "horizon"),
        ("project_psa(NULL, 1, 3)", "age out of range"),
        ("project_const_cpr(1.5, 3)", "annual CPR"),
        (
            "project_refi_scurve(0, 0.06, array(0.05D), .05, .45, 0, 400, 0, 2)",
            "short path",
        ),
        (
            "project_refi_scurve(0, 0.06, array(0.05D, NULL), .05, .45, 0, 400, 0, 2)",
            "short path",
        ),
        (
            "project_refi_scurve(0, 0, array(double('nan')), .05, .45, 0, 400, 0, 1)",
            "short path",
        ),
        (
            "project_refi_scurve(0, 0.06, array(0.05D), .50, .45, 0, 400, 0, 1)",
            "floor <= ceiling",
        ),
    ],
)
@pytest.mark.parametrize("wanted", ["*", "t", "count(*)"])
def test_sql_functions_reject_invalid_arguments(spark, wanted, call, message):
    register_sql(spark)
    with pytest.raises(PySparkException, match=message):
        spark.sql(f"SELECT {wanted} FROM {call}").collect()


def test_sql_functions_convert_between_cpr_and_smm(spark):
    register_sql(spark)
    row = spark.sql(
        "SELECT cpr_to_smm(0.06), smm_to_cpr(0.005143012831823), smm_to_cpr(1)"
    ).first()
    close(row, [0.005143012831823, 0.06, 1])
