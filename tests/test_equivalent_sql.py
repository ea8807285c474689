"""Tests that each standard run with a SQL equivalent returns the same result as that query."""

import pytest

from poolspeed.plans.catalog import get_equivalent_sql, get_standard_runs
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.compare import assert_results_equal, run_sql
from tests.support.parallel import run_for_selected_tests

RUNS = get_standard_runs()
STATEMENTS = get_equivalent_sql()

# Convexity divides a second difference by 0.000025, which amplifies floating-point error in prices.
ABSOLUTE_TOLERANCES = {"effective_duration": 1e-8}


def assert_matches_sql(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert_results_equal(
        RUNS[name](spark, data_dir), expected, ABSOLUTE_TOLERANCES.get(name, 1e-12)
    )
    return expected.num_rows


@pytest.fixture(scope="module")
def rows_matched(spark, data_dir, request):
    return run_for_selected_tests(
        request, lambda name: assert_matches_sql(spark, data_dir, name)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_run_matches_equivalent_sql(rows_matched, name):
    assert rows_matched[name].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "project_refi_scurve",
        "project_custom_rate_state",
        "project_models",
        "model_backtest",
    ],
)
def test_run_matches_sql_when_cases_exceed_inline_limit(
    spark, awkward_dir, setting, name
):
    setting("spark.poolspeed.inlineValues", "30")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "project_refi_scurve",
        "project_assigned_models",
        "model_version_impact",
        "effective_duration",
    ],
)
def test_run_matches_sql_without_valid_scenarios(spark, tmp_path, name):
    tables = generate_edge_case_tables() | {"scenarios": [(1, "short", 1.0, [0.05])]}
    assert_matches_sql(spark, write_tables(tmp_path, tables), name)
