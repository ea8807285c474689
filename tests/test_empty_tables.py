"""Tests that every standard run handles empty input tables without errors or spurious rows."""

import pytest

from poolspeed.plans.catalog import get_standard_runs
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.parallel import run_for_selected_tests

RUNS = get_standard_runs()


@pytest.fixture(scope="module")
def rows_from_nothing(spark, tmp_path_factory, request):
    input_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables()},
    )
    return run_for_selected_tests(
        request, lambda name: RUNS[name](spark, input_dir).collect()
    )


@pytest.mark.parametrize("name", RUNS)
def test_empty_input_produces_no_data_rows(rows_from_nothing, name):
    initial_version_count = 1 if name == "stream_model_recalibration" else 0
    assert len(rows_from_nothing[name].result()) == initial_version_count
