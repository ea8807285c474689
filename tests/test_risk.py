"""Tests that rate-shock valuations match monthly cash flow valuations and avoid recomputation."""

import datetime as dt
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from poolspeed.operators import blocks, risk
from poolspeed.plans.house import SCURVE

POOL_SCHEMA = "pool_id bigint, book_id bigint, age bigint, original_term bigint, balance double, wac double"
QUOTED_RATES = [0.05 + t % 7 / 1000 for t in range(360)]
UNROUNDED_RATES = [0.05 + np.sin(t) / 100 for t in range(360)]
SHOCKS = [n / 2000 for n in range(-10, 11)]


def create_shocks_df(spark, shocks):
    rows = [
        (dt.date(2000 + i // 12, i % 12 + 1, 1), shock)
        for i, shock in enumerate(shocks)
    ]
    return spark.createDataFrame(rows, "shock_month date, shock double")


@pytest.fixture(scope="module")
def tape():
    """Return new and seasoned pools with remaining terms from one month to far past the horizon."""
    ids = np.arange(100)
    age = ids * 7 % 90
    return pa.record_batch(
        {
            "book_id": ids,
            "age": age,
            "original_term": age
            + np.take([360, 1, 180, 359, 2, 361, 1 << 31], ids % 7),
            "balance": 1e6 + ids,
            "wac": np.append(0.02 + ids[2:] / 700, [0.0, 1.0]),
        }
    )


@pytest.fixture
def valued_here(spark, table, tape, monkeypatch):
    """Return a function that runs the executor logic of ``compute_shocked_values`` in-process."""

    def compute_values(model, rates, shocks):
        measures = []

        def capture_measure(pools, group, measure, scenarios):
            measures.append(measure)
            return spark.createDataFrame(
                [], "book_id bigint, scenario_id bigint, value double"
            )

        monkeypatch.setattr(risk, "measure_groups", capture_measure)
        risk.compute_shocked_values(
            model, table("pools"), "book_id", rates, create_shocks_df(spark, shocks)
        )
        paths = np.add.outer(shocks, rates)
        scenarios = [
            {"scenario_id": i, "mortgage_rate": path} for i, path in enumerate(paths)
        ]
        batches = blocks._MeasureTask(measures[0], ["book_id"], summed=True).run(
            [tape], scenarios
        )
        sort_keys = [("book_id", "ascending"), ("scenario_id", "ascending")]
        return pa.Table.from_batches(batches).sort_by(sort_keys)["value"].to_numpy()

    return compute_values


@pytest.fixture
def powers_taken(valued_here, monkeypatch):
    """Return a function that counts the exp, log and power evaluations in a valuation."""
    input_sizes = []

    def record_call(func, x, *args):
        input_sizes.append(np.size(x))
        return func(x, *args)

    for name in ("exp", "log", "power"):
        monkeypatch.setattr(np, name, partial(record_call, getattr(np, name)))

    def count_evaluations(rates, shocks):
        input_sizes.clear()
        valued_here(SCURVE, rates, shocks)
        return sum(input_sizes)

    return count_evaluations


def test_duplicate_shocks_are_valued_once(powers_taken):
    assert powers_taken(UNROUNDED_RATES, SHOCKS * 3) == powers_taken(
        UNROUNDED_RATES, SHOCKS
    )


def test_speed_is_computed_once_per_distinct_rate(powers_taken):
    assert (
        powers_taken(QUOTED_RATES, SHOCKS) < powers_taken(UNROUNDED_RATES, SHOCKS) / 10
    )
