"""Tests for the cost of writing large results: sorts, shuffles and output size."""

from contextlib import ExitStack
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolspeed import psa
from poolspeed.operators import blocks
from poolspeed.plans import projections
from poolspeed.session import default_setting

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NUM_COUPONS = 7


@pytest.fixture
def plain_session(spark, setting):
    """Return the Spark session with the concurrent output file writer limit unset."""
    setting(MAX_WRITERS_KEY, "0")
    spark.conf.unset(MAX_WRITERS_KEY)
    return spark


@pytest.fixture
def pools(spark):
    """Return seasoned pools with coupons assigned round-robin."""
    wac = 0.04 + F.col("pool_id") % NUM_COUPONS / 200
    columns = {"age": F.lit(40), "balance": 1e6 + F.col("pool_id"), "wac": wac}
    return spark.range(210).toDF("pool_id").withColumns(columns)


def get_parquet_files(df):
    return [pq.ParquetFile(uri.removeprefix("file://")) for uri in df.inputFiles()]


def assert_clustered_by_coupon(df):
    assert df.inputFiles()
    for file in get_parquet_files(df):
        coupon_runs = [
            coupon
            for coupon, _ in groupby(file.read()["pool_id"].to_numpy() % NUM_COUPONS)
        ]
        assert len(coupon_runs) == len(set(coupon_runs))


def get_write_plan_nodes(spark, output):
    """Return the physical plan of the latest write to the speeds table.

    Only the section from WriteFiles down to the Generate node that produces the months is included.
    """
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    plan = next(
        plan for plan in plans if f"Arguments: file:{output}/speeds/write=" in plan
    )
    return plan[plan.index("WriteFiles") : plan.index("Generate")]


def test_behavioral_projection_is_written_without_sort(
    plain_session, awkward_dir, output
):
    projections.project_behavioral(plain_session, awkward_dir, output)
    assert "Sort" not in get_write_plan_nodes(plain_session, output)
    assert plain_session.conf.get(MAX_WRITERS_KEY, None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(plain_session):
    with ExitStack() as stack:
        with default_setting(plain_session, MAX_WRITERS_KEY, "96"):
            stack.enter_context(default_setting(plain_session, MAX_WRITERS_KEY, "96"))
        assert plain_session.conf.get(MAX_WRITERS_KEY, None) == "96"
    assert plain_session.conf.get(MAX_WRITERS_KEY, None) is None
    plain_session.conf.set(MAX_WRITERS_KEY, "5")
    with default_setting(plain_session, MAX_WRITERS_KEY, "96"):
        assert plain_session.conf.get(MAX_WRITERS_KEY) == "5"
    assert plain_session.conf.get(MAX_WRITERS_KEY) == "5"


def total_file_bytes(df):
    return sum(
        Path(uri.removeprefix("file://")).stat().st_size for uri in df.inputFiles()
    )


def test_custom_rate_projection_is_written_without_sort(
    plain_session, awkward_dir, output
):
    projections.project_custom_rate_state(plain_session, awkward_dir, output)
    assert "Sort" not in get_write_plan_nodes(plain_session, output)
