import os

import pytest

from poolspeed import build_session
from poolspeed.sources.tables import read_table
from tests.support.awkward import generate_edge_case_tables, write_tables


def generated_data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest generated dataset."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the directory of a dataset large enough to measure a fit's or estimate's accuracy."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, extreme values, ties, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark, awkward_dir):
    """Return a function that reads an edge-case table by name."""
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark session config for the duration of a test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
