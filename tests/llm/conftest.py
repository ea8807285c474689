import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def crowded(spark):
    """Return distinct texts with skewed ids: a third share one id and another third are null."""
    bucket = F.col("id") % 3
    doc_id = F.when(bucket == 0, -1).when(bucket == 1, F.col("id")).alias("doc_id")
    text = F.format_string("text %d", "id").alias("text")
    return spark.range(9000).select(doc_id, text, F.lit("web").alias("source"))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents_of(spark):
    """Return a function that builds a documents DataFrame from texts, using their indices as ids."""
    return lambda texts: spark.createDataFrame(
        [*enumerate(texts)], "doc_id bigint, text string"
    )


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
