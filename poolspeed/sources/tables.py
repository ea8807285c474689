"""Schemas and readers for the input tables, each a Parquet file or directory in ``data_dir``."""

from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

SCHEMAS = {
    "pool_updates": """update_id bigint, pool_id bigint, is_deleted boolean, changed_at timestamp,
        received_at timestamp, book_id bigint, age bigint, original_term bigint, balance double,
        wac double, note_rate double""",
    "tape_files": "file_id bigint, file_format string, received_at timestamp, file_text string",
    "loans": """loan_id bigint, pool_id bigint, age bigint, original_term bigint, balance double,
        note_rate double, credit_score int, ltv double, paid_off boolean""",
    "remittances": """report_id bigint, pool_id bigint, servicer_id bigint, report_month date,
        received_at timestamp, age bigint, wac double, begin_balance decimal(15,2),
        scheduled_principal decimal(15,2), prepaid_principal decimal(15,2)""",
    "market_rates": "report_month date, mortgage_rate double",
    "model_configs": """config_id bigint, model_name string, model_version bigint,
        model_type string, param double, scurve_floor double, scurve_ceiling double,
        scurve_midpoint double, scurve_steepness double, scurve_seasoning_months double,
        submitted_at timestamp""",
    "scenarios": """scenario_id bigint, scenario_name string, probability double,
        mortgage_rate array<double>""",
    "rate_points": "scenario_id bigint, t bigint, mortgage_rate double, published_at timestamp",
    "run_requests": """request_id bigint, requested_at timestamp, book_id bigint,
        config_id bigint, scenario_id bigint, horizon int""",
    "speed_quotes": """quote_id bigint, pool_id bigint, dealer string, quoted_at timestamp,
        speed_unit string, speed double, speed_curve array<double>""",
}

# By default, Spark's file source skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"
_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; columns missing from older files are null.

    Tapes have no declared schema, because their columns vary and one without an ``age`` column
    must be rejected.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with no file age limit. Batch size defaults to scale with cores."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def tape_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence] | pd.DataFrame
) -> DataFrame:
    """Create a tape from equal-length in-memory columns. ``pool_id`` defaults to the row index."""
    table = pa.table({name: columns[name] for name in columns})
    if "pool_id" not in table.column_names:
        table = table.add_column(
            0, "pool_id", pa.array(range(table.num_rows), pa.int64())
        )
    return spark.createDataFrame(table)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
