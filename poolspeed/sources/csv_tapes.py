"""Parse CSV tapes: a header row followed by one pool per line, without quoting.

Spark's CSV reader applies one schema to all files and does not provide line numbers. Delivered
files vary in schema and each line needs a validation status, so they are read as text and split
here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.columns import truncate_to_bigint
from poolspeed.functions.rules import (
    ValidationRule,
    first_failure_reason,
    is_finite,
    is_uint32,
)
from poolspeed.operators.tape import DEFAULTS, FIELDS, MONTH_FIELDS
from poolspeed.sources.shared_folder import checkpoint_reliably

POOL_COLUMNS = ("pool_id", *FIELDS)

# ASCII digits only; a decimal may have a sign, a fraction and an exponent.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

_FILE_SPLIT_KEY = ["file_name", "file_block_start"]


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its 1-based ``line_no`` and its file's ``header``.

    ``lines_df`` must come directly from the file scan, with no shuffle. Lines are counted per file
    split and offset by a running total, so no file has to be processed by a single task.
    """
    # Checkpoint the nondeterministic IDs so both sides of the join below see the same positions.
    indexed_df = checkpoint_reliably(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("file_block_start")
    lacks_trailing_newline = F.sum("n_bytes").over(file_window) > F.col("file_size")
    splits_df = (
        indexed_df.groupBy(*_FILE_SPLIT_KEY, "file_size")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("value") + 1).alias("n_bytes"),
            F.max("position").alias("last_position"),
            F.min_by("value", "position").alias("first_line"),
        )
        .select(
            *_FILE_SPLIT_KEY,
            (F.sum("n_lines").over(running_window) - F.col("last_position")).alias(
                "shift"
            ),
            _strip_carriage_return(F.first("first_line").over(running_window)).alias(
                "header"
            ),
            F.when(lacks_trailing_newline, F.sum("n_lines").over(file_window)).alias(
                "open_line"
            ),
        )
    )
    line_no = F.col("position") + F.col("shift")
    value = F.col("value")
    line = F.when(line_no == F.col("open_line"), value).otherwise(
        _strip_carriage_return(value)
    )
    return indexed_df.join(splits_df, _FILE_SPLIT_KEY).select(
        "file_id", "file_name", line_no.alias("line_no"), "header", line.alias("line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and pool columns (null if invalid)."""
    header_names = F.col("names")
    fields = F.col("fields")
    raw_cols = {
        name: F.trim(
            F.get(fields, (F.array_position(header_names, name) - 1).cast("int"))
        )
        for name in POOL_COLUMNS
    }
    pool_id = F.when(
        F.col("pool_id").rlike(_INTEGER_PATTERN), F.col("pool_id").try_cast("bigint")
    )
    rules = [
        ValidationRule("no age column", F.array_contains(header_names, "age")),
        ValidationRule("field count", F.size(fields) == F.size(header_names)),
        ValidationRule("bad value", F.col("pool_id").isNotNull()),
        *(ValidationRule("bad value", is_finite(F.col(name))) for name in FIELDS),
        *(ValidationRule("bad value", is_uint32(F.col(name))) for name in MONTH_FIELDS),
    ]
    pool_cols = (
        F.when(F.col("status") == status.OK, F.col(name)).alias(name)
        for name in POOL_COLUMNS
    )
    return (
        lines_df.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumns(
            {
                "names": F.split(F.trim("header"), " *, *"),
                "fields": F.split("line", ","),
            }
        )
        .withColumns(raw_cols)
        .withColumns(
            {
                "pool_id": pool_id,
                **{name: _parse_numeric_field(name) for name in FIELDS},
            }
        )
        .withColumns({name: truncate_to_bigint(F.col(name)) for name in MONTH_FIELDS})
        .withColumn("status", F.coalesce(first_failure_reason(rules), F.lit(status.OK)))
        .select("file_id", "file_name", "line_no", "status", *pool_cols, "line")
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_numeric_field(name: str) -> Column:
    """Parse a field as a double, using its default if empty or missing and null if malformed."""
    text = F.col(name)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return number.when(text.isNull() | (text == ""), DEFAULTS.get(name))
