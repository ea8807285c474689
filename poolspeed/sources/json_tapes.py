"""Parse JSON tapes: one object mapping field names to equal-length arrays, one element per pool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.columns import truncate_to_bigint
from poolspeed.functions.rules import (
    ValidationRule,
    is_false_or_null,
    first_failure_reason,
    is_uint32,
)
from poolspeed.operators.tape import FIELDS

_TAPE_SCHEMA = ", ".join(f"{name}: array<double>" for name in FIELDS)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_tapes(files_df: DataFrame) -> DataFrame:
    """Parse ``file_text`` into one array column per field and a file-level ``status``."""
    parsed = F.struct(
        F.from_json(
            "file_text",
            f"struct<{_TAPE_SCHEMA}, corrupt: string>",
            _STRICT_JSON_OPTIONS,
        ).alias("tape"),
        _is_single_json_object(F.col("file_text")).alias("is_one_object"),
    )
    tape = F.col("tape")
    is_well_formed = F.col("is_one_object") & tape["corrupt"].isNull()
    lengths = [F.array_size(name) for name in FIELDS]
    rules = [
        ValidationRule("malformed", is_well_formed),
        ValidationRule("missing age", F.col("age").isNotNull()),
        ValidationRule("unequal lengths", F.least(*lengths) == F.greatest(*lengths)),
        ValidationRule("empty", F.array_size("age") > 0),
    ]
    return (
        # The generator blocks predicate pushdown, so each file is parsed only once.
        files_df.select("*", F.inline_outer(F.array(parsed)))
        .withColumns({name: tape[name] for name in FIELDS})
        .withColumn("status", F.coalesce(first_failure_reason(rules), F.lit(status.OK)))
        .drop("file_text", "tape", "is_one_object")
    )


def summarize_tape_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, with total and invalid pool counts for accepted files."""

    def is_invalid(pool: Column) -> Column:
        age, term = pool["age"], pool["original_term"]
        return is_false_or_null(
            is_uint32(truncate_to_bigint(age))
            & (term.isNull() | is_uint32(truncate_to_bigint(term)))
        )

    counts = {
        "n_pools": F.size("age"),
        "n_bad": F.size(F.filter(_zip_pool_fields(), is_invalid)),
    }
    is_accepted = F.col("status") == status.OK
    return parsed_df.withColumns(
        {
            name: F.when(is_accepted, count).cast("bigint")
            for name, count in counts.items()
        }
    ).drop(*FIELDS)


def explode_tape_pools(parsed_df: DataFrame) -> DataFrame:
    """Explode each accepted file into one row per pool, with a 0-based ``row_no``."""
    return (
        parsed_df.where(F.col("status") == status.OK)
        .select("file_id", F.posexplode(_zip_pool_fields()).alias("row_no", "pool"))
        .select("file_id", F.col("row_no").cast("bigint"), "pool.*")
    )


def _is_single_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by a sentinel, which parses as the second element only after
    exactly one complete value. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = F.sha2(text, 256)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(', {"seal": "'), sentinel, F.lit('"}]')
    )
    parsed_items = F.from_json(
        wrapped_json, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    )

    def is_object_then_sentinel(items: Column) -> Column:
        return (
            (F.size(items) == 2)
            & F.get(items, 0).isNotNull()
            & (F.get(items, 1).seal == sentinel)
        )

    return F.exists(F.array(parsed_items), is_object_then_sentinel)


def _zip_pool_fields() -> Column:
    empty_array = F.array().cast("array<double>")
    return F.arrays_zip(*(F.coalesce(name, empty_array).alias(name) for name in FIELDS))
