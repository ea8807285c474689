"""Schema, defaults and validation rules for the pool tape, a table with one row per pool.

There are three increasingly strict validation levels. Projection requires a valid age and term,
rate-driven models also require a finite WAC, and cash flows require an outstanding loan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from poolspeed import status
from poolspeed.functions.columns import truncate_to_bigint
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    first_failure_reason,
    is_finite,
    is_fraction,
    is_positive,
    is_uint32,
)

# Default values for optional fields that are missing or null.
DEFAULTS = {"original_term": 360, "balance": 0.0, "wac": 0.0, "note_rate": 0.0}

FIELDS = ("age", *DEFAULTS)
MONTH_FIELDS = ("age", "original_term")

# Marks a non-numeric term so that it fails the range check; a null would default to 360.
_INVALID_TERM_SENTINEL = -(1 << 62)


def cast_pool_fields(df: DataFrame) -> dict[str, Column]:
    """Cast the five pool fields to their schema types, null if absent. Only ``age`` is required."""
    if "age" not in df.columns:
        raise KeyError(f"a tape needs an 'age' column, but this one has {df.columns}")
    return {name: _cast_field(df, name) for name in FIELDS}


def pool_tape(df: DataFrame, default_count_col: str | None = None) -> DataFrame:
    """Conform a DataFrame to the pool schema by casting the five fields and applying defaults.

    Other columns and invalid values pass through. Fractional months are truncated toward zero.
    Blank strings become null and other non-numeric strings become NaN. A NaN age is treated as
    missing, and a NaN term as out of range.
    """
    typed_cols = cast_pool_fields(df)
    conformed_cols = {"age": typed_cols["age"]}
    conformed_cols |= {
        name: F.coalesce(typed_cols[name], F.lit(value))
        for name, value in DEFAULTS.items()
    }
    if default_count_col:
        conformed_cols[default_count_col] = sum(
            typed_cols[name].isNull().cast("int") for name in DEFAULTS
        )
    return df.withColumns(conformed_cols)


def projection_rules(needs_scenario: bool = False) -> list[ValidationRule]:
    """Return the validation rules a conformed pool must pass to be projected."""
    rules = [
        ValidationRule("age missing", F.col("age").isNotNull()),
        ValidationRule("age out of range", is_uint32(F.col("age"))),
        ValidationRule("term out of range", is_uint32(F.col("original_term"))),
    ]
    if needs_scenario:
        rules.append(ValidationRule("wac not finite", is_finite(F.col("wac"))))
    return rules


def cashflow_rules() -> list[ValidationRule]:
    """Return the validation rules a conformed pool must pass to generate cash flows."""
    return [
        *projection_rules(),
        ValidationRule("matured", F.col("age") < F.col("original_term")),
        ValidationRule("balance not positive", is_positive(F.col("balance"))),
        ValidationRule("wac out of range", is_fraction(F.col("wac"))),
    ]


def filter_valid_pools(df: DataFrame, needs_scenario: bool = False) -> DataFrame:
    """Conform the pools and keep those that pass the projection rules."""
    return pool_tape(df).where(all_rules_pass(projection_rules(needs_scenario)))


def filter_live_pools(df: DataFrame) -> DataFrame:
    """Conform the pools and keep those that pass the cash flow rules."""
    return pool_tape(df).where(all_rules_pass(cashflow_rules()))


def pool_rejects(
    df: DataFrame,
    rules: Sequence[ValidationRule] | None = None,
    key: Sequence[str] = ("pool_id",),
) -> DataFrame:
    """Return the pools that fail validation, each with its first failure reason.

    ``bad_value`` holds the out-of-range age or term, and ``detail`` lists the pool's field values.
    """
    reason = F.col("reason")
    bad_value = F.when(reason == "age out of range", F.col("age")).when(
        reason == "term out of range",
        F.nullif("original_term", F.lit(_INVALID_TERM_SENTINEL)),
    )
    detail = F.format_string(
        "%s: age %s, term %s, balance %s, wac %s",
        reason,
        "age",
        "original_term",
        "balance",
        "wac",
    )
    return (
        pool_tape(df)
        .withColumn("reason", first_failure_reason(rules or projection_rules()))
        .where(reason.isNotNull())
        .select(
            *key,
            F.lit(status.INVALID_ARGUMENT).alias("status"),
            reason,
            bad_value.alias("bad_value"),
            detail.alias("detail"),
        )
    )


def _cast_field(df: DataFrame, name: str) -> Column:
    target_type = "bigint" if name in MONTH_FIELDS else "double"
    if name not in df.columns:
        return F.lit(None).cast(target_type)
    source_col = F.col(name)
    source_type = df.schema[name].dataType
    if isinstance(source_type, IntegralType):
        return source_col.cast(target_type)
    numeric_col = source_col.try_cast("double")
    if isinstance(source_type, StringType):
        numeric_col = F.when(
            F.trim(source_col) != "", F.coalesce(numeric_col, F.lit(float("nan")))
        )
    if name == "original_term":
        return F.when(F.isnan(numeric_col), _INVALID_TERM_SENTINEL).otherwise(
            truncate_to_bigint(numeric_col)
        )
    return truncate_to_bigint(numeric_col) if name == "age" else numeric_col
