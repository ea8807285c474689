"""Validate, deduplicate and track the versions of model configurations stored in a table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    is_false_or_null,
    first_failure_reason,
    is_finite,
    is_fraction,
    is_uint32,
)
from poolspeed.models.configured import (
    CONST_CPR,
    PARAMETER_COLUMNS,
    PSA,
    REFI_SCURVE,
    SCURVE_COLUMNS,
    model_from_config,
)
from poolspeed.models.rate_driven import RefiSCurve
from poolspeed.operators.sweep import Cases

VERSION_KEY = ["model_name", "model_version"]
MODEL_COLUMNS = ("config_id", "model_version", *PARAMETER_COLUMNS)


def conform_configs(configs: DataFrame) -> DataFrame:
    """Add columns missing from older schemas as nulls, and default ``model_version`` to 0."""

    def cast_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in configs.columns else F.lit(None)).cast(data_type)

    columns = {
        name: cast_or_null(name, "double") for name in ("param", *SCURVE_COLUMNS)
    }
    columns["model_version"] = F.coalesce(
        cast_or_null("model_version", "bigint"), F.lit(0)
    )
    return configs.withColumns(columns)


def is_rate_driven() -> Column:
    """Return a predicate for configurations that require a rate scenario."""
    return F.col("model_type") == REFI_SCURVE


def config_rules() -> list[ValidationRule]:
    """Return validation rules for conformed configs, ignoring values unused by the model type."""
    model_type = F.col("model_type")
    param = F.col("param")
    floor, ceiling, midpoint, steepness, seasoning = map(F.col, SCURVE_COLUMNS)
    has_valid_bounds = (floor >= 0.0) & (floor <= ceiling) & (ceiling <= 1.0)
    has_finite_params = (
        is_finite(midpoint) & is_finite(steepness) & is_finite(seasoning)
    )
    return [
        ValidationRule("unknown type", model_type.isin(CONST_CPR, PSA, REFI_SCURVE)),
        ValidationRule("bad cpr", (model_type != CONST_CPR) | is_fraction(param)),
        ValidationRule(
            "bad speed", (model_type != PSA) | ((param >= 0.0) & ~F.isnan(param))
        ),
        ValidationRule(
            "bad scurve",
            (model_type != REFI_SCURVE) | (has_valid_bounds & has_finite_params),
        ),
    ]


def filter_valid_configs(configs: DataFrame) -> DataFrame:
    """Return the conformed configurations that pass validation."""
    return conform_configs(configs).where(all_rules_pass(config_rules()))


def build_config_cases(valid_configs: DataFrame) -> Cases:
    """Convert valid configurations to sweep cases, dropping free-text columns to bound the size."""
    return Cases(
        valid_configs.select(*MODEL_COLUMNS), ["config_id"], width=len(MODEL_COLUMNS)
    )


def get_rejected_configs(configs: DataFrame) -> DataFrame:
    """Return invalid configurations with the error message that building each model would raise."""
    reason = F.col("reason")
    param = F.coalesce("param", F.lit(float("nan")))
    scurve_params = F.array(*SCURVE_COLUMNS).cast("string")
    detail = (
        F.when(reason == "bad cpr", F.format_string(status.INVALID_CPR_MESSAGE, param))
        .when(
            reason == "bad speed", F.format_string(status.INVALID_SPEED_MESSAGE, param)
        )
        .when(
            reason == "bad scurve",
            F.concat(F.lit(f"{status.INVALID_SCURVE_MESSAGE}, got "), scurve_params),
        )
        .otherwise(F.format_string("unknown model type: '%s'", "model_type"))
    )
    return (
        conform_configs(configs)
        .withColumn("reason", first_failure_reason(config_rules()))
        .where(reason.isNotNull())
        .select(
            "config_id",
            F.lit(status.INVALID_ARGUMENT).alias("status"),
            reason,
            detail.alias("detail"),
        )
    )


def deduplicate_versions(configs: DataFrame) -> DataFrame:
    """Keep the earliest submitted valid configuration for each model name and version."""
    first_config = F.min(F.struct("config_id", *PARAMETER_COLUMNS)).alias("first")
    named_configs = filter_valid_configs(configs).where(F.col("model_name").isNotNull())
    return (
        named_configs.groupBy(*VERSION_KEY)
        .agg(first_config)
        .select(*VERSION_KEY, "first.*")
    )


def pair_consecutive_versions(configs: DataFrame) -> DataFrame:
    """Pair each model version with its predecessor, with both config IDs. Skip first versions."""
    version_window = Window.partitionBy("model_name").orderBy("model_version")
    return (
        deduplicate_versions(configs)
        .select(
            *VERSION_KEY,
            "config_id",
            F.lag("model_version").over(version_window).alias("previous_version"),
            F.lag("config_id").over(version_window).alias("previous_config_id"),
        )
        .where(F.col("previous_version").isNotNull())
    )


def get_unregistered_versions(configs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the valid versions in ``configs`` that are not yet in the registry."""
    versions = deduplicate_versions(configs).where(is_uint32(F.col("model_version")))
    return versions.join(registry, VERSION_KEY, "left_anti")


def get_registration_outcomes(configs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each configuration's registration outcome, given the registry after ingesting them."""
    param_values = F.when(is_rate_driven(), F.array(*SCURVE_COLUMNS)).otherwise(
        F.array("param")
    )
    model_spec = F.struct("model_type", param_values.alias("values"))
    registered_versions = registry.select(
        *VERSION_KEY,
        F.col("config_id").alias("frozen_id"),
        model_spec.alias("frozen_behavior"),
    )
    is_rejected = (
        is_false_or_null(all_rules_pass(config_rules())) | F.col("frozen_id").isNull()
    )
    outcome = (
        F.when(is_rejected, "rejected")
        .when(F.col("config_id") == F.col("frozen_id"), "registered")
        .when(model_spec == F.col("frozen_behavior"), "unchanged")
        .otherwise("conflict")
    )
    return (
        conform_configs(configs)
        .join(registered_versions, VERSION_KEY, "left")
        .select(
            "config_id",
            *VERSION_KEY,
            outcome.alias("outcome"),
            F.when(~is_rejected, F.col("frozen_id")).alias("frozen_config_id"),
        )
    )


def get_latest_house_curves(configs: DataFrame, count: int) -> list[RefiSCurve]:
    """Return the latest ``count`` versions of the house S-curve (the first S-curve submitted)."""
    curves = deduplicate_versions(configs).where(
        is_rate_driven() & is_uint32(F.col("model_version"))
    )
    first_curve = curves.orderBy("config_id").first()
    if first_curve is None:
        return []
    house_versions = curves.where(F.col("model_name") == first_curve.model_name)
    latest_rows = house_versions.orderBy(F.desc("model_version")).take(count)
    return [model_from_config(row.asDict()) for row in latest_rows]
