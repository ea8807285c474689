"""Rate scenarios, each with a ``scenario_id`` and a ``mortgage_rate`` array indexed by month."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.rules import is_false_or_null, is_finite
from poolspeed.operators.sweep import Cases

RatePredicate = Callable[[Column], Column]


def explode_scenario_paths(scenarios: DataFrame) -> DataFrame:
    """Explode paths into one row per scenario and month, without validating the rates."""
    return scenarios.select(
        "scenario_id",
        F.size("mortgage_rate").cast("bigint").alias("n_months"),
        F.posexplode("mortgage_rate").alias("t", "rate"),
    ).select(
        "scenario_id",
        F.col("t").cast("bigint"),
        F.col("rate").alias("mortgage_rate"),
        "n_months",
    )


def months_covered(is_valid_rate: RatePredicate = is_finite) -> Column:
    """Return the number of months before a scenario's first missing or invalid rate."""
    invalid_flags = F.transform(
        "mortgage_rate", lambda rate: is_false_or_null(is_valid_rate(rate))
    )
    return F.coalesce(
        F.array_position(F.array_append(invalid_flags, True), True) - 1, F.lit(0)
    )


def filter_usable_scenarios(
    scenarios: DataFrame, horizon: int, is_valid_rate: RatePredicate = is_finite
) -> DataFrame:
    """Keep scenarios that cover the horizon and truncate them to it. Paths are never padded."""
    truncated_path = F.slice("mortgage_rate", 1, horizon).cast("array<double>")
    return scenarios.where(months_covered(is_valid_rate) >= horizon).withColumn(
        "mortgage_rate", truncated_path
    )


def find_short_paths(scenarios: DataFrame, horizon: int) -> DataFrame:
    """Return the scenarios that do not cover the horizon, with the number of months they cover."""
    return scenarios.select(
        "scenario_id",
        F.lit(status.SHORT_PATH).alias("status"),
        months_covered().alias("n_months"),
        F.lit(horizon).alias("horizon"),
    ).where(F.col("n_months") < horizon)


def build_scenario_cases(scenarios: DataFrame, horizon: int) -> Cases:
    """Build the ``Cases`` for a sweep from the usable scenarios."""
    usable_scenarios = filter_usable_scenarios(scenarios, horizon).select(
        "scenario_id", "mortgage_rate"
    )
    return Cases(usable_scenarios, ["scenario_id"], width=horizon + 1)


def collect_first_paths(
    scenarios: DataFrame,
    horizon: int,
    limit: int,
    is_valid_rate: RatePredicate = is_finite,
) -> list[list[float]]:
    """Collect the rate paths of up to ``limit`` usable scenarios, lowest ``scenario_id`` first."""
    usable_scenarios = filter_usable_scenarios(
        scenarios, horizon, is_valid_rate
    ).orderBy("scenario_id")
    return [
        row.mortgage_rate
        for row in usable_scenarios.select("mortgage_rate").take(limit)
    ]


def get_base_path(
    scenarios: DataFrame, horizon: int, is_valid_rate: RatePredicate = is_finite
) -> list[float] | None:
    """Return the rates of the base case (the usable scenario with the lowest ID), or None."""
    return next(iter(collect_first_paths(scenarios, horizon, 1, is_valid_rate)), None)
