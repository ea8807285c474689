"""Prepayment models and speed conversions as Spark SQL functions.

After ``register_sql(spark)``::

    SELECT p.pool_id, m.t, m.smm, m.cpr
    FROM pools p, LATERAL project_psa(p.age, 1.5, 360) m
    WHERE is_valid_pool(p.age, p.original_term)

The functions are defined in SQL, so Spark inlines them: the statement above runs as one stage, with
no join and no Python worker. An invalid parameter, horizon, age or rate path raises an error.
"""

from pyspark.sql import SparkSession

from poolspeed.functions.rules import UINT32_MAX
from poolspeed.functions.speeds import RAMP_MONTHS, RAMP_STEP
from poolspeed.status import (
    INVALID_CPR_MESSAGE,
    INVALID_HORIZON_MESSAGE,
    INVALID_SCURVE_MESSAGE,
    INVALID_SPEED_MESSAGE,
    SHORT_PATH,
)


def _checked_months_sql(*checks: tuple[str, str, str]) -> str:
    """Build SQL that generates one row per month of the horizon, after validating the inputs.

    The first ``(condition, message, value)`` check to fail raises an error. The checks run inside
    the generator because, unlike an unused column, it cannot be pruned by the optimizer.
    """
    error_branches = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN raise_error(format_string('{message}', {value}))"
        for condition, message, value in (
            ("horizon >= 1", INVALID_HORIZON_MESSAGE, "horizon"),
            *checks,
        )
    )
    return f"explode(sequence(0L, CASE {error_branches} ELSE horizon - 1 END)) AS months(t)"


def _is_finite_sql(*values: str) -> str:
    return " AND ".join(f"abs({value}) < double('inf')" for value in values)


_AGE_CHECK = f"age >= 0 AND age <= {UINT32_MAX}", "age out of range: %d", "age"
_FLAT_CPR_CHECK = (
    "annual_cpr >= 0 AND annual_cpr <= 1",
    INVALID_CPR_MESSAGE,
    "annual_cpr",
)
_SPEED_CHECK = "speed >= 0 AND NOT isnan(speed)", INVALID_SPEED_MESSAGE, "speed"
_WAC_CHECK = _is_finite_sql("wac"), "wac must be finite, got %f", "wac"
_RATE_PATH_SQL = "slice(rates, 1, int(horizon))"
# With no match, arrays_overlap returns null if the array has a null, so null rates fail too.
_ALL_RATES_FINITE_SQL = f"NOT arrays_overlap({_RATE_PATH_SQL}, array(double('nan'), double('inf'), double('-inf')))"
_RATES_CHECK = (
    f"size({_RATE_PATH_SQL}) = horizon AND {_ALL_RATES_FINITE_SQL}",
    SHORT_PATH,
    "horizon",
)
_SCURVE_CHECK = (
    "0 <= cpr_floor AND cpr_floor <= cpr_ceiling AND cpr_ceiling <= 1 AND "
    + _is_finite_sql("midpoint", "steepness", "seasoning_months"),
    INVALID_SCURVE_MESSAGE,
    "cpr_floor",
)
_RETURN_SPEEDS_SQL = "RETURNS TABLE (t BIGINT, smm DOUBLE, cpr DOUBLE) RETURN SELECT t, cpr_to_smm(cpr), cpr"

_FUNCTION_DEFINITIONS = (
    "smm_to_cpr(smm DOUBLE) RETURNS DOUBLE RETURN 1D - pow(1D - smm, 12D)",
    "cpr_to_smm(cpr DOUBLE) RETURNS DOUBLE RETURN 1D - pow(1D - cpr, 1D / 12D)",
    f"""is_valid_pool(age BIGINT, original_term BIGINT) RETURNS BOOLEAN
    RETURN age IS NOT NULL AND age >= 0 AND age <= {UINT32_MAX}
       AND (original_term IS NULL OR original_term >= 0 AND original_term <= {UINT32_MAX})""",
    f"""project_const_cpr(annual_cpr DOUBLE, horizon BIGINT) {_RETURN_SPEEDS_SQL}
    FROM (SELECT t, annual_cpr AS cpr FROM {_checked_months_sql(_FLAT_CPR_CHECK)})""",
    f"""project_psa(age BIGINT, speed DOUBLE, horizon BIGINT) {_RETURN_SPEEDS_SQL}
    FROM (
        SELECT t, least(speed * {RAMP_STEP}D * least(age + t + 1, {RAMP_MONTHS}), 1D) AS cpr
        FROM {_checked_months_sql(_SPEED_CHECK, _AGE_CHECK)}
    )""",
    f"""project_refi_scurve(
        age BIGINT, wac DOUBLE, rates ARRAY<DOUBLE>, cpr_floor DOUBLE, cpr_ceiling DOUBLE,
        midpoint DOUBLE, steepness DOUBLE, seasoning_months DOUBLE, horizon BIGINT
    ) {_RETURN_SPEEDS_SQL}
    FROM (
        SELECT t, least((age + t + 1) / greatest(seasoning_months, 1D), 1D)
                  * (cpr_floor + (cpr_ceiling - cpr_floor)
                     / (1D + exp(-steepness * (wac - get(rates, int(t)) - midpoint)))) AS cpr
        FROM {_checked_months_sql(_SCURVE_CHECK, _AGE_CHECK, _WAC_CHECK, _RATES_CHECK)}
    )""",
)


def register_sql(spark: SparkSession) -> None:
    """Register the functions as temporary SQL functions in this session."""
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
