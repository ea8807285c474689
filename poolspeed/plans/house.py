"""In-house modeling assumptions shared by the standard runs."""

from pyspark.sql import DataFrame, SparkSession

from poolspeed.functions.rules import is_finite
from poolspeed.models import Behavioral, RefiSCurve
from poolspeed.operators.scenarios import RatePredicate, get_base_path
from poolspeed.sources.tables import read_tables

FULL_TERM = 360
PSA_LADDER = (0, 50, 100, 200, 400, 1000)

SCURVE = RefiSCurve(seasoning_months=30, model_version=2)

# Housing turnover peaks from May to August. Projections start in September.
BEHAVIORAL = Behavioral(
    SCURVE,
    beta=5.0,
    month_factors=tuple(1.2 if 5 <= month <= 8 else 0.9 for month in range(1, 13)),
    start_month=9,
)


def load_base_case(
    spark: SparkSession,
    data_dir: str,
    horizon: int,
    is_valid_rate: RatePredicate = is_finite,
) -> tuple[DataFrame, list[float]]:
    """Load the tape and base scenario rates, or an empty tape and zero rates if no scenario is usable."""
    pools, scenarios = read_tables(spark, data_dir, "pools", "scenarios")
    rates = get_base_path(scenarios, horizon, is_valid_rate)
    return (pools, rates) if rates else (pools.limit(0), [0.0] * horizon)
