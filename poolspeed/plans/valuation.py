"""Standard runs for average life, price, duration, yield, spread and VaR over a 360-month horizon."""

from pyspark.sql import DataFrame, SparkSession

from poolspeed.functions.rules import is_fraction
from poolspeed.models import psa
from poolspeed.operators import risk, valuation
from poolspeed.plans.house import FULL_TERM, PSA_LADDER, SCURVE, load_base_case
from poolspeed.sources.output import Output
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables

_PRICING_SPEED = psa(1.5)


def average_life_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's weighted-average life in years, at speeds from 0 to 1000 PSA."""
    return valuation.compute_average_life(
        read_table(spark, data_dir, "pools"), PSA_LADDER, FULL_TERM
    )


def pool_price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's price and duration at 150 PSA, for yields from 4% to 7%."""
    pools = read_table(spark, data_dir, "pools")
    return valuation.compute_price_and_duration(
        _PRICING_SPEED, pools, (400, 500, 600, 700), FULL_TERM
    )


def effective_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's effective duration and convexity for a 50 bp shift in base-case rates."""
    pools, rates = load_base_case(spark, data_dir, FULL_TERM, is_fraction)
    return valuation.effective_duration(SCURVE, pools, rates, shift=0.005)


def strip_values_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each book's interest-only and principal-only strips under each scenario."""
    tables = read_tables(spark, data_dir, "pools", "scenarios")
    return valuation.compute_strip_values(SCURVE, *tables, "book_id", FULL_TERM)


def yield_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the yield implied by each pool's market price at 150 PSA."""
    pools = read_table(spark, data_dir, "pools")
    return valuation.solve_yield_from_price(_PRICING_SPEED, pools, FULL_TERM)


def option_adjusted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each pool's option-adjusted spread across all scenarios under the S-curve."""
    tables = read_tables(spark, data_dir, "pools", "scenarios")
    return valuation.solve_option_adjusted_spread(SCURVE, *tables, FULL_TERM)


def equivalent_flat_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the flat CPR that gives each pool the same average life as 150 PSA."""
    pools = read_table(spark, data_dir, "pools")
    return valuation.solve_equivalent_flat_cpr(_PRICING_SPEED, pools, FULL_TERM)


def book_value_at_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each book's value under every historical rate shock and return its 99% value at risk."""
    pools, rates = load_base_case(spark, data_dir, FULL_TERM, is_fraction)
    shocks = risk.compute_rate_shocks(read_table(spark, data_dir, "market_rates"))
    shocked_values = risk.compute_shocked_values(
        SCURVE, pools, "book_id", rates, shocks
    )
    stored_values = Output(
        spark, output or new_output_path(spark, "value_at_risk")
    ).store("values", shocked_values)
    return risk.value_at_risk(stored_values, "book_id")
