"""Standard runs for realized prepayment speeds, model backtests and dealer quotes."""

from pyspark.sql import DataFrame, SparkSession

from poolspeed.jobs.summaries import store_realized_speeds
from poolspeed.operators import observed, quotes, reports
from poolspeed.plans.house import SCURVE
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables


def realized_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each pool's realized speed per reported month, as SMM, CPR and PSA multiple."""
    remittances = read_table(spark, data_dir, "remittances")
    return store_realized_speeds(
        remittances, output or new_output_path(spark, "realized_speeds")
    )


def trailing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's trailing 3-month and 12-month CPR as of each report."""
    return reports.compute_trailing_speeds(read_table(spark, data_dir, "remittances"))


def implied_psa_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the constant PSA multiple that matches each pool's total reported prepayments."""
    return reports.solve_implied_psa_speeds(read_table(spark, data_dir, "remittances"))


def remittance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remittance reports that do not reconcile with the pool's previous report."""
    return reports.find_remittance_breaks(read_table(spark, data_dir, "remittances"))


def observed_seasoning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realized speed by loan age with the PSA ramp."""
    return observed.compute_seasoning_curve(read_table(spark, data_dir, "remittances"))


def observed_scurve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each servicer's realized speed on seasoned pools, by refinancing incentive."""
    return observed.compute_servicer_scurves(
        *read_tables(spark, data_dir, "remittances", "market_rates")
    )


def observed_burnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure burnout as realized speed relative to the S-curve, by time spent in the money."""
    tables = read_tables(spark, data_dir, "remittances", "market_rates")
    return observed.compute_burnout_curve(SCURVE, *tables)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid model configuration against realized speeds, by month."""
    tables = read_tables(
        spark, data_dir, "model_configs", "remittances", "market_rates"
    )
    return observed.backtest(*tables)


def servicer_speed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servicers from fastest to slowest prepayment speed, adjusted for pool mix."""
    return observed.rank_servicers(read_table(spark, data_dir, "remittances"))


def speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly pool CPRs for each servicer."""
    return observed.estimate_speed_quantiles(read_table(spark, data_dir, "remittances"))


def fast_pool_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pools with a month above 4% SMM, by servicer and year and in total."""
    return observed.estimate_fast_pool_counts(
        read_table(spark, data_dir, "remittances")
    )


def smm_to_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly SMM quotes to annual CPR."""
    return quotes.convert_smm_quotes_to_cpr(read_table(spark, data_dir, "speed_quotes"))


def cpr_to_smm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert annual CPR quotes to monthly SMM."""
    return quotes.convert_cpr_quotes_to_smm(read_table(spark, data_dir, "speed_quotes"))


def quote_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, minimum and maximum dealer CPR for each quoted pool."""
    return quotes.compute_quote_consensus(
        *read_tables(spark, data_dir, "speed_quotes", "pools")
    )


def quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's realized speed with each dealer's latest quote in the prior 60 days."""
    tables = read_tables(spark, data_dir, "speed_quotes", "remittances")
    return quotes.compute_quote_accuracy(*tables, lookback_days=60)
