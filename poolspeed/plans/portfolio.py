"""Standard runs for portfolio composition and refinancing exposure."""

from pyspark.sql import DataFrame, SparkSession

from poolspeed.models import psa
from poolspeed.operators import portfolio
from poolspeed.operators.cohorts import build_peer_clusters
from poolspeed.operators.loans import compare_loan_and_pool_speeds
from poolspeed.plans.house import BEHAVIORAL, SCURVE
from poolspeed.sources.output import Output
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables


def tape_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify the tape by term, coupon and seasoning, with subtotals and next month's 100 PSA speed."""
    return portfolio.stratify(psa(1.0), read_table(spark, data_dir, "pools"))


def refi_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's refinancing exposure at a 75 bp threshold, for market rates of 3% to 8%."""
    pools = read_table(spark, data_dir, "pools")
    return portfolio.compute_refi_exposure(
        pools, "book_id", range(300, 801, 25), threshold_bp=75
    )


def refi_trigger_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the market rate at which each book would prepay at 20% CPR."""
    pools = read_table(spark, data_dir, "pools")
    return portfolio.solve_trigger_rates(
        SCURVE, pools, "book_id", target_cpr=0.2, highest_rate=0.2
    )


def speed_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each book's 36-month behavioral speeds into turnover, refinancing and burnout."""
    tables = read_tables(spark, data_dir, "pools", "scenarios")
    return portfolio.compute_speed_attribution(BEHAVIORAL, *tables, "book_id", 36)


def loan_level_speed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loan-level and pool-level projections of each pool's mean 12-month speed."""
    return compare_loan_and_pool_speeds(
        SCURVE, *read_tables(spark, data_dir, "loans", "scenarios"), 12
    )


def pool_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each live pool to one of 16 peer clusters, and write the cluster sizes and means."""
    assignments, clusters = build_peer_clusters(
        read_table(spark, data_dir, "pools"), 16
    )
    Output(spark, output or new_output_path(spark, "peer_groups")).store(
        "clusters", clusters
    )
    return assignments
