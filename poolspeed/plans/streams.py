"""Standard runs for the streaming jobs. Each processes all available input and then stops.

Rerunning with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from poolspeed.models import psa
from poolspeed.operators.configs import get_latest_house_curves
from poolspeed.plans.house import FULL_TERM, SCURVE
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables, stream_table
from poolspeed.streaming.pool_feed import (
    BookSpeeds,
    FeedMonitor,
    StaleRequests,
    UpdateProjection,
)
from poolspeed.streaming.rate_feed import ScenarioReadiness
from poolspeed.streaming.report_feed import Recalibration, ServicerSpeeds, SpeedAlerts


def stream_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project 12 months at 100 PSA for every new or changed pool record."""
    job = UpdateProjection(
        spark, output or new_output_path(spark, "update_speeds"), psa(1.0), 12
    )
    return job.catch_up(stream_table(spark, data_dir, "pool_updates"))


def stream_book_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each book's balance and next month's speed at 100 PSA from the change feed."""
    pools = read_table(spark, data_dir, "pools")
    job = BookSpeeds(
        spark, output or new_output_path(spark, "book_speeds"), psa(1.0), pools
    )
    return job.catch_up(stream_table(spark, data_dir, "pool_updates"))


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the change feed's updates, deletes, invalid records and late arrivals per hour."""
    job = FeedMonitor(spark, output or new_output_path(spark, "feed_monitor"))
    return job.catch_up(stream_table(spark, data_dir, "pool_updates"))


def stream_stale_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find requests made stale by a backdated update to their book that arrived within a week."""
    job = StaleRequests(
        spark, output or new_output_path(spark, "stale_requests"), within_hours=168
    )
    requests = stream_table(spark, data_dir, "run_requests")
    return job.catch_up(requests, stream_table(spark, data_dir, "pool_updates"))


def stream_scenario_readiness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track which published rate paths cover 360 months and when each became complete."""
    job = ScenarioReadiness(
        spark, output or new_output_path(spark, "scenario_readiness"), FULL_TERM
    )
    return job.catch_up(stream_table(spark, data_dir, "rate_points"))


def stream_realized_speeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each servicer's monthly realized speed, applying all corrections received so far."""
    job = ServicerSpeeds(spark, output or new_output_path(spark, "servicer_speeds"))
    return job.catch_up(stream_table(spark, data_dir, "remittances"))


def stream_speed_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on each streak of three or more months in which a pool prepaid faster than 300 PSA."""
    job = SpeedAlerts(
        spark, output or new_output_path(spark, "speed_alerts"), 3.0, min_months=3
    )
    return job.catch_up(stream_table(spark, data_dir, "remittances"))


def stream_model_recalibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest house S-curve version and each recalibration triggered by model drift."""
    configs, market_rates = read_tables(
        spark, data_dir, "model_configs", "market_rates"
    )
    (model,) = get_latest_house_curves(configs, 1) or [SCURVE]
    job = Recalibration(
        spark, output or new_output_path(spark, "recalibration"), model, market_rates
    )
    return job.catch_up(stream_table(spark, data_dir, "remittances"))
