"""Standard runs that ingest, validate and maintain projection inputs: tapes, models and scenarios."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.jobs.feeds import (
    ProjectionStore,
    ScenarioStore,
    TapeStore,
    split_into_time_batches,
)
from poolspeed.jobs.month_end import close_month
from poolspeed.jobs.registry import merge_into_registry
from poolspeed.jobs.summaries import store_rolled_up_tape
from poolspeed.models import psa
from poolspeed.operators import configs, rate_points, scenarios, tape
from poolspeed.plans.house import FULL_TERM
from poolspeed.sources.inbox import land_files, stream_lines, stream_whole_files
from poolspeed.sources.json_tapes import parse_tapes, summarize_tape_status
from poolspeed.sources.output import Output
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables
from poolspeed.streaming.deliveries import CsvTapeLoad, JsonTapeProjection

_BACKLOG_BATCHES = 3
_CLOSING_MONTH = dt.date(2025, 8, 1)


def pool_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the tape's optional fields with defaults and count the defaulted fields per pool."""
    conformed = tape.pool_tape(read_table(spark, data_dir, "pools"), "n_defaulted")
    passthrough_columns = (
        name for name in ("book_id", "remarks") if name in conformed.columns
    )
    return conformed.select(
        "pool_id", *tape.FIELDS, "n_defaulted", *passthrough_columns
    )


def pool_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools that cannot be projected because their age or term is invalid."""
    return tape.pool_rejects(read_table(spark, data_dir, "pools"))


def model_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model configurations that fail validation."""
    return configs.get_rejected_configs(read_table(spark, data_dir, "model_configs"))


def model_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register each new model version for good, and say what became of every submission."""
    submissions = read_table(spark, data_dir, "model_configs")
    return merge_into_registry(
        submissions, output or new_output_path(spark, "registry")
    )


def csv_tape_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the delivered CSV tapes, load new files, and return each line's validation status."""
    output = output or new_output_path(spark, "csv_tapes")
    inbox = _land_tape_files(spark, data_dir, "csv", output)
    return CsvTapeLoad(spark, output).catch_up(stream_lines(spark, inbox, "csv"))


def json_tape_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered JSON tape at file level and quarantine the rejected files."""
    files = _read_tape_files(spark, data_dir, "json").select("file_id", "file_text")
    out = Output(spark, output or new_output_path(spark, "json_checks"))
    file_statuses = out.store("verdicts", summarize_tape_status(parse_tapes(files)))
    rejected = file_statuses.where(F.col("status") != status.OK).select(
        "file_id", "status"
    )
    out.store("rejected_files", files.join(rejected, "file_id"))
    return file_statuses


def json_tape_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the delivered JSON tapes and write 12-month projections at 100 PSA for new files."""
    output = output or new_output_path(spark, "json_tapes")
    inbox = _land_tape_files(spark, data_dir, "json", output)
    job = JsonTapeProjection(spark, output, psa(1.0), 12)
    return job.catch_up(stream_whole_files(spark, inbox, "json"))


def loans_to_pools(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate loans into pools, reconcile them with the reported tape, and write the result."""
    loans, pools = read_tables(spark, data_dir, "loans", "pools")
    rolled_up = store_rolled_up_tape(
        loans, pools, output or new_output_path(spark, "rolled_up")
    )
    return rolled_up.drop("original_term")


def month_end_tape(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the month-end tape from remittances through August 2025 and reconcile each pool."""
    tables = read_tables(spark, data_dir, "remittances", "pools")
    return close_month(
        *tables, _CLOSING_MONTH, output or new_output_path(spark, "month_end")
    )


def tape_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored tape in arrival order."""
    pools, updates = read_tables(spark, data_dir, "pools", "pool_updates")
    store = TapeStore(spark, output or new_output_path(spark, "tape"))
    store.start_from(pools)
    for batch in split_into_time_batches(updates, "received_at", _BACKLOG_BATCHES):
        store.merge(batch)
    store.entries.compact()
    return store.read()


def projection_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored 36-month projection at 100 PSA, recomputing only the changed pools."""
    pools, updates = read_tables(spark, data_dir, "pools", "pool_updates")
    store = ProjectionStore(
        spark, output or new_output_path(spark, "projection"), psa(1.0), 36
    )
    store.start_from(pools)
    store.refresh(updates)
    return store.read()


def scenario_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the planning scenarios into one row per scenario and month."""
    return scenarios.explode_scenario_paths(read_table(spark, data_dir, "scenarios"))


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each published path has exactly one usable rate for each of 360 months."""
    return rate_points.check_scenario_coverage(
        read_table(spark, data_dir, "rate_points"), FULL_TERM
    )


def scenario_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge published rate points and revisions into a store with one ordered path per scenario."""
    points = read_table(spark, data_dir, "rate_points")
    store = ScenarioStore(spark, output or new_output_path(spark, "scenarios"))
    for batch in split_into_time_batches(points, "published_at", _BACKLOG_BATCHES):
        store.merge(batch)
    return store.publish_paths()


def rate_path_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean and percentile bands across all published rate paths."""
    return rate_points.compute_rate_bands(
        read_table(spark, data_dir, "rate_points"), FULL_TERM
    )


def _read_tape_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    return read_table(spark, data_dir, "tape_files").where(
        F.col("file_format") == file_format
    )


def _land_tape_files(
    spark: SparkSession, data_dir: str, file_format: str, output: str
) -> str:
    inbox = f"{output}/inbox"
    land_files(_read_tape_files(spark, data_dir, file_format), inbox)
    return inbox
