"""Stores updated incrementally from feed batches: the tape, its projection and the rate paths.

A merge commits atomically, at a cost proportional to the batch size. Batches may be late,
duplicated or out of order.
"""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.rules import all_rules_pass, is_false_or_null
from poolspeed.models import Model
from poolspeed.operators.changes import (
    CHANGELOG_SCHEMA,
    PRECEDENCE_COLUMNS,
    deciding_entries,
    changelog_to_tape,
    tape_to_changelog,
    tape_history,
    updates_to_changelog,
)
from poolspeed.operators.partitioning import join_summary
from poolspeed.operators.projection import project_paths
from poolspeed.operators.rate_points import (
    POINT_KEY,
    assemble_paths,
    standing_points,
    mask_invalid_points,
)
from poolspeed.operators.tape import pool_tape, projection_rules
from poolspeed.sources.merged import MergeOnReadTable
from poolspeed.sources.output import Output
from poolspeed.sources.tables import SCHEMAS


def split_into_time_batches(
    feed: DataFrame, timestamp_col: str, max_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog into up to ``max_batches`` equal time intervals, oldest first."""
    min_ts, max_ts = feed.agg(
        *(F.unix_micros(agg_fn(timestamp_col)) for agg_fn in (F.min, F.max))
    ).first()
    if min_ts is not None:
        interval = (max_ts - min_ts) // max_batches + 1
        for start in range(min_ts, max_ts + 1, interval):
            bounds = (
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval - 1)
            )
            yield feed.where(F.col(timestamp_col).between(*bounds))


def store_tape_history(
    pools: DataFrame,
    updates: DataFrame,
    output: str,
    received_since: dt.datetime | None = None,
) -> DataFrame:
    """Write and return the ``history`` of every pool, given the initial tape and the full feed.

    With ``received_since``, only pools with an update received at or after that time are
    recomputed. A late update then splits the stored validity period that it falls into. An
    incremental run appends only those pools, with a higher ``run_no`` that supersedes their earlier
    rows.
    """

    def filter_latest_run(df: DataFrame) -> DataFrame:
        latest_runs = df.groupBy("pool_id").agg(F.max("run_no").alias("newest"))
        return (
            join_summary(df, latest_runs, "pool_id")
            .where("run_no = newest")
            .drop("newest")
        )

    table = Output(pools.sparkSession, output).table("history")
    history = MergeOnReadTable(table, ["pool_id"], filter_latest_run)
    run_no = F.lit(table.version)
    if received_since is None or not table.version:
        table.replace(tape_history(pools, updates).withColumn("run_no", run_no))
    else:
        changed_ids = (
            updates.where(F.col("received_at") >= received_since)
            .select("pool_id")
            .distinct()
        )
        changed_inputs = (
            join_summary(df, changed_ids, "pool_id", "semi") for df in (pools, updates)
        )
        # A tombstone row supersedes a pool's earlier rows even if the pool has no versions left.
        recomputed = tape_history(*changed_inputs).unionByName(
            changed_ids, allowMissingColumns=True
        )
        history.merge(recomputed.withColumn("run_no", run_no))
    return history.read().dropna(subset="version_no").drop("run_no")


class TapeStore:
    """The current tape. Deletes leave a tombstone, so a late, older update cannot undo them."""

    def __init__(self, spark: SparkSession, output: str):
        table = Output(spark, output).table("tape", schema=CHANGELOG_SCHEMA)
        self.entries = MergeOnReadTable(table, ["pool_id"], deciding_entries)

    def start_from(self, pools: DataFrame) -> None:
        """Write the initial tape, unless the store is already initialized."""
        if not self.entries.table.version:
            self.entries.table.replace(tape_to_changelog(pools))

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch of the change feed."""
        self.entries.merge(updates_to_changelog(updates), batch_id)

    def read(self) -> DataFrame:
        """Return the pools currently on the tape."""
        return changelog_to_tape(self.entries.read())


class ProjectionStore:
    """A projection of the tape, updated incrementally from the change feed.

    It holds one row per pool, with the months in an array, so replacing or deleting all of a pool's
    months is a single-row upsert. The model and horizon are fixed when the store is created.
    """

    _SCHEMA = (
        "pool_id bigint, changed_at timestamp, update_id bigint, smm_path array<double>"
    )

    def __init__(self, spark: SparkSession, output: str, model: Model, horizon: int):
        out = Output(spark, output)
        out.pin_settings("paths", model=model, horizon=horizon)
        table = out.table("paths", schema=self._SCHEMA)
        self.paths = MergeOnReadTable(table, ["pool_id"], deciding_entries)
        self._model = model
        self._horizon = horizon

    def start_from(self, pools: DataFrame) -> None:
        """Write the projection of the initial tape, unless the store is already initialized."""
        if not self.paths.table.version:
            self.paths.table.replace(self._project(tape_to_changelog(pools)))

    def refresh(self, updates: DataFrame) -> None:
        """Reproject the pools whose latest update is newer than their stored row."""
        stored = self.paths.table.read().select(
            F.col("pool_id").alias("stored_id"),
            F.struct(*PRECEDENCE_COLUMNS).alias("stored_as_of"),
        )
        is_stale = (F.col("pool_id") == F.col("stored_id")) & (
            F.col("stored_as_of") >= F.struct(*PRECEDENCE_COLUMNS)
        )
        changes = pool_tape(
            deciding_entries(updates_to_changelog(updates)).join(
                stored, is_stale, "anti"
            )
        )
        removed = changes.where(
            F.col("is_deleted") | is_false_or_null(all_rules_pass(projection_rules()))
        )
        tombstones = removed.select("pool_id", *PRECEDENCE_COLUMNS)
        self.paths.merge(
            self._project(changes).unionByName(tombstones, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return one row per valid, undeleted pool and month, with its source ``update_id``."""
        exploded = self.paths.read().select(
            "*", F.posexplode("smm_path").alias("t", "smm")
        )
        return exploded.select("pool_id", F.col("t").cast("bigint"), "smm", "update_id")

    def _project(self, changelog: DataFrame) -> DataFrame:
        pools = changelog.where(~F.col("is_deleted"))
        paths = project_paths(self._model, pools, self._horizon, skip_invalid=True)
        return paths.select("pool_id", *PRECEDENCE_COLUMNS, "smm_path")


class ScenarioStore:
    """The latest ``points`` of every published rate path, and the ``paths`` built from them."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = Output(spark, output)
        table = self._output.table("points", schema=SCHEMAS["rate_points"])
        self.points = MergeOnReadTable(table, POINT_KEY, standing_points)

    def merge(self, points: DataFrame) -> None:
        """Upsert a batch of points. An older publication never overwrites a newer one."""
        self.points.merge(mask_invalid_points(points))

    def publish_paths(self) -> DataFrame:
        """Write one path per scenario from the latest points, and return the rows written."""
        latest_points = standing_points(self.points.table.read())
        return self._output.store("paths", assemble_paths(latest_points))
