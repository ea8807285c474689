"""Streaming jobs that consume the pool tape's change data capture (CDC) feed."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.columns import MICROS_PER_HOUR, utc_hour_start
from poolspeed.functions.rules import all_rules_pass, is_false_or_null
from poolspeed.functions.speeds import smm_to_cpr
from poolspeed.models import AgeDrivenModel, Model
from poolspeed.operators.changes import (
    CHANGELOG_SCHEMA,
    PRECEDENCE_COLUMNS,
    tape_to_changelog,
    updates_to_changelog,
)
from poolspeed.operators.projection import check_horizon, project
from poolspeed.operators.requests import stale_requests
from poolspeed.operators.tape import (
    cashflow_rules,
    pool_rejects,
    pool_tape,
    projection_rules,
)
from poolspeed.sources.tables import create_file_stream_reader
from poolspeed.streaming.job import StreamJob
from poolspeed.streaming.state import pool_state_group, track_latest

_MIN_ORDER_SENTINEL = -(1 << 63)
# Balances are summed in buckets of 16 binary exponents, starting at the smallest positive double.
_LEAST_EXPONENT, _EXPONENTS_PER_CLASS = -1074, 16


class UpdateProjection(StreamJob):
    """Appends projections of new or changed records to ``speeds``.

    Invalid records go to ``rejected_updates``. The state holds every update id seen, so duplicates
    are dropped no matter how late they arrive.
    """

    _KEY = ("update_id",)
    _SCHEMA = (
        "update_id bigint, t bigint, pool_id bigint, smm double, model_version bigint"
    )

    def __init__(self, spark: SparkSession, output: str, model: Model, horizon: int):
        super().__init__(spark, output)
        check_horizon(horizon)
        self.speeds = self.output.table("speeds", schema=self._SCHEMA)
        self.rejects = self.output.table("rejected_updates")
        self._model = model
        self._horizon = horizon

    def plan(self, updates: DataFrame) -> DataFrame:
        return updates.where(~F.col("is_deleted")).dropDuplicates(["update_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        speeds_df = project(
            self._model, batch, self._horizon, key=self._KEY, skip_invalid=True
        )
        rejected_df = pool_rejects(batch, key=[*self._KEY, "pool_id"])
        self.output.side_by_side(
            lambda: self.speeds.append(speeds_df, batch_id),
            lambda: self.rejects.append(rejected_df.hint("rebalance"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.speeds.read()


class FeedMonitor(StreamJob):
    """Maintains total, delete, invalid and late update counts per UTC event-time hour in ``hours``.

    An update is late if it arrived more than an hour after it took effect.
    """

    output_mode = "update"
    _SCHEMA = """hour_start timestamp, n_updates bigint, n_deletes bigint, n_invalid bigint,
        n_late bigint"""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = self.output.table("hours", schema=self._SCHEMA)

    def plan(self, updates: DataFrame) -> DataFrame:
        is_invalid = ~F.col("is_deleted") & is_false_or_null(
            all_rules_pass(projection_rules())
        )
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        return (
            pool_tape(updates.dropDuplicates(["update_id"]))
            .groupBy(utc_hour_start("changed_at").alias("hour_start"))
            .agg(
                F.count("*").alias("n_updates"),
                F.count_if("is_deleted").alias("n_deletes"),
                F.count_if(is_invalid).alias("n_invalid"),
                F.count_if(delay_micros > MICROS_PER_HOUR).alias("n_late"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch, batch.select("hour_start"), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class BookSpeeds(StreamJob):
    """Maintains each book's balance and next-month speed in ``books``, seeded from ``pools``.

    The state holds each pool's latest changelog entry, so a batch retracts its pools' previous
    contributions and adds their new ones without reading the tape. The ``sums`` are decimals
    bucketed by order of magnitude, so retracting even an extreme balance leaves no rounding error.
    """

    _SUMS = ("n_pools", "balance", "prepaying")
    _SUMS_SCHEMA = """book_id bigint, magnitude double, n_pools bigint, balance decimal(38,18),
        prepaying decimal(38,18)"""
    _SCHEMA = "book_id bigint, n_pools bigint, balance double, smm double, cpr double"

    def __init__(
        self, spark: SparkSession, output: str, model: AgeDrivenModel, pools: DataFrame
    ):
        super().__init__(spark, output)
        self.output.pin_settings("books", model=model)
        self.sums = self.output.table("sums", schema=self._SUMS_SCHEMA)
        self.books = self.output.table("books", schema=self._SCHEMA)
        self._model = model
        snapshot_table = self.output.table("starting_tape", schema=CHANGELOG_SCHEMA)
        if not snapshot_table.version:
            snapshot_table.replace(tape_to_changelog(pools))
        self._starting_files = (
            f"{self.output.location}/starting_tape/{snapshot_table.writes[0]}"
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        # Updates always take precedence over the initial snapshot, so it can be just another source.
        snapshot_df = (
            create_file_stream_reader(self.output.spark)
            .schema(CHANGELOG_SCHEMA)
            .parquet(self._starting_files)
        )
        is_active = ~F.col("is_deleted") & all_rules_pass(cashflow_rules())
        changelog_df = pool_tape(
            snapshot_df.unionByName(updates_to_changelog(updates))
        ).select(
            "pool_id",
            F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_ORDER_SENTINEL)).alias(
                "changed_at"
            ),
            F.coalesce("update_id", F.lit(_MIN_ORDER_SENTINEL)).alias("update_id"),
            F.col("book_id").isNotNull().alias("has_book"),
            F.coalesce("book_id", F.lit(0)).alias("book_id"),
            F.when(is_active, F.col("balance")).otherwise(0.0).alias("balance"),
            F.when(is_active, self._model.mean_smm(F.col("age"), 1))
            .otherwise(0.0)
            .alias("smm"),
        )
        schema = (
            "has_book boolean, book_id bigint, balance double, smm double, sign bigint"
        )
        return track_latest(
            changelog_df,
            pool_state_group(),
            ["pool_id"],
            PRECEDENCE_COLUMNS,
            _compute_signed_deltas,
            schema,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        exponent_bucket = F.floor(
            (F.log2("balance") - _LEAST_EXPONENT) / _EXPONENTS_PER_CLASS
        )
        magnitude = F.pow(2.0, exponent_bucket * _EXPONENTS_PER_CLASS + _LEAST_EXPONENT)
        scaled_balance = F.col("sign") * F.col("balance") / magnitude
        deltas_df = batch.select(
            F.when(F.col("has_book"), F.col("book_id")).alias("book_id"),
            magnitude.alias("magnitude"),
            F.col("sign").alias("n_pools"),
            scaled_balance.cast("decimal(38,18)").alias("balance"),
            (scaled_balance * F.col("smm")).cast("decimal(38,18)").alias("prepaying"),
        )
        grouped = (
            self.sums.read().unionByName(deltas_df).groupBy("book_id", "magnitude")
        )
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in self._SUMS))
        self.sums.replace(totals_df.where(F.col("n_pools") > 0), batch_id)

        balance, prepaying = (
            F.sum(F.col(name) * F.col("magnitude")) for name in self._SUMS[1:]
        )
        agg_exprs = (
            F.sum("n_pools"),
            balance,
            prepaying / balance,
            smm_to_cpr(prepaying / balance),
        )
        books_df = self.sums.read().groupBy("book_id").agg(*agg_exprs)
        self.books.replace(
            books_df.toDF("book_id", "n_pools", "balance", "smm", "cpr"), batch_id
        )

    def result(self) -> DataFrame:
        return self.books.read()


class StaleRequests(StreamJob):
    """Joins the request and update streams, appending to ``pairs`` the matches that need a rerun.

    Salting spreads a large book's join over up to ``salts`` state partitions, at the cost of
    storing each request that many times. Neither setting can change once the job has started.
    """

    _SCHEMA = """request_id bigint, update_id bigint, book_id bigint, pool_id bigint,
        received_at timestamp"""

    def __init__(
        self, spark: SparkSession, output: str, within_hours: int, salts: int = 8
    ):
        super().__init__(spark, output)
        self.output.pin_settings("pairs", within_hours=within_hours, salts=salts)
        self.pairs = self.output.table("pairs", schema=self._SCHEMA)
        self._within_hours = within_hours
        self._salts = salts

    def plan(self, requests: DataFrame, updates: DataFrame) -> DataFrame:
        return stale_requests(requests, updates, self._within_hours, self._salts)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.pairs.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _compute_signed_deltas(before: np.ndarray, after: np.ndarray) -> pd.DataFrame:
    """Return the active entries that were retracted (sign -1) or added (sign 1)."""
    after_indices = np.searchsorted(after["pool_id"], before["pool_id"])
    is_unchanged = after[after_indices] == before
    retracted = before[~is_unchanged]
    added = np.delete(after, after_indices[is_unchanged])
    entries = np.concatenate([retracted, added])
    signs = np.repeat([-1, 1], [len(retracted), len(added)])
    is_active = entries["balance"] > 0
    columns = {
        name: entries[name][is_active]
        for name in ("has_book", "book_id", "balance", "smm")
    }
    return pd.DataFrame(columns | {"sign": signs[is_active]})
