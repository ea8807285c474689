"""Streaming job that consumes published rate points."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.rules import is_finite
from poolspeed.operators.ordering import get_latest_records
from poolspeed.sources.merged import MergeOnReadTable
from poolspeed.streaming.job import StreamJob
from poolspeed.streaming.state import track_latest

# Sentinel month for invalid points, so that a scenario with no valid points is still tracked.
_NO_MONTH = -1


class ScenarioReadiness(StreamJob):
    """Tracks each scenario's ``coverage`` and appends it to ``announcements`` once it is complete.

    The state holds the earliest publication per scenario and month, regardless of later revisions.
    A batch reads state only for its own scenarios and writes one row per changed scenario.
    """

    _SCHEMA = "scenario_id bigint, n_months bigint, status string, ready_at timestamp, batch bigint"

    def __init__(self, spark: SparkSession, output: str, horizon: int):
        super().__init__(spark, output)
        self.output.pin_settings("coverage", horizon=horizon)
        self.coverage = MergeOnReadTable(
            self.output.table("coverage", schema=self._SCHEMA),
            ["scenario_id"],
            lambda df: get_latest_records(df, ["scenario_id"], "batch"),
        )
        self.announcements = self.output.table(
            "announcements", schema="scenario_id bigint, ready_at timestamp"
        )
        self._horizon = horizon

    def plan(self, points: DataFrame) -> DataFrame:
        is_valid = F.col("t").between(0, self._horizon - 1) & is_finite(
            F.col("mortgage_rate")
        )
        months_df = points.select(
            "scenario_id",
            F.when(is_valid, F.col("t")).otherwise(_NO_MONTH).alias("t"),
            (-F.unix_micros("published_at")).alias("earliness"),
        )
        schema = "scenario_id bigint, months_before bigint, n_months bigint, last_micros bigint"
        changes_df = track_latest(
            months_df,
            months_df.scenario_id,
            ["t"],
            ["earliness"],
            _compute_coverage_progress,
            schema,
        )
        is_complete = F.col("n_months") == self._horizon
        return changes_df.withColumns(
            {
                "status": F.when(is_complete, status.OK).otherwise(status.SHORT_PATH),
                "ready_at": F.when(is_complete, F.timestamp_micros("last_micros")),
                "is_news": is_complete & (F.col("months_before") < self._horizon),
            }
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.coverage.merge(batch.withColumn("batch", F.lit(batch_id)), batch_id)
        self.announcements.append(batch.where("is_news").hint("rebalance"), batch_id)

    def result(self) -> DataFrame:
        """Return every scenario seen, with its covered month count and completion time, if any."""
        return self.coverage.read().drop("batch")


def _compute_coverage_progress(before: np.ndarray, after: np.ndarray) -> pd.DataFrame:
    published_micros = -after["earliness"][after["t"] != _NO_MONTH]
    progress = {
        "scenario_id": after["scenario_id"][:1],
        "months_before": np.count_nonzero(before["t"] != _NO_MONTH),
        "n_months": len(published_micros),
        "last_micros": max(published_micros, default=0),
    }
    return pd.DataFrame(progress)
