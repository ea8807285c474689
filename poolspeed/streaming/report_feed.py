"""Streaming jobs that consume servicer reports, where a correction can restate any earlier month.

Spark's streaming aggregations do not support retractions. These jobs therefore keep the latest
reports, either in a table partitioned by month or in the state store keyed by pool, and each batch
looks up only the reports that it may supersede.
"""

from abc import ABC

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.calibration.curves import fit_aggregated_scurve, capped_loan_month
from poolspeed.functions.rules import all_rules_pass
from poolspeed.functions.speeds import smm_to_cpr
from poolspeed.models import RefiSCurve, model_from_config
from poolspeed.models.configured import REFI_SCURVE, SCURVE_SCHEMA
from poolspeed.operators.observed import (
    aggregate_reports,
    mean_squared_error,
    modelled_smm,
)
from poolspeed.operators.ordering import get_latest_records
from poolspeed.operators.reports import (
    REPORT_KEY,
    get_reports_with_age,
    exact_exposure,
    is_faster_than,
    report_rules,
    speed_columns,
    standing_reports,
    find_streaks,
    with_incentive,
    with_speeds,
)
from poolspeed.sources.merged import MergeOnReadTable
from poolspeed.sources.tables import SCHEMAS, create_local_df
from poolspeed.streaming.job import StreamJob
from poolspeed.streaming.state import pool_state_group, track_latest

_NOT_FAST_SENTINEL = -1.0
# The 99.9th percentile of chi-squared with four degrees of freedom, one per refitted parameter.
_CHI_SQUARED_CRITICAL_VALUE = 18.47


class ReportJob(StreamJob, ABC):
    """Base job that keeps the latest ``reports``, partitioned by month for partition pruning."""

    caches_batches = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        table = self.output.table("reports", ["report_month"], SCHEMAS["remittances"])
        self.reports = MergeOnReadTable(table, REPORT_KEY, standing_reports)


class ServicerSpeeds(ReportJob):
    """Maintains each servicer's actual monthly prepayment speed in ``figures``.

    A batch retracts the amounts of the reports that it supersedes and adds its own. Amounts are
    decimals, so the retraction is exact.
    """

    _KEY = ("servicer_id", "report_month")
    _SUMS = ("n_pools", "exposure", "prepaid_principal")
    _SCHEMA = """servicer_id bigint, report_month date, n_pools bigint, exposure decimal(26,2),
        prepaid_principal decimal(26,2), smm double, cpr double"""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.figures = self.output.table("figures", schema=self._SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_df = self.reports.lookup(batch.select(*REPORT_KEY))
        latest_df = standing_reports(previous_df.unionByName(batch))
        smm = F.col("prepaid_principal").cast("double") / F.col("exposure").cast(
            "double"
        )
        metrics_df = (
            self.figures.read()
            .select(*self._KEY, *self._SUMS)
            .unionByName(self._amounts(latest_df, +1))
            .unionByName(self._amounts(previous_df, -1))
            .groupBy(*self._KEY)
            .agg(*(F.sum(name).alias(name) for name in self._SUMS))
            .where(F.col("n_pools") > 0)
            .withColumns({"smm": smm, "cpr": smm_to_cpr(smm)})
        )
        # Write the metrics first: until the reports are merged, a replay computes the same deltas.
        self.figures.replace(metrics_df, batch_id)
        self.reports.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()

    def _amounts(self, reports_df: DataFrame, sign: int) -> DataFrame:
        amounts = (F.lit(1), exact_exposure(), F.col("prepaid_principal"))
        signed_amounts = (amount if sign > 0 else -amount for amount in amounts)
        return with_speeds(reports_df).select(
            *self._KEY,
            *(amount.alias(name) for name, amount in zip(self._SUMS, signed_amounts)),
        )


class SpeedAlerts(StreamJob):
    """Maintains ``alerts`` for streaks of at least ``min_months`` months faster than ``psa_speed``.

    The state holds the latest report id per pool and month, plus its speed if above the threshold.
    A late report or a correction can extend, merge, split or retract alerts, so when a pool's fast
    months change, all its alerts are recomputed and written as a single row.
    """

    _ALERT = "first_month date, last_month date, n_months bigint, max_cpr double"
    _SCHEMA = f"pool_id bigint, batch bigint, alerts array<struct<{_ALERT}>>"

    def __init__(
        self, spark: SparkSession, output: str, psa_speed: float, min_months: int
    ):
        super().__init__(spark, output)
        self.output.pin_settings(
            "alerts", psa_speed=float(psa_speed), min_months=min_months
        )
        table = self.output.table("alerts", schema=self._SCHEMA)
        key_cols = ["pool_id"]
        self.alerts = MergeOnReadTable(
            table, key_cols, lambda df: get_latest_records(df, key_cols, "batch")
        )
        self._psa_speed = psa_speed
        self._min_months = min_months

    def plan(self, reports: DataFrame) -> DataFrame:
        is_fast = all_rules_pass(report_rules()) & is_faster_than(self._psa_speed)
        months_df = reports.withColumns(speed_columns()).select(
            "pool_id",
            F.unix_date("report_month").cast("bigint").alias("day"),
            "report_id",
            F.when(is_fast, F.col("smm")).otherwise(_NOT_FAST_SENTINEL).alias("smm"),
        )
        key_cols = ["pool_id", "day"]
        schema = "pool_id bigint, day int, smm double"
        state_group = pool_state_group()
        changes_df = track_latest(
            months_df,
            state_group,
            key_cols,
            ["report_id"],
            _get_fast_month_changes,
            schema,
        )
        return changes_df.withColumn("report_month", F.date_from_unix_date("day"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        streaks_df = find_streaks(
            batch.where(F.col("smm") != _NOT_FAST_SENTINEL), self._min_months
        )
        alerts_df = streaks_df.select(
            "pool_id", F.struct(*streaks_df.drop("pool_id").columns).alias("alert")
        )
        pool_alerts_df = (
            alerts_df.unionByName(batch.select("pool_id"), allowMissingColumns=True)
            .groupBy("pool_id")
            .agg(
                F.lit(batch_id).alias("batch"), F.collect_list("alert").alias("alerts")
            )
        )
        self.alerts.merge(pool_alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select("pool_id", F.inline("alerts"))


class Recalibration(ReportJob):
    """Refits an S-curve after each batch and appends it to ``versions`` if drift is detected.

    A batch aggregates the affected months into ``cells``, and both curves are scored on the cells
    of the latest ``window_months``. The current version has drifted if its error exceeds the
    refit's by more than the fraction ``drift``, plus the improvement a refit could show by chance
    at that sample size. Every drift test is recorded in ``evaluations``. ``model`` is the initial
    version, and versions are immutable.
    """

    _EVIDENCE = "through_month date, n_reports bigint, mse double, replaced_mse double"
    _SCHEMA = f"model_version bigint, model_type string, {SCURVE_SCHEMA}, {_EVIDENCE}"
    _EVALUATION = f"""batch bigint, tested_version bigint, {SCURVE_SCHEMA}, {_EVIDENCE},
        drifted boolean"""
    _CELLS = """report_month date, loan_month double, wac double, n_reports bigint, exposure double,
        smm double, scatter double"""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: RefiSCurve,
        market_rates: DataFrame,
        window_months: int = 12,
        drift: float = 0.01,
    ):
        super().__init__(spark, output)
        self.cells = self.output.table("cells", ["report_month"], self._CELLS)
        self.evaluations = self.output.table("evaluations", schema=self._EVALUATION)
        self.versions = self.output.table("versions", schema=self._SCHEMA)
        self._market_rates = market_rates
        self._window_months = window_months
        self._drift = drift
        if not self.versions.version:
            initial_row = (
                model.model_version,
                REFI_SCURVE,
                *model.parameters,
                None,
                None,
                None,
                None,
            )
            self.versions.append(create_local_df(spark, [initial_row], self._SCHEMA))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.reports.merge(batch, batch_id)
        if not self.evaluations.has_batch(batch_id):
            model = self.current_model()
            affected_df = get_reports_with_age(
                self.reports.table.read_partitions(batch)
            )
            feature_cols = capped_loan_month(model.seasoning_months), "wac"
            cells_df = aggregate_reports(
                affected_df, "report_month", *feature_cols
            ).hint("rebalance", "report_month")
            self.cells.replace_partitions(cells_df, cleared=batch)
            rows = [
                (batch_id, model.model_version, *evaluation)
                for evaluation in self._evaluate(model)
            ]
            self.evaluations.append(
                create_local_df(self.output.spark, rows, self._EVALUATION), batch_id
            )

        # Publish from the stored evaluation so that a replay can complete an interrupted batch.
        drifted_df = self.evaluations.read_writes(self.evaluations.writes[-1:]).where(
            "drifted"
        )
        if not drifted_df.isEmpty():
            version_cols = {
                "model_version": drifted_df.tested_version + 1,
                "model_type": F.lit(REFI_SCURVE),
            }
            self.versions.append(drifted_df.withColumns(version_cols), batch_id)

    def current_model(self) -> RefiSCurve:
        """Return the latest model version."""
        latest_df = self.versions.read_writes(self.versions.writes[-1:])
        return model_from_config(latest_df.first().asDict())

    def result(self) -> DataFrame:
        """Return every model version, with the metrics that justified replacing its predecessor."""
        return self.versions.read()

    def _evaluate(self, model: RefiSCurve) -> list[tuple]:
        """Return the refit's parameters, metrics and drift flag, or no rows for an empty window."""
        partitions_df = self.cells.partitions
        month = F.col("report_month")
        months_with_rates_df = partitions_df.join(
            self._market_rates, "report_month", "semi"
        )
        through_month = months_with_rates_df.agg(F.max(month)).first()[0]
        window_months_df = partitions_df.where(
            month > F.add_months(F.lit(through_month), -self._window_months)
        )
        recent_df = with_incentive(
            self.cells.read_partitions(window_months_df), self._market_rates
        )
        refit = fit_aggregated_scurve(recent_df, model.seasoning_months)
        if refit is None:
            return []
        mse = recent_df.agg(mean_squared_error(modelled_smm(model))).first()[0]
        drifted = has_drifted(mse, refit.mse, refit.n_reports, self._drift)
        return [
            (
                *refit.model.parameters,
                through_month,
                refit.n_reports,
                refit.mse,
                mse,
                drifted,
            )
        ]


def has_drifted(
    mse: float, refit_mse: float, n_reports: int, drift_tolerance: float
) -> bool:
    """Return whether a four-parameter refit improves MSE significantly beyond ``drift_tolerance``.

    The tolerance is a fraction of ``refit_mse``. This is an F-test, so smaller samples require a
    larger improvement.
    """
    excess_mse = mse - (1.0 + drift_tolerance) * refit_mse
    return excess_mse * max(n_reports - 4, 0) > _CHI_SQUARED_CRITICAL_VALUE * refit_mse


def _get_fast_month_changes(before: np.ndarray, after: np.ndarray) -> pd.DataFrame:
    """Return the fast months and the changed months of each pool whose fast months changed."""
    previous_smm = np.full(len(after), _NOT_FAST_SENTINEL)
    key_cols = ["pool_id", "day"]
    previous_smm[np.searchsorted(after[key_cols], before[key_cols])] = before["smm"]
    is_changed = after["smm"] != previous_smm
    in_changed_pool = np.isin(after["pool_id"], after["pool_id"][is_changed])
    output_rows = after[
        is_changed | (in_changed_pool & (after["smm"] != _NOT_FAST_SENTINEL))
    ]
    return pd.DataFrame({name: output_rows[name] for name in (*key_cols, "smm")})
