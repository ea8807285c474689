"""Jobs that write summaries of large tables: pools, representative lines and monthly speeds."""

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.operators.cohorts import assign_rep_lines, build_rep_line_tape
from poolspeed.operators.loans import (
    get_rejected_loans,
    reconcile_balances,
    aggregate_loans_to_pools,
)
from poolspeed.operators.reports import compute_realized_speeds, standing_reports
from poolspeed.sources.output import Output
from poolspeed.sources.tables import create_local_df

_KEPT, _REJECTED = "kept", "rejected"


def store_rolled_up_tape(loans: DataFrame, pools: DataFrame, output: str) -> DataFrame:
    """Aggregate loans into ``tape``, reconciled with ``pools``, and write ``rejected_loans``."""
    tape = reconcile_balances(aggregate_loans_to_pools(loans), pools)
    out = Output(loans.sparkSession, output)
    return out.store("tape", tape, rejected_loans=get_rejected_loans(loans))


def store_rep_lines(pools: DataFrame, max_lines: int, output: str) -> DataFrame:
    """Write and return the representative ``lines``; ``members`` maps each pool to its line."""
    assignments = assign_rep_lines(pools, max_lines)
    out = Output(pools.sparkSession, output)
    out.store(
        "members",
        assignments.select("pool_id", "line_id"),
        lines=build_rep_line_tape(assignments),
    )
    return out.read("lines")


def store_realized_speeds(
    remittances: DataFrame, output: str, months: Sequence[dt.date] | None = None
) -> DataFrame:
    """Write the current ``reports`` by month and verdict, and return the speeds of all valid ones.

    Invalid reports are quarantined under the verdict ``rejected``; sharing a table with the valid
    ones lets both come from one shuffle. Given ``months``, only those are read and overwritten.
    """
    out = Output(remittances.sparkSession, output)
    reports = out.table("reports", partition_by=["report_month", "verdict"])
    if months is not None:
        remittances = remittances.where(F.col("report_month").isin(list(months)))
    verdict = F.when(F.col("reason").isNull(), _KEPT).otherwise(_REJECTED)
    speeds = compute_realized_speeds(standing_reports(remittances)).withColumn(
        "verdict", verdict
    )
    # Rebalancing gives each month a few large files, and splits a month too large for one task.
    speeds = speeds.hint("rebalance", "report_month")
    if months is None:
        reports.replace(speeds)
    else:
        partition_values = list(itertools.product(months, [_KEPT, _REJECTED]))
        partitions_to_clear = create_local_df(
            out.spark, partition_values, "report_month date, verdict string"
        )
        reports.replace_partitions(speeds, partitions_to_clear)
    return reports.read().where(F.col("verdict") == _KEPT).drop("verdict", "reason")
