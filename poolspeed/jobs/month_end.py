"""Month-end close: build the next tape from servicer reports, reconciled with the current tape."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.rules import (
    ValidationRule,
    first_failure_reason,
    is_fraction,
    is_uint32,
)
from poolspeed.operators.ordering import get_latest_records
from poolspeed.operators.reports import exact_exposure, standing_reports
from poolspeed.operators.tape import DEFAULTS, cast_pool_fields
from poolspeed.sources.output import Output

_PAID_OFF = "paid off"
_BALANCE_TOLERANCE = 0.005


def close_month(
    remittances: DataFrame, pools: DataFrame, closing_month: dt.date, output: str
) -> DataFrame:
    """Write and return the ``statuses`` of all pools on the tape or in the reports.

    A pool's servicer, coupon, age and balance come from its latest valid report up to
    ``closing_month``. Pools that are not paid off are written to ``tape`` with their other fields
    unchanged, and invalid reports to ``rejected_reports``. The tables are written under
    ``<output>/<yyyy-mm>``, so a rerun overwrites only that month.
    """
    out = Output(pools.sparkSession, f"{output}/{closing_month:%Y-%m}")
    closing_month = closing_month.replace(day=1)
    reports = standing_reports(
        remittances.where(F.col("report_month") <= closing_month)
    )
    validated = reports.withColumn("reason", first_failure_reason(_report_rules()))
    closing_states = validated.where("reason IS NULL").select(
        *("pool_id", "report_month", "servicer_id", "wac"),
        (F.col("age") + 1).alias("age"),
        (exact_exposure() - F.col("prepaid_principal")).cast("double").alias("balance"),
    )
    latest_reports = get_latest_records(closing_states, ["pool_id"], "report_month")
    reconciled = _reconcile(
        latest_reports, pools.withColumns(cast_pool_fields(pools)), closing_month
    )
    statuses = out.store(
        "statuses", reconciled, rejected_reports=validated.dropna(subset="reason")
    )

    active_pools = statuses.where(F.col("status") != _PAID_OFF).drop(
        "status", "report_month"
    )
    other_fields = pools.drop(*active_pools.drop("pool_id").columns)
    out.store("tape", active_pools.join(other_fields, "pool_id", "left"))
    return statuses


def _report_rules() -> list[ValidationRule]:
    age = F.col("age")
    return [
        ValidationRule(
            "prepayment out of range",
            F.col("prepaid_principal").between(0, exact_exposure()),
        ),
        ValidationRule(
            "age out of range", (age >= 0) & is_uint32(F.try_add(age, F.lit(1)))
        ),
        ValidationRule("wac out of range", is_fraction(F.col("wac"))),
    ]


def _reconcile(
    latest_reports: DataFrame, pools: DataFrame, closing_month: dt.date
) -> DataFrame:
    report, pool = F.col("report"), F.col("pool")

    def prefer_report(name: str) -> Column:
        return (
            F.when(report.isNotNull(), report[name]).otherwise(pool[name]).alias(name)
        )

    is_match = (pool.age == report.age) & (
        F.abs(pool.balance - report.balance) < _BALANCE_TOLERANCE
    )
    status = (
        F.when(report.isNull(), "unreported")
        .when(report.balance == 0, _PAID_OFF)
        .when(report.report_month < closing_month, "stale")
        .when(pool.isNull(), "not on tape")
        .when(is_match, "agrees")
        .otherwise("differs")
    )
    pool_struct = F.struct(
        "servicer_id", "age", "original_term", "balance", "wac"
    ).alias("pool")
    term = F.coalesce(pool.original_term, F.lit(DEFAULTS["original_term"])).alias(
        "original_term"
    )
    fields = (
        prefer_report("servicer_id"),
        prefer_report("age"),
        term,
        prefer_report("balance"),
        prefer_report("wac"),
    )
    return (
        latest_reports.select("pool_id", F.struct("*").alias("report"))
        .join(pools.select("pool_id", pool_struct), "pool_id", "full")
        .select("pool_id", status.alias("status"), "report.report_month", *fields)
    )
