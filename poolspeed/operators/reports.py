"""Monthly servicer remittance reports and the pool-level metrics derived from them.

A correction has the same pool and month with a higher ``report_id`` and fully replaces the earlier
report. Reports are always deduplicated to the latest version first. This leaves one row per pool
and month, so a pool's window partition is bounded by the number of months in its history.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from poolspeed.functions.columns import month_index
from poolspeed.functions.roots import bisect_first_true
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    first_failure_reason,
    is_fraction,
)
from poolspeed.functions.speeds import RAMP_STEP, psa_multiple, ramp_month, smm_to_cpr
from poolspeed.operators.ordering import get_latest_records

REPORT_KEY = ["pool_id", "report_month"]


def standing_reports(remittances: DataFrame) -> DataFrame:
    """Return the report with the highest ``report_id`` for each pool and month."""
    return get_latest_records(remittances, REPORT_KEY, "report_id")


def exact_exposure() -> Column:
    """Return the balance available for prepayment in a report's month, exact to the cent."""
    return F.col("begin_balance") - F.col("scheduled_principal")


def report_rules() -> list[ValidationRule]:
    """Return the validation rules a report must pass for its speed to be computed."""
    return [
        ValidationRule("exposure not positive", exact_exposure() > 0),
        ValidationRule(
            "prepayment out of range",
            F.col("prepaid_principal").between(0, exact_exposure()),
        ),
    ]


def with_speeds(latest_reports: DataFrame) -> DataFrame:
    """Filter to valid reports and add ``exposure``, ``prepaid``, ``smm`` and ``loan_month``."""
    return latest_reports.where(all_rules_pass(report_rules())).withColumns(
        speed_columns()
    )


def get_valid_reports(remittances: DataFrame) -> DataFrame:
    """Deduplicate the reports and return the valid ones with their speed columns."""
    return with_speeds(standing_reports(remittances))


def get_reports_with_age(remittances: DataFrame) -> DataFrame:
    """Return valid reports with a non-negative age, for comparison with the PSA ramp."""
    return get_valid_reports(remittances).where(F.col("age") >= 0)


def with_incentive(reports: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Filter to reports with a valid WAC and market rate, and add their spread as ``incentive``."""
    valid_rates = market_rates.where(is_fraction(F.col("mortgage_rate")))
    return (
        reports.where(is_fraction(F.col("wac")))
        .join(valid_rates.select("report_month", "mortgage_rate"), "report_month")
        .withColumn("incentive", F.col("wac") - F.col("mortgage_rate"))
    )


def get_reports_with_incentive(
    remittances: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Return valid reports with an age and incentive, for comparison with a rate-driven model."""
    return with_incentive(get_reports_with_age(remittances), market_rates)


def pool_history_window() -> WindowSpec:
    """Return a window partitioned by pool and ordered by report month, oldest first."""
    return Window.partitionBy("pool_id").orderBy("report_month")


def cumulative_prior_incentive() -> Column:
    """Return the running sum of a pool's positive incentives, excluding the current report."""
    prior_window = pool_history_window().rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(
        F.sum(F.greatest("incentive", F.lit(0.0))).over(prior_window), F.lit(0.0)
    )


def compute_realized_speeds(latest_reports: DataFrame) -> DataFrame:
    """Compute each report's SMM, CPR and PSA multiple, or the ``reason`` it failed validation.

    The PSA multiple is null without a valid age. There is no fallback to an earlier version when
    the latest report is invalid.
    """
    return (
        latest_reports.withColumns(
            {**speed_columns(), "reason": first_failure_reason(report_rules())}
        )
        .withColumn("smm", F.when(F.col("reason").isNull(), F.col("smm")))
        .withColumn("cpr", smm_to_cpr("smm"))
        .withColumn("psa_speed", psa_multiple("cpr", "loan_month"))
        .select(
            *REPORT_KEY, "report_id", "servicer_id", "smm", "cpr", "psa_speed", "reason"
        )
    )


def compute_trailing_speeds(
    remittances: DataFrame, window_sizes: tuple[int, ...] = (3, 12)
) -> DataFrame:
    """Compute each pool's CPR over trailing calendar-month windows; null if a month is missing."""

    def trailing_cpr(months: int) -> Column:
        window = (
            Window.partitionBy("pool_id").orderBy("month").rangeBetween(1 - months, 0)
        )
        cpr = 1.0 - F.pow(F.product("staying").over(window), 12.0 / months)
        return F.when(F.count("*").over(window) == months, cpr).alias(f"cpr_{months}m")

    return (
        get_valid_reports(remittances)
        .withColumns(
            {"month": month_index("report_month"), "staying": 1.0 - F.col("smm")}
        )
        .select(*REPORT_KEY, *map(trailing_cpr, window_sizes))
    )


def find_remittance_breaks(remittances: DataFrame) -> DataFrame:
    """Find reports that follow a ``gap``, are ``incomplete``, or have a ``balance`` mismatch."""
    prior_end_balance = F.lag(exact_exposure() - F.col("prepaid_principal")).over(
        pool_history_window()
    )
    difference = F.col("difference")
    break_type = (
        F.when(month_index("report_month") - month_index("previous_month") > 1, "gap")
        .when(difference.isNull(), "incomplete")
        .when(difference != 0, "balance")
    )
    return (
        standing_reports(remittances)
        .select(
            *REPORT_KEY,
            F.lag("report_month").over(pool_history_window()).alias("previous_month"),
            (F.col("begin_balance") - prior_end_balance)
            .cast("decimal(18,2)")
            .alias("difference"),
        )
        .withColumn("kind", break_type)
        .where(F.col("previous_month").isNotNull() & F.col("kind").isNotNull())
        .withColumn("difference", F.when(F.col("kind") == "balance", difference))
        .select(*REPORT_KEY, "previous_month", "kind", "difference")
    )


def solve_implied_psa_speeds(remittances: DataFrame) -> DataFrame:
    """Solve for the smallest PSA multiple that reproduces each pool's cumulative prepayment."""

    @F.arrow_udf("double")
    def solve_psa_speed(ramp_months: pa.Array, survival: pa.Array) -> pa.Array:
        lengths = ramp_months.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        base_cpr = RAMP_STEP * ramp_months.flatten().to_numpy()

        def reaches_observed_prepayment(speed: np.ndarray) -> np.ndarray:
            cpr = np.minimum(np.repeat(speed, lengths) * base_cpr, 1.0)
            with np.errstate(divide="ignore"):
                return np.add.reduceat(np.log1p(-cpr), offsets) <= 12.0 * np.log(
                    survival
                )

        payoff_speed = 1.0 / np.maximum.reduceat(base_cpr, offsets)
        return pa.array(
            bisect_first_true(
                reaches_observed_prepayment, np.zeros(len(lengths)), payoff_speed
            )
        )

    return (
        get_reports_with_age(remittances)
        .groupBy("pool_id")
        .agg(
            F.count("*").alias("n_months"),
            F.product(1.0 - F.col("smm")).alias("survival"),
            F.collect_list(ramp_month("loan_month").cast("tinyint")).alias(
                "ramp_months"
            ),
        )
        .withColumn("psa_speed", solve_psa_speed("ramp_months", "survival"))
        .drop("ramp_months")
    )


def is_faster_than(psa_speed: float) -> Column:
    """Return whether a valid report's CPR exceeds the given multiple of the PSA ramp."""
    return smm_to_cpr("smm") > psa_speed * RAMP_STEP * ramp_month("loan_month")


def find_streaks(reports: DataFrame, min_months: int) -> DataFrame:
    """Find each pool's maximal runs of at least ``min_months`` consecutive months.

    ``reports`` must have an ``smm`` column.
    """
    month = month_index("report_month")
    starts_streak = ~F.lag(month).over(pool_history_window()).eqNullSafe(month - 1)
    return (
        reports.withColumn("starts_streak", starts_streak)
        .withColumn("streak", F.count_if("starts_streak").over(pool_history_window()))
        .groupBy("pool_id", "streak")
        .agg(
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            F.count("*").alias("n_months"),
            smm_to_cpr(F.max("smm")).alias("max_cpr"),
        )
        .where(F.col("n_months") >= min_months)
        .drop("streak")
    )


def speed_columns() -> dict[str, Column]:
    """Return the columns added by ``with_speeds``. They are only meaningful for valid reports."""
    exposure = exact_exposure().cast("double")
    prepaid = F.col("prepaid_principal").cast("double")
    return {
        "exposure": exposure,
        "prepaid": prepaid,
        "smm": F.try_divide(prepaid, exposure),
        "loan_month": F.when(F.col("age") >= 0, F.col("age") + 1.0),
    }
