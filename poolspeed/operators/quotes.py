"""Dealer prepayment speed forecasts, quoted as CPR, SMM or a PSA multiple."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.columns import floor_div, utc_day
from poolspeed.functions.rules import is_finite, is_fraction, is_uint32
from poolspeed.functions.speeds import cpr_to_smm, psa_cpr, smm_to_cpr
from poolspeed.operators.ordering import get_latest_records
from poolspeed.operators.reports import REPORT_KEY, get_valid_reports
from poolspeed.operators.tape import pool_tape

_RECENCY_COLUMNS = ("quoted_at", "quote_id")


def convert_smm_quotes_to_cpr(quotes: DataFrame) -> DataFrame:
    """Select the SMM quotes and convert their speed and curve to CPR."""
    return _convert_quotes(quotes, "smm", "cpr", smm_to_cpr)


def convert_cpr_quotes_to_smm(quotes: DataFrame) -> DataFrame:
    """Select the CPR quotes and convert their speed and curve to SMM."""
    return _convert_quotes(quotes, "cpr", "smm", cpr_to_smm)


def compute_quote_consensus(quotes: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the median, min and max CPR per pool from each dealer's latest valid quote.

    Converting a PSA quote requires the pool's age from the tape. Quotes are deduplicated to the
    latest per pool, dealer and unit before the join, so heavily quoted pools do not skew it.
    """
    unit, speed = F.col("speed_unit"), F.col("speed")
    pool_ages = pool_tape(pools).where(is_uint32(F.col("age"))).select("pool_id", "age")
    cpr = (
        F.when(unit == "cpr", speed)
        .when(unit == "smm", smm_to_cpr(speed))
        .otherwise(psa_cpr(speed, F.col("age") + 1))
    )
    cpr_quotes = (
        get_latest_records(
            _filter_valid_quotes(quotes),
            ["pool_id", "dealer", "speed_unit"],
            *_RECENCY_COLUMNS,
        )
        .repartition("pool_id")
        .join(pool_ages, "pool_id", "left")
        .select("pool_id", "dealer", *_RECENCY_COLUMNS, cpr.alias("cpr"))
        .where(F.col("cpr").isNotNull())
    )
    return (
        get_latest_records(cpr_quotes, ["pool_id", "dealer"], *_RECENCY_COLUMNS)
        .groupBy("pool_id")
        .agg(
            F.count("*").alias("n_dealers"),
            F.median("cpr").alias("median_cpr"),
            F.min("cpr").alias("min_cpr"),
            F.max("cpr").alias("max_cpr"),
        )
    )


def compute_quote_accuracy(
    quotes: DataFrame, remittances: DataFrame, lookback_days: int
) -> DataFrame:
    """Compare each dealer's latest CPR or SMM quote before a month with the realized SMM.

    This is an as-of join. Quotes are deduplicated to the latest per day, and both sides are
    bucketed into periods of ``lookback_days``, so a report only joins quotes from two periods.
    """
    unit, speed = F.col("speed_unit"), F.col("speed")
    quoted_smm = F.when(unit == "smm", speed).otherwise(cpr_to_smm(speed))
    dated_quotes = (
        _filter_valid_quotes(quotes)
        .where(unit != "psa")
        .withColumn("day", utc_day("quoted_at"))
    )
    daily_quotes = get_latest_records(
        dated_quotes, ["pool_id", "dealer", "day"], *_RECENCY_COLUMNS
    ).select("pool_id", "dealer", "day", quoted_smm.alias("quoted"))
    month_start = F.unix_date("report_month")
    quote_period = floor_div(F.col("day"), lookback_days)
    actual_speeds = get_valid_reports(remittances).select(
        *REPORT_KEY, "smm", floor_div(month_start, lookback_days).alias("period")
    )
    matched_quotes = (
        daily_quotes.withColumn(
            "period", F.explode(F.array(quote_period, quote_period + 1))
        )
        .join(actual_speeds, ["pool_id", "period"])
        .where((month_start - F.col("day")).between(1, lookback_days))
    )
    return (
        get_latest_records(matched_quotes, [*REPORT_KEY, "period", "dealer"], "day")
        .groupBy("dealer")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("quoted").alias("quoted_smm"),
            F.avg("smm").alias("actual_smm"),
            F.avg(F.abs(F.col("quoted") - F.col("smm"))).alias("mean_abs_error"),
        )
    )


def _normalize_quotes(quotes: DataFrame) -> DataFrame:
    # Units are ASCII, so only dealer names need the much slower Unicode-aware lowercasing.
    unit = F.translate(
        F.trim("speed_unit"), string.ascii_uppercase, string.ascii_lowercase
    )
    return quotes.withColumns({"dealer": F.lower(F.trim("dealer")), "speed_unit": unit})


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    unit, speed = F.col("speed_unit"), F.col("speed")
    is_valid_rate = unit.isin("cpr", "smm") & is_fraction(speed)
    is_valid_psa = (unit == "psa") & (speed >= 0.0) & is_finite(speed)
    return (
        _normalize_quotes(quotes)
        .where((F.col("dealer") != "") & (is_valid_rate | is_valid_psa))
        .select("pool_id", "dealer", *_RECENCY_COLUMNS, "speed_unit", "speed")
    )


def _convert_quotes(
    quotes: DataFrame,
    source_unit: str,
    target_unit: str,
    convert: Callable[[Column], Column],
) -> DataFrame:
    return (
        _normalize_quotes(quotes)
        .where(F.col("speed_unit") == source_unit)
        .select(
            "quote_id",
            convert(F.col("speed")).alias(target_unit),
            F.transform("speed_curve", convert).alias(f"{target_unit}_curve"),
        )
    )
