"""Rate paths published as individual points, which may include revisions, gaps and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.columns import floor_div
from poolspeed.functions.rules import is_finite, is_fraction
from poolspeed.operators.ordering import get_latest_records

POINT_KEY = ["scenario_id", "t"]

_MONTHS_PER_PAGE = 1024
_MONTHS_PER_BITMASK = 60
_QUANTILE_ACCURACY = 2000


def mask_invalid_points(points: DataFrame) -> DataFrame:
    """Replace invalid points with null rates at ``t = -1`` so their scenario is not dropped."""
    is_valid = (F.col("t") >= 0) & is_finite(F.col("mortgage_rate"))
    return points.select(
        "scenario_id",
        F.when(is_valid, F.col("t")).otherwise(-1).alias("t"),
        F.when(is_valid, F.col("mortgage_rate")).alias("mortgage_rate"),
        "published_at",
    )


def standing_points(points: DataFrame) -> DataFrame:
    """Return the latest published point per scenario and month, breaking ties by highest rate."""
    return get_latest_records(points, POINT_KEY, "published_at", "mortgage_rate")


def assemble_paths(latest_points: DataFrame) -> DataFrame:
    """Collect each scenario's rates into an ordered array from month 0 up to the first gap.

    Points are first grouped into pages of bounded size, so the final aggregation never collects
    more values for a scenario than its output path contains.
    """
    page_start = F.col("page") * _MONTHS_PER_PAGE
    sorted_points = F.sort_array(F.collect_list(F.struct("t", "mortgage_rate")))
    contiguous_points = F.filter(
        "points", lambda point, index: point["t"] == page_start + index
    )
    page_window = Window.partitionBy("scenario_id").orderBy("page")
    months_before = F.sum(F.size("rates")).over(page_window) - F.size("rates")
    contiguous_pages = F.collect_list(
        F.when(F.col("is_linked"), F.struct("page", "rates"))
    )
    return (
        latest_points.groupBy(
            "scenario_id", floor_div(F.col("t"), _MONTHS_PER_PAGE).alias("page")
        )
        .agg(sorted_points.alias("points"))
        .select(
            "scenario_id", "page", contiguous_points["mortgage_rate"].alias("rates")
        )
        .withColumn("is_linked", months_before == page_start)
        .groupBy("scenario_id")
        .agg(F.flatten(F.sort_array(contiguous_pages)["rates"]).alias("mortgage_rate"))
        .withColumn("n_months", F.size("mortgage_rate").cast("bigint"))
        .select("scenario_id", "n_months", "mortgage_rate")
    )


def get_complete_paths(points: DataFrame, horizon: int) -> DataFrame:
    """Return the published paths that cover the horizon, as scenarios ready for projection."""
    valid_points = points.where(
        F.col("t").between(0, horizon - 1) & is_finite(F.col("mortgage_rate"))
    )
    return assemble_paths(standing_points(valid_points)).where(
        F.col("n_months") == horizon
    )


def check_scenario_coverage(points: DataFrame, horizon: int) -> DataFrame:
    """Check that each scenario has exactly one valid point for every month of the horizon.

    Points are not deduplicated, so a revision counts as a duplicate. Observed months are tracked
    in bitmasks, which needs only one small shuffle regardless of how many points a scenario has.
    """
    t = F.col("t")
    is_valid = t.between(0, horizon - 1) & is_finite(F.col("mortgage_rate"))
    month_bits = points.select(
        "scenario_id",
        F.when(is_valid, floor_div(t, _MONTHS_PER_BITMASK)).alias("word"),
        F.expr(f"shiftleft(1L, int(pmod(t, {_MONTHS_PER_BITMASK})))").alias("bit"),
    )
    bitmasks = (
        F.bit_or(F.when(F.col("word") == word_index, F.col("bit")).otherwise(0))
        for word_index in range(horizon // _MONTHS_PER_BITMASK + 1)
    )
    n_months = F.aggregate(
        "seen", F.lit(0).cast("bigint"), lambda acc, mask: acc + F.bit_count(mask)
    )
    trailing_ones = F.transform(
        "seen", lambda mask: F.bit_count(mask.bitwiseXOR(mask + 1)) - 1
    )
    gaps = F.transform(
        trailing_ones,
        lambda n, i: F.when(n < _MONTHS_PER_BITMASK, i * _MONTHS_PER_BITMASK + n),
    )
    is_short = F.col("n_months") < horizon
    coverage_status = (
        F.when(is_short, status.SHORT_PATH)
        .when(F.col("n_points") > horizon, "duplicate")
        .otherwise(status.OK)
    )
    return (
        month_bits.groupBy("scenario_id")
        .agg(F.count("word").alias("n_points"), F.array(*bitmasks).alias("seen"))
        .withColumn("n_months", n_months)
        .withColumn(
            "first_missing_t", F.when(is_short, F.array_min(gaps)).cast("bigint")
        )
        .withColumn("status", coverage_status)
        .drop("seen")
    )


def compute_rate_bands(points: DataFrame, horizon: int) -> DataFrame:
    """Compute the mean and approximate p5, p50 and p95 of the latest valid rates per month."""
    valid_points = points.where(
        F.col("t").between(0, horizon - 1) & is_fraction(F.col("mortgage_rate"))
    )
    percentiles = F.percentile_approx(
        "mortgage_rate", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
    )
    return (
        standing_points(valid_points)
        .groupBy("t")
        .agg(
            F.count("*").alias("n_paths"),
            F.avg("mortgage_rate").alias("mean_rate"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p05", "p50", "p95"])
            ),
        )
    )
