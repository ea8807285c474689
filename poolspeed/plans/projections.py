"""Standard runs that project prepayment speeds for the full tape under each model type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.rules import is_fraction
from poolspeed.functions.sql import register_sql
from poolspeed.jobs.projections import (
    store_assigned_projection,
    store_model_sweep,
    store_projection,
)
from poolspeed.jobs.requests import run_requests
from poolspeed.models import CustomPath, const_cpr, psa
from poolspeed.models.examples import fading_coupon, media_effect
from poolspeed.operators import projection
from poolspeed.operators.partitioning import spread
from poolspeed.operators.requests import (
    REQUEST_STATUS_COLUMNS,
    validate_requests,
    summarize_runs,
)
from poolspeed.operators.tape import pool_tape, filter_valid_pools
from poolspeed.plans.house import BEHAVIORAL, FULL_TERM, SCURVE
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables

_REQUEST_TABLES = ("run_requests", "model_configs", "scenarios", "pools")

_PSA_AND_CPR_QUERY = """
    WITH valid AS (SELECT * FROM {pools} WHERE is_valid_pool(age, original_term))
    SELECT p.pool_id, 'PSA' AS model_type, m.t, m.smm, m.cpr
    FROM valid p, LATERAL project_psa(p.age, 2.0, 12) m
    UNION ALL
    SELECT p.pool_id, 'CONST_CPR', m.t, m.smm, m.cpr
    FROM valid p, LATERAL project_const_cpr(0.06, 12) m
"""


def month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid pool into 12 projection months, each with its loan month."""
    pools = spread(
        filter_valid_pools(read_table(spark, data_dir, "pools")), 12, "pool_id"
    )
    return projection.month_grid(pools, 12).select("pool_id", "t", "loan_month")


def project_psa(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 360-month projection at 100 PSA for every valid pool."""
    pools = read_table(spark, data_dir, "pools")
    return store_projection(
        psa(1.0), pools, FULL_TERM, output or new_output_path(spark, "psa")
    )


def project_const_cpr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the baseline 36-month projection at a flat 6% CPR for every valid pool."""
    return store_projection(
        const_cpr(0.06, model_version=1),
        read_table(spark, data_dir, "pools"),
        36,
        output or new_output_path(spark, "const_cpr"),
        columns=["pool_id", "t", "smm", "cpr", "model_version"],
    )


def project_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 360-month speed paths at 150 PSA as array columns, one row per valid pool."""
    pools = read_table(spark, data_dir, "pools")
    output = output or new_output_path(spark, "paths")
    return store_projection(psa(1.5), pools, FULL_TERM, output, as_paths=True)


def project_refi_scurve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 36-month S-curve projection for every pool under every usable scenario."""
    pools, scenarios = read_tables(spark, data_dir, "pools", "scenarios")
    columns = ["pool_id", "scenario_id", "t", "smm", "cpr", "model_version"]
    output = output or new_output_path(spark, "scurve")
    return store_projection(SCURVE, pools, 36, output, scenarios, columns=columns)


def project_scenario_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 36-month S-curve speed paths as array columns, one row per pool and scenario."""
    pools, scenarios = read_tables(spark, data_dir, "pools", "scenarios")
    output = output or new_output_path(spark, "scenario_paths")
    return store_projection(SCURVE, pools, 36, output, scenarios, as_paths=True)


def project_behavioral(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 36-month projection with burnout and seasonality under every usable scenario."""
    pools, scenarios = read_tables(spark, data_dir, "pools", "scenarios")
    columns = ["pool_id", "scenario_id", "t", "burnout", "smm", "cpr"]
    output = output or new_output_path(spark, "behavioral")
    return store_projection(BEHAVIORAL, pools, 36, output, scenarios, columns=columns)


def project_custom(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 12-month projection for a custom model whose CPR starts at the coupon and decays."""
    pools = pool_tape(read_table(spark, data_dir, "pools")).where(
        is_fraction(F.col("wac"))
    )
    return store_projection(
        CustomPath(fading_coupon, model_version=7),
        pools,
        12,
        output or new_output_path(spark, "custom"),
        columns=["pool_id", "t", "smm", "model_version"],
    )


def project_custom_rate_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 24-month projection for a custom model driven by rates and the survival factor."""
    pools, scenarios = read_tables(spark, data_dir, "pools", "scenarios")
    model = CustomPath(media_effect, needs_scenario=True, outputs=("survival", "smm"))
    columns = ["pool_id", "scenario_id", "t", *model.outputs]
    output = output or new_output_path(spark, "custom_rate_state")
    return store_projection(model, pools, 24, output, scenarios, columns=columns)


def project_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 12-month projections for all valid rate-independent configs; resumes if interrupted."""
    configs, pools = read_tables(spark, data_dir, "model_configs", "pools")
    return store_model_sweep(
        configs, pools, 12, output or new_output_path(spark, "model_sweep")
    )


def project_assigned_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 60-month base-scenario projection for each pool using its assigned configuration."""
    tables = read_tables(spark, data_dir, "pools", "model_configs", "scenarios")
    return store_assigned_projection(
        *tables, 60, output or new_output_path(spark, "assigned_models")
    )


def project_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project 12 months at 200 PSA and at 6% CPR in a single Spark SQL query."""
    register_sql(spark)
    return spark.sql(
        _PSA_AND_CPR_QUERY, pools=pool_tape(read_table(spark, data_dir, "pools"))
    )


def refi_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's refinancing incentive over 12 months under every usable scenario."""
    incentives = projection.compute_refi_incentive(
        *read_tables(spark, data_dir, "pools", "scenarios"), 12
    )
    return incentives.select(
        "pool_id", "scenario_id", "t", "mortgage_rate", "incentive"
    )


def request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued projection request and return its status and status code."""
    return validate_requests(*read_tables(spark, data_dir, *_REQUEST_TABLES)).select(
        *REQUEST_STATUS_COLUMNS
    )


def request_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each queued request once, write its monthly speeds, and summarize them per pool."""
    tables = read_tables(spark, data_dir, *_REQUEST_TABLES)
    return summarize_runs(
        run_requests(*tables, output or new_output_path(spark, "requests"))
    )
