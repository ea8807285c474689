"""Standard runs for data lineage, reproducibility and change attribution."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.jobs.feeds import store_tape_history
from poolspeed.jobs.golden import freeze_golden, golden_table, reconcile_runs
from poolspeed.jobs.projections import store_audited_run
from poolspeed.models import psa
from poolspeed.operators import changes
from poolspeed.operators.audit import (
    RunInputs,
    attribute_cashflow_changes,
    check_model_properties,
    compare_model_versions,
)
from poolspeed.operators.configs import get_latest_house_curves
from poolspeed.operators.projection import project_paths
from poolspeed.operators.scenarios import collect_first_paths
from poolspeed.operators.tape import filter_valid_pools
from poolspeed.plans.house import FULL_TERM, SCURVE, load_base_case
from poolspeed.sources.output import Output
from poolspeed.sources.shared_folder import new_output_path
from poolspeed.sources.tables import read_table, read_tables

_WEEKLY_RUN_DATES = [dt.date(2025, 9, day) for day in (8, 15, 22, 29)]


def audit_stamps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 12-month projections for every S-curve and scenario, and return the run manifest."""
    tables = read_tables(spark, data_dir, "model_configs", "pools", "scenarios")
    return store_audited_run(
        *tables, 12, output or new_output_path(spark, "audited_run")
    )


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each pool's mean 12-month SMM at 100 PSA as of September's four weekly runs."""
    tables = read_tables(spark, data_dir, "pools", "pool_updates")
    mean_smm = psa(1.0).mean_smm(F.col("age"), 12).alias("mean_smm")
    snapshots = filter_valid_pools(
        changes.build_tape_snapshots(*tables, _WEEKLY_RUN_DATES)
    )
    return snapshots.select("run_date", "pool_id", "update_id", mean_smm)


def tape_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of every pool with its validity period (SCD Type 2)."""
    tables = read_tables(spark, data_dir, "pools", "pool_updates")
    history = store_tape_history(
        *tables, output or new_output_path(spark, "tape_history")
    )
    return history.drop("book_id", "original_term", "note_rate")


def golden_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Where two model versions' speeds on the updated tape depart from the frozen golden run."""
    pools, updates = read_tables(spark, data_dir, "pools", "pool_updates")
    out = Output(spark, output or new_output_path(spark, "golden"))
    golden, candidate = out.side_by_side(
        lambda: freeze_golden(_project_both_versions(pools), out.location),
        lambda: out.store(
            "candidate",
            _project_both_versions(changes.apply_tape_updates(pools, updates)),
        ),
    )
    return reconcile_runs(
        golden, candidate, out.location, versions=golden_table(out).partitions
    )


def model_property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rate-independent model's invariants over 360 months on the input tape."""
    return check_model_properties(
        *read_tables(spark, data_dir, "model_configs", "pools"), FULL_TERM
    )


def model_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each new model version moves each book's mean speed over 12 base-case months."""
    pools, rates = load_base_case(spark, data_dir, 12)
    return compare_model_versions(
        read_table(spark, data_dir, "model_configs"), pools, "book_id", rates
    )


def run_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the change in each book's 12-month cash flows between two runs to their inputs.

    The earlier run uses the initial tape, the previous house S-curve version and the base scenario.
    The later run uses the updated tape, the latest version and the next scenario.
    """
    pools, rates = load_base_case(spark, data_dir, 12)
    updates, configs, scenarios = read_tables(
        spark, data_dir, "pool_updates", "model_configs", "scenarios"
    )
    curves = get_latest_house_curves(configs, 2) or [SCURVE]
    paths = collect_first_paths(scenarios, 12, 2)
    earlier_inputs = RunInputs(pools, curves[-1], rates)
    later_inputs = (
        RunInputs(changes.apply_tape_updates(pools, updates), curves[0], paths[-1])
        if paths
        else earlier_inputs
    )
    return attribute_cashflow_changes(earlier_inputs, later_inputs, "book_id")


def _project_both_versions(pools: DataFrame) -> DataFrame:
    v1_paths, v2_paths = (
        project_paths(model, pools, 12, skip_invalid=True)
        for model in (psa(1.0, model_version=1), psa(1.5, model_version=2))
    )
    return v1_paths.union(v2_paths).select("model_version", "pool_id", "smm_path")
