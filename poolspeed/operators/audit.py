"""Audit operators: run manifests, run diffs, model property checks and change attribution."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.columns import weighted_mean
from poolspeed.functions.rules import is_false_or_null
from poolspeed.functions.speeds import cpr_to_smm, smm_to_cpr
from poolspeed.models import ConfiguredModel, Model, PoolBlock
from poolspeed.models.age_driven import SEASONED_AGE
from poolspeed.models.base import LOAN_TERMS
from poolspeed.models.configured import SCURVE_COLUMNS
from poolspeed.operators.blocks import Measure, measure_groups
from poolspeed.operators.cashflows import compute_block_runoff
from poolspeed.operators.configs import (
    build_config_cases,
    is_rate_driven,
    filter_valid_configs,
    pair_consecutive_versions,
)
from poolspeed.operators.projection import (
    POOL_KEY,
    expand_monthly_speeds,
    with_rate_path,
)
from poolspeed.operators.scenarios import filter_usable_scenarios
from poolspeed.operators.sweep import cross_join_cases
from poolspeed.operators.tape import filter_live_pools, filter_valid_pools

TOLERANCE = 1e-12

# Change attribution steps, in order. The last step is the sum of all the others.
ATTRIBUTION_STEPS = (
    "earlier run",
    "removed pools",
    "new pools",
    "moved pools",
    "altered pools",
    "model version",
    "scenario",
    "later run",
)


def build_run_manifest(
    speeds: DataFrame, configs: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    """Return summary statistics and an input fingerprint for each configuration and scenario.

    The fingerprint hashes the S-curve parameters and the rates used; names and ids are excluded.
    """
    summary = speeds.groupBy("config_id", "scenario_id", "model_version").agg(
        F.count_if(F.col("t") == 0).alias("n_pools"),
        F.count("*").alias("n_rows"),
        F.sum("smm").alias("sum_smm"),
        F.min("smm").alias("min_smm"),
        F.max("smm").alias("max_smm"),
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal values serialize identically.
    inputs = F.transform(
        F.concat(F.array(*SCURVE_COLUMNS), "mortgage_rate"), lambda x: x + 0.0
    )
    rate_paths = filter_usable_scenarios(scenarios, horizon).select(
        "scenario_id", "mortgage_rate"
    )
    return (
        summary.join(
            filter_valid_configs(configs).select("config_id", *SCURVE_COLUMNS),
            "config_id",
        )
        .join(rate_paths, "scenario_id")
        .select(*summary.columns, F.sha2(F.to_json(inputs), 256).alias("fingerprint"))
    )


def diff_runs(
    golden: DataFrame,
    candidate: DataFrame,
    key: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the speeds that are ``missing``, ``extra`` or ``changed`` in the candidate run.

    Each run has either one row per month or an ``smm_path`` array. If both use arrays, they are
    joined at the path level, and only the paths that differ are exploded.
    """
    runs = {"golden": golden, "candidate": candidate}
    both_have_paths = all("smm_path" in run.columns for run in runs.values())
    joined = (_join_changed_paths if both_have_paths else _join_monthly_speeds)(
        runs, key
    )
    old = F.col("golden_smm")
    new = F.col("candidate_smm")
    diff_type = (
        F.when(F.col("in_candidate").isNull(), "missing")
        .when(F.col("in_golden").isNull(), "extra")
        .when(
            is_false_or_null(old.eqNullSafe(new) | (F.abs(old - new) <= tolerance)),
            "changed",
        )
    )
    return joined.select(*key, diff_type.alias("kind"), old, new).where(
        F.col("kind").isNotNull()
    )


def summarize_diffs(differences: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model version, its differences by kind and whether it passes, which is to have none."""
    diff_types = ("missing", "extra", "changed")
    return (
        differences.select("model_version", "kind")
        .unionByName(versions.select("model_version"), allowMissingColumns=True)
        .groupBy("model_version")
        .agg(
            *(
                F.count_if(F.col("kind") == diff_type).alias(f"n_{diff_type}")
                for diff_type in diff_types
            ),
            F.when(F.count("kind") == 0, "pass").otherwise("fail").alias("verdict"),
        )
    )


def check_model_properties(
    configs: DataFrame, pools: DataFrame, horizon: int
) -> DataFrame:
    """Check range, monotonicity, capping and SMM/CPR round trips of each rate-independent model.

    Pools at the same point on the ramp share a path, so each distinct path is checked once and
    weighted by its pool count.
    """
    age_counts = (
        filter_valid_pools(pools)
        .groupBy(F.least("age", F.lit(SEASONED_AGE)).alias("age"))
        .count()
    )
    models = build_config_cases(filter_valid_configs(configs).where(~is_rate_driven()))
    joined = cross_join_cases(age_counts, ["age"], models, growth=0)
    smm, smm_delta = F.col("smm"), F.col("step")
    conditions = {
        "n_values": F.lit(True),
        "n_rising": smm_delta > TOLERANCE,
        "n_falling": smm_delta < -TOLERANCE,
        "n_capped": F.col("cpr") == 1.0,
        "n_round_trip_errors": F.abs(cpr_to_smm(smm_to_cpr(smm)) - smm) > TOLERANCE,
    }
    counts = [
        F.sum(F.when(c, F.col("count")).otherwise(0)).alias(n)
        for n, c in conditions.items()
    ]
    path_window = Window.partitionBy("age", "config_id").orderBy("t")
    return (
        expand_monthly_speeds(ConfiguredModel(needs_scenario=False), joined, horizon)
        .withColumn("step", smm - F.lag(smm).over(path_window))
        .groupBy("config_id")
        .agg(
            *counts[:-1],
            F.min(smm).alias("min_smm"),
            F.max(smm).alias("max_smm"),
            counts[-1],
        )
    )


def compare_model_versions(
    configs: DataFrame, pools: DataFrame, group: str, rates: Sequence[float]
) -> DataFrame:
    """Compare each group's balance-weighted SMM along ``rates`` between consecutive versions."""
    config_id_by_side = F.create_map(
        F.lit("new"), "config_id", F.lit("previous"), "previous_config_id"
    )
    version_pairs = pair_consecutive_versions(configs).select(
        "model_name",
        "model_version",
        "previous_version",
        F.explode(config_id_by_side).alias("side", "config_id"),
    )
    models = build_config_cases(
        filter_valid_configs(configs).join(version_pairs, "config_id", "left_semi")
    )
    tape = filter_live_pools(pools).select("pool_id", group, *LOAN_TERMS)
    joined = with_rate_path(
        cross_join_cases(tape, POOL_KEY, models, len(rates), group), rates
    )
    pivoted_means = (
        F.max(F.when(F.col("side") == side, F.col("smm"))).alias(f"{side}_smm")
        for side in ("previous", "new")
    )
    return (
        expand_monthly_speeds(ConfiguredModel(), joined, len(rates))
        .groupBy(group, "config_id")
        .agg(weighted_mean("smm", "balance").alias("smm"))
        .join(version_pairs, "config_id")
        .groupBy("model_name", "model_version", group, "previous_version")
        .agg(*pivoted_means)
    )


class RunInputs(NamedTuple):
    """The complete inputs of a cash-flow run."""

    pools: DataFrame
    model: Model
    rates: Sequence[float]


def attribute_cashflow_changes(
    earlier: RunInputs, later: RunInputs, group: str
) -> DataFrame:
    """Break down the change in each group's cash flows between two runs by cause.

    Tape changes are applied first, under the earlier model and rates, then the model, then the
    rates. A pool that changes group is subtracted from the old group at its old value and added to
    the new group at its new value. A pool without cash flows is treated as absent.
    """
    old_rates = np.array(earlier.rates)
    new_rates = np.array(later.rates)
    run_settings = [
        (earlier.model, old_rates),
        (later.model, old_rates),
        (later.model, new_rates),
    ]

    def compute_attribution(block: PoolBlock, _: None) -> list[np.ndarray]:
        is_later = block["is_later"]
        cause_signs = np.where(is_later, 1.0, -1.0) * (
            block["cause"] == ATTRIBUTION_STEPS[1:5]
        )

        def build_waterfall(
            old: np.ndarray, with_new_model: np.ndarray, new: np.ndarray
        ) -> np.ndarray:
            later_steps = is_later * np.hstack(
                [with_new_model - old, new - with_new_model, new]
            )
            return block["balance"] * np.hstack(
                [~is_later * old, cause_signs * old, later_steps]
            )

        runoffs = [
            compute_block_runoff(model, block, rates) for model, rates in run_settings
        ]
        components = zip(
            *((runoff.interest, runoff.scheduled, runoff.prepaid) for runoff in runoffs)
        )
        return [
            build_waterfall(*(flows.sum(axis=1, keepdims=True) for flows in component))
            for component in components
        ]

    output_cols = ["interest", "scheduled_principal", "prepaid_principal"]
    input_cols = [*LOAN_TERMS, *earlier.model.inputs, *later.model.inputs]
    measure = Measure(
        compute_attribution,
        output_cols,
        len(old_rates),
        "step_no",
        [*input_cols, "is_later", "cause"],
    )
    step_name = F.lit(list(ATTRIBUTION_STEPS))[F.col("step_no")]
    classified_pools = _classify_tape_changes(
        earlier.pools, later.pools, group, input_cols
    )
    return measure_groups(classified_pools, group, measure).select(
        group, F.col("step_no").cast("int"), step_name.alias("step"), *output_cols
    )


def _classify_tape_changes(
    earlier: DataFrame, later: DataFrame, group: str, input_cols: Sequence[str]
) -> DataFrame:
    """Return the live pools of both tapes, each labeled with its change type in ``cause``."""
    record = F.struct(*dict.fromkeys([group, *input_cols]))
    old, new = F.col("old"), F.col("new")
    cause = (
        F.when(new.isNull(), "removed pools")
        .when(old.isNull(), "new pools")
        .when(~old[group].eqNullSafe(new[group]), "moved pools")
        .when(old != new, "altered pools")
        .otherwise("none")
    )
    return (
        filter_live_pools(earlier)
        .select("pool_id", record.alias("old"))
        .join(
            filter_live_pools(later).select("pool_id", record.alias("new")),
            "pool_id",
            "full",
        )
        .withColumn("cause", cause)
        .select(
            "pool_id", "cause", F.posexplode(F.array(old, new)).alias("side", "pool")
        )
        .where(F.col("pool").isNotNull())
        .select("pool_id", "cause", (F.col("side") == 1).alias("is_later"), "pool.*")
    )


def _join_monthly_speeds(runs: dict[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Full outer join two runs' monthly speeds, with an ``in_<run>`` presence flag for each."""

    def select_monthly_speeds(name: str, run: DataFrame) -> DataFrame:
        if "smm_path" in run.columns:
            run = run.select("*", F.posexplode("smm_path").alias("t", "smm"))
        return run.select(
            *key, F.col("smm").alias(f"{name}_smm"), F.lit(True).alias(f"in_{name}")
        )

    left, right = (select_monthly_speeds(name, run) for name, run in runs.items())
    return left.join(right, list(key), "full")


def _join_changed_paths(runs: dict[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Join two runs like ``_join_monthly_speeds``, but drop identical paths before exploding."""
    path_key = [name for name in key if name != "t"]
    left, right = (
        run.select(*path_key, run["smm_path"].alias(name)) for name, run in runs.items()
    )
    max_length = F.greatest(F.lit(1), *(F.array_size(name) for name in runs)).cast(
        "bigint"
    )
    t = F.col("t")
    return (
        left.join(right, path_key, "full")
        .where(~F.equal_null(*map(F.col, runs)))
        .withColumn("t", F.explode(F.sequence(F.lit(0), max_length - 1)))
        .withColumns({f"{name}_smm": F.get(name, t.cast("int")) for name in runs})
        .withColumns(
            {f"in_{name}": F.when(t < F.array_size(name), True) for name in runs}
        )
    )
