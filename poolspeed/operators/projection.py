"""Prepayment speed projections for each pool and future month.

Month ``t`` is zero-based and corresponds to loan month ``age + t + 1``. Every pool is projected
over the full horizon, even past maturity. Other tape columns pass through, and Spark prunes those
that are not selected.
"""

import operator
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.functions.columns import double_array
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    first_failure_reason,
    is_finite,
)
from poolspeed.functions.speeds import cpr_to_smm, ramp_month, smm_to_cpr
from poolspeed.models import (
    AgeDrivenModel,
    ConfiguredModel,
    Model,
    Month,
    PathModel,
    PoolBlock,
)
from poolspeed.operators.blocks import iter_pool_blocks
from poolspeed.operators.configs import (
    MODEL_COLUMNS,
    build_config_cases,
    is_rate_driven,
    filter_valid_configs,
)
from poolspeed.operators.partitioning import spread
from poolspeed.operators.scenarios import build_scenario_cases, find_short_paths
from poolspeed.operators.sweep import cross_join_cases
from poolspeed.operators.tape import (
    pool_rejects,
    pool_tape,
    projection_rules,
    filter_valid_pools,
)

POOL_KEY = ("pool_id",)


def check_horizon(horizon: int) -> None:
    """Raise ``ValueError`` unless the horizon is at least one month."""
    if operator.index(horizon) < 1:
        raise ValueError(status.INVALID_HORIZON_MESSAGE % horizon)


def month_grid(pools: DataFrame, horizon: int | Column) -> DataFrame:
    """Explode pools to one row per pool and month, adding ``t`` and ``loan_month``.

    If ``mortgage_rate`` holds a scenario's rate path, it is replaced by that month's rate. A
    horizon given as a column must be at least 1 in every row.
    """
    if not isinstance(horizon, Column):
        check_horizon(horizon)
    month = _build_month(pools, F.col("t"))
    monthly_cols = {"loan_month": month.loan_month}
    if _has_rate_path(pools):
        monthly_cols["mortgage_rate"] = month.mortgage_rate
    return pools.withColumn("t", F.explode(_month_sequence(horizon))).withColumns(
        monthly_cols
    )


def expand_monthly_speeds(
    model: Model, pools: DataFrame, horizon: int | Column
) -> DataFrame:
    """Expand validated pools, already joined to their scenarios, to monthly ``smm`` and ``cpr``."""
    if isinstance(model, PathModel):
        grid = month_grid(
            pools.withColumn("paths", _model_paths_struct(model, horizon)), horizon
        )
        speeds = {name: F.col(f"paths.{name}")[F.col("t")] for name in model.outputs}
        speeds.setdefault("cpr", smm_to_cpr(speeds["smm"]))
        return grid.withColumns(speeds).drop("paths")
    month = Month(F.col("t"), F.col("loan_month"), F.col("mortgage_rate"))
    speeds = {"smm": model.smm(month), "cpr": model.cpr(month)}
    return month_grid(pools, horizon).withColumns(speeds)


def project(
    model: Model,
    pools: DataFrame,
    horizon: int,
    scenarios: DataFrame | None = None,
    *,
    key: Sequence[str] = POOL_KEY,
    skip_invalid: bool = False,
    group: str | None = None,
) -> DataFrame:
    """Project speeds with one row per pool, month and, for rate-driven models, scenario.

    Adds ``t``, ``loan_month``, ``smm``, ``cpr`` and ``model_version``. A scenario shorter than the
    horizon raises ``ValueError`` and an invalid pool fails the job at execution time, unless
    ``skip_invalid`` is set, which filters out both. ``pools`` may be a streaming DataFrame. ``key``
    lists the columns that uniquely identify a pool, and ``group`` names the column by which a
    rate-driven run will be aggregated or stored.
    """
    prepared = _prepare_projection_inputs(
        model, pools, horizon, scenarios, key, skip_invalid, group
    )
    return _with_model_version(expand_monthly_speeds(model, prepared, horizon), model)


def project_paths(
    model: Model,
    pools: DataFrame,
    horizon: int,
    scenarios: DataFrame | None = None,
    *,
    key: Sequence[str] = POOL_KEY,
    skip_invalid: bool = False,
    group: str | None = None,
) -> DataFrame:
    """Like ``project``, but return monthly speeds in the arrays ``smm_path`` and ``cpr_path``."""
    prepared = _prepare_projection_inputs(
        model, pools, horizon, scenarios, key, skip_invalid, group
    )
    if isinstance(model, AgeDrivenModel):
        paths = _age_driven_paths(model, horizon)
    elif isinstance(model, PathModel):
        prepared = prepared.withColumn("paths", _model_paths_struct(model, horizon))
        paths = {f"{name}_path": F.col(f"paths.{name}") for name in model.outputs}
        paths.setdefault("cpr_path", F.transform(paths["smm_path"], smm_to_cpr))
    else:
        cpr = F.transform(
            _month_sequence(horizon), lambda t: model.cpr(_build_month(prepared, t))
        )
        prepared = prepared.withColumn("paths", cpr)
        paths = {
            "smm_path": F.transform("paths", cpr_to_smm),
            "cpr_path": F.col("paths"),
        }
    return _with_model_version(
        prepared.withColumns(paths).drop("paths", "mortgage_rate"), model
    )


def projected_columns(model: Model, as_paths: bool = False) -> list[str]:
    """Return the columns that ``project`` or ``project_paths`` adds to or overwrites in a tape."""
    output_cols = dict.fromkeys([*model.outputs, "cpr"])
    scenario_cols = ["scenario_id"] if model.needs_scenario else []
    if as_paths:
        return [
            *scenario_cols,
            *(f"{name}_path" for name in output_cols),
            "model_version",
        ]
    rate_cols = ["mortgage_rate"] if model.needs_scenario else []
    return [
        *scenario_cols,
        *rate_cols,
        "t",
        "loan_month",
        *output_cols,
        "model_version",
    ]


def compute_refi_incentive(
    pools: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    """Compute each valid pool's coupon minus the market rate, per valid scenario and month."""
    check_horizon(horizon)
    valid_pools = filter_valid_pools(pools, needs_scenario=True)
    joined = cross_join_cases(
        valid_pools, POOL_KEY, build_scenario_cases(scenarios, horizon), horizon
    )
    incentive = F.col("wac") - F.col("mortgage_rate")
    return month_grid(joined, horizon).withColumn("incentive", incentive)


def project_models(
    configs: DataFrame,
    pools: DataFrame,
    horizon: int,
    scenarios: DataFrame | None = None,
    *,
    group: str | None = None,
) -> DataFrame:
    """Project every valid pool under every valid configuration in one pass over the tape.

    Without ``scenarios``, only rate-independent configurations run. With them, only rate-driven
    configurations run, once per valid scenario. See ``project`` for ``group``.
    """
    check_horizon(horizon)
    rate_driven = scenarios is not None
    cases = build_config_cases(
        filter_valid_configs(configs).where(is_rate_driven() == rate_driven)
    )
    if rate_driven:
        scenario_cases = build_scenario_cases(scenarios, horizon)
        cases = cases._replace(
            table=cross_join_cases(
                scenario_cases.table, scenario_cases.key, cases, growth=1
            ),
            key=[*cases.key, *scenario_cases.key],
            width=cases.width + scenario_cases.width,
        )
    tape = filter_valid_pools(pools, rate_driven).drop(*MODEL_COLUMNS)
    joined = cross_join_cases(tape, POOL_KEY, cases, horizon, group)
    return expand_monthly_speeds(ConfiguredModel(rate_driven), joined, horizon)


def with_assigned_config(
    pools: DataFrame, configs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join pools to valid configurations on ``config_id``."""
    return pools.join(
        filter_valid_configs(configs).select(*MODEL_COLUMNS), "config_id", how
    )


def with_rate_path(df: DataFrame, rates: Sequence[float] | None) -> DataFrame:
    """Set ``mortgage_rate`` to the same rate path in every row."""
    return df.withColumn("mortgage_rate", double_array(rates or []))


def project_assigned(
    pools: DataFrame, configs: DataFrame, horizon: int, rates: Sequence[float] | None
) -> tuple[DataFrame, DataFrame]:
    """Project each pool with its assigned configuration and return the speeds and rejected pools.

    There is no fallback model. Only pools with a rate-driven model need ``rates`` and a coupon.
    """
    check_horizon(horizon)
    pools_with_config = with_assigned_config(pool_tape(pools), configs, "left")
    rules = [
        *projection_rules(),
        ValidationRule("no valid config", F.col("model_type").isNotNull()),
        ValidationRule("wac not finite", ~is_rate_driven() | is_finite(F.col("wac"))),
        ValidationRule(
            "no usable scenario", ~is_rate_driven() | F.lit(len(rates or []) >= horizon)
        ),
    ]
    valid_pools = spread(
        pools_with_config.where(all_rules_pass(rules)), horizon, *POOL_KEY
    )
    speeds = expand_monthly_speeds(
        ConfiguredModel(), with_rate_path(valid_pools, rates), horizon
    )
    return speeds, pool_rejects(pools_with_config, rules)


def _prepare_projection_inputs(
    model: Model,
    pools: DataFrame,
    horizon: int,
    scenarios: DataFrame | None,
    key: Sequence[str],
    skip_invalid: bool,
    group: str | None,
) -> DataFrame:
    """Validate the inputs, repartition the pools and cross join them with scenarios if needed."""
    check_horizon(horizon)
    if skip_invalid:
        tape = filter_valid_pools(pools, model.needs_scenario)
    else:
        tape = _raise_on_invalid_pools(
            pool_tape(pools), projection_rules(model.needs_scenario), key
        )
    if not model.needs_scenario:
        return spread(tape, horizon, *key)
    if scenarios is None:
        raise ValueError(f"{status.UNSUPPORTED}: this model needs rate scenarios")
    if not skip_invalid and (
        short_path := find_short_paths(scenarios, horizon).first()
    ):
        raise ValueError(
            f"{status.SHORT_PATH}: scenario {short_path.scenario_id} covers "
            f"{short_path.n_months} of {horizon} months"
        )
    return cross_join_cases(
        tape, key, build_scenario_cases(scenarios, horizon), horizon, group
    )


def _raise_on_invalid_pools(
    tape: DataFrame, rules: Sequence[ValidationRule], key: Sequence[str]
) -> DataFrame:
    reason = first_failure_reason(rules)
    message = F.format_string(
        "cannot project pool %s: %s", F.concat_ws("/", *key), reason
    )
    # Wrap the assertion in a generator so the optimizer leaves it in place. A filter could be
    # pushed down to pools the caller has already excluded, and a plain column could be pruned.
    assertion = F.explode(F.array(F.assert_true(reason.isNull(), message).isNull()))
    return tape.withColumn("is_checked", assertion).drop("is_checked")


def _with_model_version(speeds: DataFrame, model: Model) -> DataFrame:
    return speeds.withColumn("model_version", F.lit(model.model_version).cast("bigint"))


def _month_sequence(horizon: int | Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(horizon).cast("bigint") - 1)


def _has_rate_path(pools: DataFrame) -> bool:
    return ("mortgage_rate", "array<double>") in pools.dtypes


def _build_month(pools: DataFrame, t: Column) -> Month:
    rate = (
        F.get("mortgage_rate", t.cast("int")) if _has_rate_path(pools) else F.lit(None)
    )
    return Month(t, F.col("age") + t + 1, rate)


def _age_driven_paths(model: AgeDrivenModel, horizon: int) -> dict[str, Column]:
    """Build each path as a slice of a new pool's path, which Spark constant-folds."""
    start = ramp_month(F.col("age") + 1).cast("int")
    cpr = [F.lit(float(value)) for value in model.ramp_cpr()]
    ramps = {"smm_path": [cpr_to_smm(value) for value in cpr], "cpr_path": cpr}
    return {
        name: F.slice(
            F.concat(F.array(*ramp), F.array_repeat(ramp[-1], horizon)), start, horizon
        )
        for name, ramp in ramps.items()
    }


def _model_paths_struct(model: PathModel, horizon: int) -> Column:
    """Return a struct with one array per model output. Only model inputs are sent to Python."""
    input_cols = (
        [*model.inputs, "mortgage_rate"] if model.needs_scenario else list(model.inputs)
    )

    def project_block(block: PoolBlock) -> pa.StructArray:
        rates = None
        if model.needs_scenario:
            rates = (
                block.rows["mortgage_rate"].flatten().to_numpy().reshape(block.shape)
            )
        paths = model.paths(block, rates)
        offsets = np.arange(block.shape[0] + 1, dtype=np.int32) * horizon
        arrays = [
            pa.ListArray.from_arrays(offsets, paths[name].ravel())
            for name in model.outputs
        ]
        return pa.StructArray.from_arrays(arrays, model.outputs)

    @F.arrow_udf(", ".join(f"{name} array<double>" for name in model.outputs))
    def compute_paths(pools: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(pools)
        return pa.concat_arrays(
            [project_block(block) for block in iter_pool_blocks([batch], horizon)]
        )

    return compute_paths(F.struct(*input_cols))
