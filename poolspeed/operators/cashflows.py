"""Project pool cash flows and remaining balances from prepayment speeds.

Each month, the opening balance pays interest at ``wac / 12`` and the scheduled principal of a
level-payment loan; that month's SMM is applied to the remainder. Only live pools are included (see
``filter_live_pools``). In grouped results, null keys form their own group.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.amortization import (
    instalment_share,
    months_left,
    scheduled_factor,
)
from poolspeed.functions.columns import weighted_mean
from poolspeed.functions.speeds import smm_to_cpr
from poolspeed.models import (
    AgeDrivenModel,
    ConfiguredModel,
    CustomFormula,
    CustomPath,
    Model,
    PathModel,
    PoolBlock,
    Runoff,
    psa,
)
from poolspeed.operators.blocks import Measure, measure_groups, compute_pool_measure
from poolspeed.operators.partitioning import repartition_by_group, spread, task_count
from poolspeed.operators.projection import (
    POOL_KEY,
    check_horizon,
    expand_monthly_speeds,
    project,
    with_assigned_config,
)
from poolspeed.operators.tape import filter_live_pools

AMOUNT_COLUMNS = (
    "begin_balance",
    "interest",
    "scheduled_principal",
    "prepaid_principal",
    "end_balance",
)

_SURVIVAL_COLUMN = "surviving_share"


def compute_block_runoff(
    model: Model, block: PoolBlock, rates: np.ndarray | None
) -> Runoff:
    """Compute the cash flows of a block of pools under the given model."""
    return Runoff(block, model.smm_matrix(block, rates))


def add_cashflows(speeds: DataFrame, path_key: Sequence[str] = POOL_KEY) -> DataFrame:
    """Add monthly cash flow columns to any model's speeds, up to each pool's maturity.

    ``speeds`` must contain the tape fields, ``smm``, and a contiguous ``t`` starting at 0.
    ``path_key`` lists the columns that uniquely identify a path.
    """
    prior_months = (
        Window.partitionBy(*path_key)
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survival = F.coalesce(F.product(1.0 - F.col("smm")).over(prior_months), F.lit(1.0))
    return _with_cashflow_amounts(
        filter_live_pools(speeds).where(F.col("t") < months_left()), survival
    )


def project_cashflows(
    model: Model, pools: DataFrame, horizon: int, scenarios: DataFrame | None = None
) -> DataFrame:
    """Project speeds for the live pools and convert them to monthly cash flows."""
    check_horizon(horizon)
    if isinstance(model, AgeDrivenModel):
        # Survival has a closed form for these models, which avoids the sort and the window.
        tape = spread(filter_live_pools(pools), horizon, *POOL_KEY)
        speeds = expand_monthly_speeds(
            model, tape, F.least(months_left(), F.lit(horizon))
        )
        return _with_cashflow_amounts(speeds, model.survival(F.col("age"), F.col("t")))
    if isinstance(model, CustomFormula):
        # This model can only be evaluated in the JVM, so it needs the window. Repartition the tape
        # by pool, regardless of its size, so that the window does not shuffle the monthly rows.
        tape = filter_live_pools(pools).repartition(
            task_count(pools, horizon), *POOL_KEY
        )
        speeds = project(model, tape, horizon, scenarios, skip_invalid=True)
        return add_cashflows(
            speeds, ["pool_id", "scenario_id"] if model.needs_scenario else POOL_KEY
        )
    survival_model = _with_survival(model)
    speeds = project(
        survival_model, filter_live_pools(pools), horizon, scenarios, skip_invalid=True
    )
    active_speeds = speeds.where(F.col("t") < months_left())
    return _with_cashflow_amounts(active_speeds, F.col(_SURVIVAL_COLUMN)).drop(
        _SURVIVAL_COLUMN
    )


def roll_forward(model: AgeDrivenModel, pools: DataFrame, months: int) -> DataFrame:
    """Advance the tape by ``months``, dropping pools that mature in that period.

    ``factor`` is the fraction of each pool's balance that remains outstanding.
    """
    check_horizon(months)
    return (
        filter_live_pools(pools)
        .where(months_left() > months)
        .withColumn("factor", _remaining_balance_factor(model, F.lit(months)))
        .withColumns(
            {
                "age": F.col("age") + months,
                "balance": F.col("balance") * F.col("factor"),
            }
        )
    )


def build_decrement_table(
    pools: DataFrame, group_col: str, psa_speeds: Sequence[int], years: int
) -> DataFrame:
    """Compute each group's outstanding share by year (from 0) and PSA speed (100 is 1x)."""
    months = F.col("year_no") * 12
    scheduled_balance = F.col("balance") * scheduled_factor(
        F.col("wac"), months_left(), months
    )
    outstanding_shares = (
        F.struct(
            F.lit(speed).alias("psa"),
            (
                F.sum(
                    F.col("scheduled") * psa(speed / 100).survival(F.col("age"), months)
                )
                / F.sum("balance")
            ).alias("outstanding_share"),
        )
        for speed in psa_speeds
    )
    return (
        repartition_by_group(filter_live_pools(pools), years, group_col, "pool_id")
        .withColumn("year_no", F.explode(F.sequence(F.lit(0), F.lit(years))))
        .withColumn("scheduled", scheduled_balance)
        .groupBy(group_col, "year_no")
        .agg(F.array(*outstanding_shares).alias("shares"))
        .select(group_col, "year_no", F.inline("shares"))
        .select(group_col, "psa", "year_no", "outstanding_share")
    )


def build_cashflow_ladder(
    pools: DataFrame, configs: DataFrame, group_col: str, rates: Sequence[float]
) -> DataFrame:
    """Compute each group's monthly cash flows under ``rates``, using each pool's assigned model.

    A group has no rows after its last pool matures.
    """
    model = ConfiguredModel()
    rate_path = np.array(rates)

    def compute_monthly_flows(block: PoolBlock, _: None) -> list[np.ndarray]:
        flows = compute_block_runoff(model, block, rate_path)
        amounts = (flows.interest, flows.scheduled, flows.prepaid)
        return [
            *(block["balance"] * amount for amount in amounts),
            block.months_left[:, :-1] > 0,
        ]

    columns = ["interest", "scheduled_principal", "prepaid_principal", "n_running"]
    measure = Measure(
        compute_monthly_flows, columns, len(rate_path), step="t", inputs=model.inputs
    )
    totals = measure_groups(
        with_assigned_config(filter_live_pools(pools), configs), group_col, measure
    )
    return totals.where(F.col("n_running") > 0).drop("n_running")


def compute_yearly_runoff(
    model: Model, pools: DataFrame, scenarios: DataFrame, group_col: str, years: int
) -> DataFrame:
    """Compute interest, principal and closing balance per group, scenario and year (from 1)."""

    def compute_yearly_flows(block: PoolBlock, rates: np.ndarray) -> list[np.ndarray]:
        flows = compute_block_runoff(model, block, rates)
        interest = flows.interest.reshape(-1, years, 12).sum(axis=2)
        year_end_factors = flows.balance[:, ::12]
        amounts = (
            interest,
            year_end_factors[:, :-1] - year_end_factors[:, 1:],
            year_end_factors[:, 1:],
        )
        return [block["balance"] * amount for amount in amounts]

    columns = ["interest", "principal", "end_balance"]
    measure = Measure(compute_yearly_flows, columns, 12 * years, "year", model.inputs)
    return measure_groups(
        filter_live_pools(pools), group_col, measure, scenarios
    ).select(
        "scenario_id",
        group_col,
        (F.col("year") + 1).cast("int").alias("year_no"),
        *measure.columns
    )


def compute_speed_curve(
    model: Model, pools: DataFrame, scenarios: DataFrame, group_col: str, horizon: int
) -> DataFrame:
    """Compute the aggregate ``smm`` and ``cpr`` per group, scenario and month.

    Pools are weighted by that month's ``exposure``, so fast-paying pools lose weight over time.
    """

    def compute_monthly_flows(block: PoolBlock, rates: np.ndarray) -> list[np.ndarray]:
        flows = compute_block_runoff(model, block, rates)
        balance = block["balance"]
        return [
            balance * flows.exposure,
            balance * flows.prepaid,
            block.months_left[:, 1:] > 0,
        ]

    columns = ["exposure", "prepaid", "n_exposed"]
    measure = Measure(compute_monthly_flows, columns, horizon, "t", model.inputs)
    smm = F.try_divide("prepaid", "exposure")
    return (
        measure_groups(filter_live_pools(pools), group_col, measure, scenarios)
        .where(F.col("n_exposed") > 0)
        .withColumns({"smm": smm, "cpr": smm_to_cpr(smm)})
        .drop("prepaid", "n_exposed")
    )


def rank_pools_by_prepayment(
    model: Model,
    pools: DataFrame,
    scenarios: DataFrame,
    group_col: str,
    horizon: int,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` pools by prepaid principal over the horizon, per scenario and group."""
    prepaid_df = compute_pool_measure(
        filter_live_pools(pools),
        _total_prepaid_measure(model, horizon),
        scenarios,
        keep=["pool_id", group_col],
    )
    # Spark pushes the row_number limit down to each task, so large groups stay distributed.
    rank_window = Window.partitionBy("scenario_id", group_col).orderBy(
        F.desc("prepaid_principal"), "pool_id"
    )
    return (
        prepaid_df.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("scenario_id", group_col, "place", "pool_id", "prepaid_principal")
    )


def compute_expected_prepayment(
    model: Model, pools: DataFrame, scenarios: DataFrame, group_col: str, horizon: int
) -> DataFrame:
    """Compute each group's probability-weighted mean, min and max prepayment over the horizon.

    Scenarios without a probability in (0, 1] are excluded, and the rest are renormalized.
    """
    valid_scenarios = scenarios.where(
        (F.col("probability") > 0.0) & (F.col("probability") <= 1.0)
    )
    prepaid = F.col("prepaid_principal")
    fastest_scenario_id = F.min(F.struct(-prepaid, "scenario_id"))["scenario_id"]
    return (
        measure_groups(
            filter_live_pools(pools),
            group_col,
            _total_prepaid_measure(model, horizon),
            valid_scenarios,
        )
        .join(valid_scenarios.select("scenario_id", "probability"), "scenario_id")
        .groupBy(group_col)
        .agg(
            weighted_mean(prepaid, "probability").alias("expected_prepaid"),
            F.min(prepaid).alias("min_prepaid"),
            F.max(prepaid).alias("max_prepaid"),
            fastest_scenario_id.alias("fastest_scenario_id"),
        )
    )


def _total_prepaid_measure(model: Model, horizon: int) -> Measure:
    def sum_prepaid(block: PoolBlock, rates: np.ndarray) -> list[np.ndarray]:
        return [
            (block["balance"] * compute_block_runoff(model, block, rates).prepaid).sum(
                axis=1
            )
        ]

    return Measure(sum_prepaid, ["prepaid_principal"], horizon, inputs=model.inputs)


def _with_survival(model: Model) -> CustomPath:
    """Wrap a model to also output the cumulative survival (share not yet prepaid) on each path."""

    def compute_paths(
        block: PoolBlock, rates: np.ndarray | None
    ) -> dict[str, np.ndarray]:
        is_path_model = isinstance(model, PathModel)
        base_outputs = (
            model.paths(block, rates)
            if is_path_model
            else {"smm": model.smm_matrix(block, rates)}
        )
        survival = np.ones(block.shape)
        np.cumprod(1.0 - base_outputs["smm"][:, :-1], axis=1, out=survival[:, 1:])
        return {**base_outputs, _SURVIVAL_COLUMN: survival}

    outputs = (*model.outputs, _SURVIVAL_COLUMN)
    version = model.model_version
    return CustomPath(
        compute_paths,
        model.needs_scenario,
        outputs,
        model.inputs,
        model_version=version,
    )


def _remaining_balance_factor(model: AgeDrivenModel, months: Column) -> Column:
    scheduled = scheduled_factor(F.col("wac"), months_left(), months)
    return scheduled * model.survival(F.col("age"), months)


def _with_cashflow_amounts(speeds: DataFrame, survival: Column) -> DataFrame:
    wac = F.col("wac")
    t = F.col("t")
    begin_balance = F.col("begin_balance")
    exposure = begin_balance - F.col("scheduled_principal")
    prepaid = F.col("smm") * exposure
    return (
        speeds.withColumn(
            "begin_balance",
            F.col("balance") * scheduled_factor(wac, months_left(), t) * survival,
        )
        .withColumns(
            {
                "interest": begin_balance * (wac / 12.0),
                "scheduled_principal": begin_balance
                * instalment_share(wac, months_left() - t),
            }
        )
        .withColumns({"prepaid_principal": prepaid, "end_balance": exposure - prepaid})
    )
