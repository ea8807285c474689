"""Loan-level validation, pool aggregation and sampling, with aggregation and sampling error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.columns import weighted_mean
from poolspeed.functions.rules import (
    ValidationRule,
    all_rules_pass,
    first_failure_reason,
    is_finite,
    is_fraction,
    is_positive,
    is_uint32,
)
from poolspeed.models import FormulaModel, RefiSCurve
from poolspeed.operators.projection import expand_monthly_speeds
from poolspeed.operators.scenarios import build_scenario_cases
from poolspeed.operators.sweep import cross_join_cases
from poolspeed.operators.tape import DEFAULTS, cast_pool_fields

# Relative tolerance for reconciling summed loan balances with the tape.
BALANCE_TOLERANCE = 0.001

# Prevents floating-point error from flooring an integer mean age to the month below.
_AGE_EPSILON = 1e-6
# Fraction of the sample drawn uniformly rather than by balance, which caps the sampling weights.
_UNIFORM_SHARE = 0.1


def loan_rules(needs_pool: bool = False) -> list[ValidationRule]:
    """Return the validation rules for loans."""
    rules = [
        ValidationRule("balance not positive", is_positive(F.col("balance"))),
        ValidationRule("age out of range", is_uint32(F.col("age"))),
        ValidationRule("note rate out of range", is_fraction(F.col("note_rate"))),
    ]
    return (
        [ValidationRule("pool missing", F.col("pool_id").isNotNull()), *rules]
        if needs_pool
        else rules
    )


def filter_valid_loans(loans: DataFrame, needs_pool: bool = False) -> DataFrame:
    """Return the loans that pass ``loan_rules``, filling null terms with the default."""
    valid_loans = loans.where(all_rules_pass(loan_rules(needs_pool)))
    return valid_loans.fillna({"original_term": DEFAULTS["original_term"]})


def get_rejected_loans(loans: DataFrame) -> DataFrame:
    """Return the loans that cannot be aggregated into a pool, with their first failure reason."""
    reason = first_failure_reason(loan_rules(needs_pool=True))
    return loans.withColumn("reason", reason).where(F.col("reason").isNotNull())


def aggregate_loans_to_pools(loans: DataFrame) -> DataFrame:
    """Aggregate valid loans by ``pool_id``, with balance-weighted coupon, age and term."""
    return (
        filter_valid_loans(loans, needs_pool=True)
        .groupBy("pool_id")
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("balance").alias("balance"),
            weighted_mean("note_rate", "balance").alias("wac"),
            weighted_mean("age", "balance").alias("wala"),
            weighted_mean("original_term", "balance").alias("mean_term"),
        )
        .withColumn("age", F.floor(F.col("wala") + _AGE_EPSILON))
        .withColumn("original_term", F.floor(F.col("mean_term") + 0.5))
    )


def reconcile_balances(aggregated_pools: DataFrame, pools: DataFrame) -> DataFrame:
    """Add ``tape_check``, which shows whether each pool's summed balance matches the tape."""
    reported_balances = pools.select(
        "pool_id",
        cast_pool_fields(pools)["balance"].alias("reported"),
        F.lit(True).alias("on_tape"),
    )
    abs_diff = F.abs(F.col("reported") - F.col("balance"))
    match_status = (
        F.when(F.col("on_tape").isNull(), "not on tape")
        .when(
            is_finite(abs_diff) & (abs_diff <= BALANCE_TOLERANCE * F.col("balance")),
            "agrees",
        )
        .otherwise("differs")
    )
    joined = aggregated_pools.join(reported_balances, "pool_id", "left")
    return joined.select(*aggregated_pools.columns, match_status.alias("tape_check"))


def compare_loan_and_pool_speeds(
    model: RefiSCurve, loans: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    """Compare mean SMM from loan-level and pool-average projections, per pool and scenario."""
    # Loans in a pool with the same rate and age (capped at full seasoning) are projected together.
    model_age = F.least("age", F.lit(max(math.ceil(model.seasoning_months), 0)))
    rep_lines = (
        filter_valid_loans(loans, needs_pool=True)
        .groupBy("pool_id", "note_rate", model_age.alias("model_age"))
        .agg(
            F.sum("balance").alias("balance"),
            weighted_mean("age", "balance").alias("age"),
        )
        .withColumn("wac", F.col("note_rate"))
    )
    pool_averages = rep_lines.groupBy("pool_id").agg(
        weighted_mean("wac", "balance").alias("wac"),
        weighted_mean("age", "balance").alias("age"),
    )
    combined = rep_lines.unionByName(pool_averages, allowMissingColumns=True)
    joined = cross_join_cases(
        combined,
        ["pool_id", "note_rate"],
        build_scenario_cases(scenarios, horizon),
        horizon,
    )
    return (
        expand_monthly_speeds(model, joined, horizon)
        .groupBy("pool_id", "scenario_id")
        .agg(
            weighted_mean("smm", "balance").alias("loan_smm"),
            F.avg(F.when(F.col("balance").isNull(), F.col("smm"))).alias("pool_smm"),
        )
        .withColumn("ratio", F.try_divide("loan_smm", "pool_smm"))
    )


def sample_loans(loans: DataFrame, max_size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_size`` valid loans, with higher probability for larger balances.

    Selection is based on a hash of the loan id, so the sample is deterministic. Each row has its
    inclusion probability (``chance``), the population size (``n_loans``), and a ``weight`` scaled
    so that the weighted balances sum to the population total.
    """
    if max_size < 1:
        raise ValueError(f"a sample needs room for at least one loan, got {max_size}")
    valid_loans = filter_valid_loans(loans).select(
        "loan_id", "age", "note_rate", "balance"
    )
    n_loans, total_balance = valid_loans.agg(F.count("*"), F.sum("balance")).first()
    sample = valid_loans.withColumn("chance", F.lit(1.0))
    weight_scale = 1.0
    n_sampled, target_size = n_loans, float(max_size)
    while n_sampled > max_size:
        # Target a few standard deviations below the limit so that retries are very rare.
        target_size *= max(0.5, 1.0 - 4.0 / math.sqrt(max_size))
        # Round the total: its last digits depend on summation order and must not affect the sample.
        balance_share = F.col("balance") / float(f"{total_balance:.6g}")
        sampling_share = (
            1.0 - _UNIFORM_SHARE
        ) * balance_share + _UNIFORM_SHARE / n_loans
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("loan_id", F.lit(seed)), 11) / 2.0**53
        )
        candidates = valid_loans.withColumn(
            "chance", F.least(target_size * sampling_share, F.lit(1.0))
        )
        sample = candidates.where(uniform_draw < F.col("chance"))
        estimated_total = F.sum(F.col("balance") / F.col("chance"))
        n_sampled, weight_scale = sample.agg(
            F.count("*"), total_balance / estimated_total
        ).first()
    return sample.withColumns(
        {
            "weight": F.lit(weight_scale) / F.col("chance"),
            "n_loans": F.lit(n_loans).cast("bigint"),
        }
    )


def estimate_runoff(
    model: FormulaModel, sample: DataFrame, scenarios: DataFrame, horizon: int
) -> DataFrame:
    """Estimate total prepayment and its standard error from a loan sample, per valid scenario.

    Amortization is ignored. The standard error is that of a ratio estimator under Poisson sampling.
    """
    cases = build_scenario_cases(scenarios, horizon)
    joined = cross_join_cases(
        sample.withColumn("wac", F.col("note_rate")), ["loan_id"], cases, horizon
    )
    weighted_balance = F.col("stands_for")
    prepaid_share = F.col("repaid")
    variance_weight = F.col("leverage")
    per_loan = (
        expand_monthly_speeds(model, joined, horizon)
        .withColumn("stands_for", F.col("weight") * F.col("balance"))
        .withColumn(
            "leverage", (1.0 - F.col("chance")) * weighted_balance * weighted_balance
        )
        .groupBy("loan_id", "scenario_id", "n_loans", weighted_balance, variance_weight)
        .agg((1.0 - F.product(1.0 - F.col("smm"))).alias("repaid"))
    )
    mean = weighted_mean(prepaid_share, weighted_balance)
    variance = (
        F.sum(variance_weight * prepaid_share * prepaid_share)
        - 2.0 * mean * F.sum(variance_weight * prepaid_share)
        + mean * mean * F.sum(variance_weight)
    )
    estimates = per_loan.groupBy("scenario_id").agg(
        F.max("n_loans").alias("n_loans"),
        F.count("*").alias("n_sampled"),
        F.sum(weighted_balance * prepaid_share).alias("runoff"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("std_error"),
    )
    return (
        cases.table.select("scenario_id")
        .join(estimates, "scenario_id", "left")
        .fillna(0)
    )
