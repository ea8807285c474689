"""Tests for cash flow projections and solvers against a month-by-month reference implementation."""

import math
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from poolspeed import (
    add_cashflows,
    const_cpr,
    project,
    project_cashflows,
    psa,
    tape_from_columns,
)
from poolspeed.operators.cashflows import AMOUNT_COLUMNS, roll_forward
from poolspeed.operators.risk import value_at_risk
from poolspeed.plans import actuals, audit, portfolio, valuation
from poolspeed.plans.house import SCURVE
from tests.support.compare import assert_results_equal, collect_rows, query_rows
from tests.support.plain import (
    amortize,
    average_life,
    price,
    psa_path,
    scurve_path,
    cpr_to_smm,
)

PRICED_POOLS = "FROM live_pools WHERE price BETWEEN 50 AND 200 AND isfinite(price)"


def collect_by_pool(df, column):
    return {row.pool_id: row[column] for row in df.collect()}


def load_rate_paths(data_dir, condition):
    query = f"""SELECT list(rate ORDER BY t) AS path FROM rates WHERE {condition}
        GROUP BY scenario_id ORDER BY scenario_id"""
    return [row["path"] for row in query_rows(data_dir, query)]


def test_cashflows_match_known_amounts(spark):
    tape = tape_from_columns(spark, {"age": [0], "balance": [1e6], "wac": [0.065]})
    first, second = (
        project_cashflows(psa(), tape, 2).orderBy("t").select(*AMOUNT_COLUMNS).collect()
    )
    assert first == pytest.approx(
        (1e6, 5416.6667, 904.0136, 166.6688, 998929.3176), abs=1e-4
    )
    assert second[1:] == pytest.approx(
        (5410.8671, 908.7587, 333.2850, 997687.2739), abs=1e-4
    )


@pytest.mark.parametrize("model", [psa(0), psa(3), psa(20), const_cpr(1)], ids=repr)
def test_closed_form_matches_cumulative_product(table, model):
    closed_form_df = project_cashflows(model, table("pools"), 70)
    cumulative_df = add_cashflows(project(model, table("pools"), 70, skip_invalid=True))
    assert_results_equal(
        *(
            df.select("pool_id", "t", *AMOUNT_COLUMNS)
            for df in (closed_form_df, cumulative_df)
        )
    )


def test_principal_reconciles_to_balance_in_every_scenario(table):
    total_principal = F.sum(F.col("scheduled_principal") + F.col("prepaid_principal"))
    totals = (
        project_cashflows(SCURVE, table("pools"), 360, table("scenarios"))
        .groupBy("pool_id", "scenario_id", "balance")
        .agg((total_principal + F.max_by("end_balance", "t")).alias("accounted"))
        .collect()
    )
    assert len({row.scenario_id for row in totals}) == 3
    assert [row.accounted for row in totals] == pytest.approx(
        [row.balance for row in totals]
    )


def test_near_zero_coupon_amortizes_like_zero_coupon(spark):
    tape = tape_from_columns(spark, {"age": [0], "balance": [360.0], "wac": [1e-300]})
    cashflows = project_cashflows(psa(0), tape, 360).collect()
    assert [row.scheduled_principal for row in cashflows] == pytest.approx([1.0] * 360)


def test_roll_forward_six_months_twice_equals_twelve_months(table):
    rolled_twice_df = roll_forward(
        psa(1.5), roll_forward(psa(1.5), table("pools"), 6), 6
    )
    assert_results_equal(
        rolled_twice_df.drop("factor"),
        roll_forward(psa(1.5), table("pools"), 12).drop("factor"),
    )


def test_yields_reproduce_market_prices(spark, data_dir):
    yields = collect_by_pool(
        valuation.yield_from_price(spark, data_dir), "annual_yield"
    )
    for pool in query_rows(data_dir, PRICED_POOLS):
        cashflows = amortize(pool, psa_path(1.5, pool["age"]))
        repriced = price(cashflows, [yields.pop(pool["pool_id"])] * 360)
        assert repriced == pytest.approx(pool["price"], rel=1e-11)
    assert not yields


def test_spreads_reproduce_market_prices(spark, data_dir):
    spreads = collect_by_pool(
        valuation.option_adjusted_spread(spark, data_dir), "spread"
    )
    paths = load_rate_paths(data_dir, "sane_months >= 360 AND t < 360")
    for pool in query_rows(data_dir, PRICED_POOLS):
        spread = spreads.pop(pool["pool_id"])
        path_cashflows = [
            amortize(pool, scurve_path(pool["age"], pool["wac"], path))
            for path in paths
        ]
        prices = [
            price(cashflows, [rate + spread for rate in path])
            for cashflows, path in zip(path_cashflows, paths)
        ]
        assert sum(prices) / len(prices) == pytest.approx(pool["price"], rel=1e-11)
    assert not spreads


def test_spreads_are_unchanged_when_paths_exceed_inline_limit(
    spark, awkward_dir, setting
):
    single_pass_result = valuation.option_adjusted_spread(spark, awkward_dir).toArrow()
    setting("spark.poolspeed.inlineValues", "1")
    assert_results_equal(
        valuation.option_adjusted_spread(spark, awkward_dir), single_pass_result
    )


def test_equivalent_flat_cpr_reproduces_average_life(spark, data_dir):
    flat_cprs = collect_by_pool(
        valuation.equivalent_flat_cpr(spark, data_dir), "flat_cpr"
    )
    for pool in query_rows(data_dir, "FROM live_pools"):
        cpr = flat_cprs.pop(pool["pool_id"])
        if pool["original_term"] - pool["age"] == 1:
            assert cpr is None
            continue
        target_life = average_life(amortize(pool, psa_path(1.5, pool["age"])))
        assert average_life(amortize(pool, [cpr_to_smm(cpr)] * 360)) == pytest.approx(
            target_life, rel=1e-11
        )
        assert pool["age"] < 29 or cpr == pytest.approx(0.09, abs=1e-12)
    assert not flat_cprs


def test_implied_psa_is_minimum_speed_matching_observed_survival(spark, data_dir):
    query = """SELECT pool_id, list(age) AS ages, product(1 - smm) AS survival
        FROM kept_reports WHERE age >= 0 GROUP BY pool_id"""
    implied_speeds = {
        row.pool_id: row for row in actuals.implied_psa_speed(spark, data_dir).collect()
    }
    for pool in query_rows(data_dir, query):
        row, ages = implied_speeds.pop(pool["pool_id"]), pool["ages"]
        assert (row.n_months, row.survival) == pytest.approx(
            (len(ages), pool["survival"])
        )
        upper_bound, lower_bound = (
            math.prod(
                1 - psa_path(row.psa_speed * multiplier, age, 1)[0] for age in ages
            )
            for multiplier in (1 - 1e-9, 1 + 1e-9)
        )
        assert (
            row.psa_speed == 0
            if row.survival == 1
            else lower_bound <= row.survival < upper_bound
        )
    assert not implied_speeds


def test_refi_trigger_rate_produces_twenty_percent_book_cpr(spark, data_dir):
    query = "SELECT book_id, list(p) AS pools FROM live_pools p GROUP BY book_id"
    triggers = {
        row.book_id: row
        for row in portfolio.refi_trigger_rate(spark, data_dir).collect()
    }

    def compute_book_cpr(pools, rate):
        prepaid = sum(
            p["balance"] * scurve_path(p["age"], p["wac"], [rate])[0] for p in pools
        )
        return 1 - (1 - prepaid / sum(p["balance"] for p in pools)) ** 12

    for book in query_rows(data_dir, query):
        row, pools = triggers.pop(book["book_id"]), book["pools"]
        assert row.n_pools == len(pools)
        if compute_book_cpr(pools, 0.2) <= 0.2 <= compute_book_cpr(pools, 0.0):
            assert compute_book_cpr(pools, row.trigger_rate) == pytest.approx(
                0.2, abs=1e-11
            )
        else:
            assert row.trigger_rate is None
    assert not triggers


def test_change_attribution_reconciles_two_runs(spark, awkward_dir):
    old_tape = {
        pool["pool_id"]: pool for pool in query_rows(awkward_dir, "FROM live_pools")
    }
    updated_pools_query = """SELECT pool_id, book_id, age, coalesce(original_term, 360) AS original_term,
            balance, coalesce(wac, 0) AS wac
        FROM valid_updated_pools WHERE age < coalesce(original_term, 360) AND balance > 0
            AND isfinite(balance) AND coalesce(wac, 0) BETWEEN 0 AND 1"""
    new_tape = {
        pool["pool_id"]: pool for pool in query_rows(awkward_dir, updated_pools_query)
    }
    old_path, new_path, *_ = load_rate_paths(
        awkward_dir, "finite_months >= 12 AND t < 12"
    )
    old_curve = (0.05, 0.45, 0.0075, 400, 30)
    new_curve = (0, 0.9, 0.00601, 9e4, 0)
    moved_ids = {
        key
        for key in old_tape.keys() & new_tape
        if old_tape[key]["book_id"] != new_tape[key]["book_id"]
    }
    id_groups = [
        old_tape.keys() - new_tape,
        new_tape.keys() - old_tape,
        moved_ids,
        (old_tape.keys() & new_tape) - moved_ids,
    ]

    def sum_prepaid(book_id, tape, pool_ids, curve=old_curve, path=old_path):
        pools = [
            pool
            for key, pool in tape.items()
            if key in pool_ids and pool["book_id"] == book_id
        ]
        schedules = (
            amortize(p, scurve_path(p["age"], p["wac"], path, curve)) for p in pools
        )
        return sum(cashflow.prepaid for schedule in schedules for cashflow in schedule)

    result_df = audit.run_change_attribution(spark, awkward_dir).orderBy(
        "book_id", "step_no"
    )
    steps_by_book = {
        book_id: list(rows)
        for book_id, rows in groupby(collect_rows(result_df), lambda r: r["book_id"])
    }
    assert steps_by_book.keys() == {
        pool["book_id"] for pool in [*old_tape.values(), *new_tape.values()]
    }
    for book_id, steps in steps_by_book.items():
        after_model_change = sum_prepaid(book_id, new_tape, new_tape, new_curve)
        after_rate_change = sum_prepaid(
            book_id, new_tape, new_tape, new_curve, new_path
        )
        expected = [
            sum_prepaid(book_id, old_tape, old_tape),
            *(
                sum_prepaid(book_id, new_tape, ids)
                - sum_prepaid(book_id, old_tape, ids)
                for ids in id_groups
            ),
            after_model_change - sum_prepaid(book_id, new_tape, new_tape),
            after_rate_change - after_model_change,
            after_rate_change,
        ]
        assert [step["prepaid_principal"] for step in steps] == pytest.approx(
            expected, abs=1e-5
        )
        for column in ("interest", "scheduled_principal"):
            step_total = sum(step[column] for step in steps[:-1])
            assert step_total == pytest.approx(steps[-1][column], abs=1e-5)


@pytest.mark.parametrize(("n_shocks", "worst"), [(100, [100]), (201, [201, 200, 199])])
def test_value_at_risk_uses_worst_one_percent_of_losses_rounded_up(
    spark, n_shocks, worst
):
    values_df = spark.range(n_shocks + 1).selectExpr(
        "cast(NULL AS bigint) AS book_id",
        "date_from_unix_date(nullif(int(id), 0)) AS shock_month",
        "1000D - id AS value",
    )
    expected = (None, n_shocks, 1000, min(worst), sum(worst) / len(worst))
    assert value_at_risk(values_df, "book_id").collect() == [expected]
