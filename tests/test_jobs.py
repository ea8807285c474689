"""Tests for batch job output, idempotency and failure recovery."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from poolspeed import Output, project, project_models, project_paths, psa
from poolspeed.cli import main
from poolspeed.jobs.feeds import (
    ProjectionStore,
    ScenarioStore,
    TapeStore,
    split_into_time_batches,
    store_tape_history,
)
from poolspeed.jobs.golden import freeze_golden, reconcile_runs
from poolspeed.jobs.registry import merge_into_registry
from poolspeed.jobs.requests import run_requests
from poolspeed.jobs.summaries import store_realized_speeds
from poolspeed.operators import partitioning, requests
from poolspeed.operators.audit import diff_runs
from poolspeed.plans import audit
from poolspeed.plans.catalog import get_equivalent_sql, get_standard_runs
from tests.support.awkward import MONTHS, BASE_TIMESTAMP
from tests.support.compare import assert_results_equal, query_exact_rows, run_sql
from tests.support.stops import stopped_before_commit

PROJECTION_FUNCTIONS = (project, project_paths)


@pytest.fixture
def expected(awkward_dir):
    """Return a function that executes the named run's equivalent SQL on the edge-case tables."""
    return lambda name: run_sql(awkward_dir, get_equivalent_sql()[name])


def distinct(df, *columns):
    rows = df.select(*columns).distinct().collect()
    return {tuple(row) if len(columns) > 1 else row[0] for row in rows}


def test_projection_store_rejects_different_model_or_horizon(spark, output):
    for _ in range(2):
        ProjectionStore(spark, output, psa(), 36)
    for model, horizon in [(psa(), 12), (psa(2), 36)]:
        with pytest.raises(ValueError, match="was started with"):
            ProjectionStore(spark, output, model, horizon)


def test_diff_runs_is_consistent_across_row_and_path_formats(table):
    pools_df = table("pools")
    key_columns = ["model_version", "pool_id", "t"]
    aged_df = pools_df.where("pool_id % 5 > 0").withColumn(
        "age", F.try_add("age", F.col("pool_id") % 2)
    )
    for horizon in (3, 4):
        run_args = (psa(), pools_df.where("pool_id % 7 > 0"), 3), (
            psa(),
            aged_df,
            horizon,
        )
        row_dfs, path_dfs = (
            [func(*args, skip_invalid=True) for args in run_args]
            for func in PROJECTION_FUNCTIONS
        )
        expected_df = diff_runs(*row_dfs, key_columns)
        assert distinct(expected_df, "kind") == {"missing", "extra", "changed"}
        assert_results_equal(diff_runs(*path_dfs, key_columns), expected_df)
        assert_results_equal(
            diff_runs(path_dfs[0], row_dfs[1], key_columns), expected_df
        )


def test_requests_run_exactly_once_across_waves_and_failures(
    spark, table, expected, output, monkeypatch
):
    monkeypatch.setattr(requests, "_REQUESTS_PER_TILE", 4)
    monkeypatch.setattr(requests, "_POOLS_PER_TILE", 5)
    monkeypatch.setattr(partitioning, "_ROWS_PER_SALT", 7)
    job_args = (
        *map(table, ["run_requests", "model_configs", "scenarios", "pools"]),
        output,
    )
    with stopped_before_commit("ledger", 2):
        run_requests(*job_args, values_per_wave=40_000)
    run_requests(*job_args)
    assert_results_equal(
        requests.summarize_runs(run_requests(*job_args)), expected("request_runs")
    )

    ledger_df = Output(spark, output).read("ledger")
    assert_results_equal(ledger_df.drop("wave"), expected("request_checks"))
    assert distinct(ledger_df, "wave") == {1, 2}


def test_registry_merge_is_incremental_and_idempotent(spark, table, expected, output):
    configs_df = table("model_configs")
    job_output = Output(spark, output)
    for batch_filter in ("config_id <= 7", "config_id > 7", "config_id <= 7"):
        merge_into_registry(configs_df.where(batch_filter), output)
    outcomes_df = merge_into_registry(configs_df, output)
    assert_results_equal(outcomes_df, expected("model_registry_merge"))
    registered_df = outcomes_df.where("outcome = 'registered'").select("config_id")
    assert_results_equal(job_output.read("registry").select("config_id"), registered_df)
    rejected_df = outcomes_df.where("outcome IN ('rejected', 'conflict')")
    assert_results_equal(job_output.read("refused_configs"), rejected_df)


def test_tape_upsert_handles_failed_commit_and_out_of_order_batches(
    spark, table, expected, output
):
    store = TapeStore(spark, output)
    store.start_from(table("pools"))
    first_batch, second_batch, third_batch = split_into_time_batches(
        table("pool_updates"), "received_at", 3
    )
    with stopped_before_commit("tape", 2):
        store.merge(first_batch)
    assert distinct(store.read(), "pool_id") == distinct(table("pools"), "pool_id")
    for batch in (third_batch, second_batch, third_batch):
        store.merge(batch)
    store.entries.compact()
    store.merge(first_batch)
    assert_results_equal(store.read(), expected("tape_upsert"))


def test_late_arriving_updates_split_history_intervals(spark, table, expected, output):
    pools_df = table("pools")
    updates_df = table("pool_updates")
    cutoff = BASE_TIMESTAMP.replace(day=25)
    store_tape_history(
        pools_df, updates_df.where(F.col("received_at") < cutoff), output
    )
    history_df = store_tape_history(pools_df, updates_df, output, received_since=cutoff)
    assert_results_equal(
        history_df.drop("book_id", "original_term", "note_rate"),
        expected("tape_history"),
    )
    assert len(Output(spark, output).table("history").writes) == 2


def test_projection_refresh_is_incremental(spark, table, expected, output):
    store = ProjectionStore(spark, output, psa(), 36)
    store.start_from(table("pools"))
    for batch in reversed(
        list(split_into_time_batches(table("pool_updates"), "received_at", 2))
    ):
        store.refresh(batch)
    store.refresh(table("pool_updates"))
    paths_table = store.paths.table
    assert paths_table.read_writes(paths_table.writes[-1:]).count() == 0
    assert_results_equal(store.read(), expected("projection_refresh"))


def test_stale_rate_points_do_not_overwrite_newer_ones(spark, table, expected, output):
    store = ScenarioStore(spark, output)
    older_batch, newer_batch = split_into_time_batches(
        table("rate_points"), "published_at", 2
    )
    for batch in (newer_batch, older_batch, older_batch):
        store.merge(batch)
    assert_results_equal(store.publish_paths(), expected("scenario_store_merge"))


def test_golden_results_are_immutable_and_reconciled_per_model_version(
    spark, table, output
):
    def project_speeds(speed, version):
        speeds_df = project(psa(speed, version), table("pools"), 2, skip_invalid=True)
        return speeds_df.select("model_version", "pool_id", "t", "smm")

    freeze_golden(project_speeds(1, 1), output)
    candidate_df = project_speeds(3, 1).union(project_speeds(2, 2))
    golden_df = freeze_golden(candidate_df, output)
    assert_results_equal(golden_df, project_speeds(1, 1).union(project_speeds(2, 2)))
    diff_df = reconcile_runs(golden_df, candidate_df, output)
    assert distinct(diff_df, "model_version", "kind") == {(1, "changed")}
    verdicts_df = Output(spark, output).read("verdicts")
    assert distinct(verdicts_df, "model_version", "verdict") == {
        (1, "fail"),
        (2, "pass"),
    }


@pytest.mark.parametrize("inline_values", ["100000", "30"], ids=["inlined", "tiled"])
def test_manifest_summarizes_output_and_fingerprints_inputs(
    spark, awkward_dir, setting, inline_values
):
    setting("spark.poolspeed.inlineValues", inline_values)
    summaries = query_exact_rows(awkward_dir, "manifest")
    inputs = [summary.pop("inputs") for summary in summaries]
    manifest_df = audit.audit_stamps(spark, awkward_dir)
    assert_results_equal(manifest_df.drop("fingerprint"), summaries)
    fingerprints = [
        row.fingerprint
        for row in manifest_df.orderBy("config_id", "scenario_id").collect()
    ]
    assert (
        len(set(fingerprints))
        == len(set(inputs))
        == len(set(zip(fingerprints, inputs)))
        < len(inputs)
    )


def test_partial_rerun_overwrites_only_selected_months(spark, table, output):
    remittances_df = table("remittances")
    store_realized_speeds(remittances_df, output)
    before_df = Output(spark, output).read("reports")
    assert before_df.count() == len(distinct(remittances_df, "pool_id", "report_month"))
    assert distinct(before_df, "verdict", "reason") == {
        ("kept", None),
        ("rejected", "exposure not positive"),
        ("rejected", "prepayment out of range"),
    }

    in_rerun_input = (F.col("pool_id") < 8) & (F.col("report_month") != MONTHS[0])
    store_realized_speeds(
        remittances_df.where(in_rerun_input), output, months=MONTHS[:9]
    )
    outside_rerun_months = ~F.col("report_month").isin(MONTHS[:9])
    assert_results_equal(
        Output(spark, output).read("reports"),
        before_df.where(outside_rerun_months | in_rerun_input),
    )


def test_cli_list_run_and_project_commands(spark, awkward_dir, output, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_standard_runs())

    main(["run", "pool_rejects", "--data", awkward_dir, "--output", output])
    assert Output(spark, output).read("pool_rejects").count() > 0

    command = ["project", "--tape", f"{awkward_dir}/pools.parquet", "--output", output]
    main([*command, "--cpr", "0", "--horizon", "2", "--model-version", "4"])
    speeds_df = Output(spark, output).read("speeds")
    assert distinct(speeds_df, "t", "smm", "model_version") == {(0, 0, 4), (1, 0, 4)}

    with pytest.raises(SystemExit):
        main([*command, "--psa", "-1"])
    assert "speed multiple must be >= 0" in capsys.readouterr().err
