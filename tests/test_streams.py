"""Tests that streaming results match batch regardless of arrival order, batching or restarts."""

import datetime as dt
import gc
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolspeed import Output, psa
from poolspeed.plans import streams
from poolspeed.plans.catalog import get_equivalent_sql
from poolspeed.sources.stored import StoredTable
from poolspeed.sources.tables import read_table, stream_table
from poolspeed.streaming.pool_feed import BookSpeeds, StaleRequests, UpdateProjection
from poolspeed.streaming.rate_feed import ScenarioReadiness
from poolspeed.streaming.report_feed import SpeedAlerts
from poolspeed.streaming.state import track_latest
from tests.support.awkward import (
    MONTHS,
    BASE_TIMESTAMP,
    to_arrow_table,
    generate_edge_case_tables,
    write_tables,
)
from tests.support.compare import assert_results_equal, run_sql
from tests.support.stops import stopped_before_commit

STREAM_SOURCES = ("pool_updates", "run_requests", "rate_points", "remittances")


def write_batch_file(folder, table_name, batch_index, rows):
    (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        folder / f"{table_name}.parquet" / f"{batch_index}.parquet",
    )


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_projection", "speeds"),
        ("stream_book_speeds", "books"),
        ("stream_feed_monitor", "hours"),
        ("stream_stale_requests", "pairs"),
        ("stream_scenario_readiness", "announcements"),
        ("stream_realized_speeds", "reports"),
        ("stream_speed_alerts", "alerts"),
    ],
)
def test_stream_matches_batch_after_out_of_order_data_and_restart(
    spark, tmp_path, output, name, last_table
):
    tables = generate_edge_case_tables()
    run = getattr(streams, name)
    data_dir = write_tables(
        tmp_path, {n: rows for n, rows in tables.items() if n not in STREAM_SOURCES}
    )
    for batch_index in range(3):
        for source in STREAM_SOURCES:
            write_batch_file(
                tmp_path, source, batch_index, tables[source][batch_index::3]
            )
        if batch_index == 1:
            next_version = Output(spark, output).table(last_table).version + 1
            with stopped_before_commit(last_table, next_version):
                run(spark, data_dir, output)
        else:
            assert_results_equal(
                run(spark, data_dir, output),
                run_sql(data_dir, get_equivalent_sql()[name]),
            )


def test_running_stream_skips_empty_batches(spark, tmp_path, output):
    update = (1, 1, False, BASE_TIMESTAMP, BASE_TIMESTAMP, 1, 0, 360, 1e6, 0.06, 0.05)
    invalid_update = (2, *update[1:6], -1, *update[7:])
    for batch_index, rows in enumerate([[], [update], [update], [invalid_update]]):
        write_batch_file(tmp_path, "pool_updates", batch_index, rows)
    job = UpdateProjection(spark, output, psa(), 2)
    query = job.start(
        stream_table(spark, tmp_path, "pool_updates", 1), every="10 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert job.result().count() == 2
    assert [row.reason for row in job.rejects.read().collect()] == ["age out of range"]


def test_book_recovers_from_outlier_balance_and_is_deleted_when_empty(
    spark, tmp_path, output
):
    pools = [(n, 1, None, None, 40, 360, 100.0, 0.06, 0.05, None, None) for n in (1, 2)]
    data_dir = write_tables(tmp_path, {"pools": pools})
    steps = [
        ([(1, 1, 1e30)], {1: 1e30}),
        ([(1, 1, 50.0)], {1: 150.0}),
        ([(1, None, 50.0), (2, None, 25.0)], {None: 75.0}),
    ]
    for batch_index, (changes, expected_balances) in enumerate(steps):
        updates = [
            (
                10 * batch_index + pool,
                pool,
                False,
                BASE_TIMESTAMP,
                BASE_TIMESTAMP,
                book,
                40,
                360,
                balance,
                0.06,
                0.0,
            )
            for pool, book, balance in changes
        ]
        write_batch_file(tmp_path, "pool_updates", batch_index, updates)
        books_df = streams.stream_book_speeds(spark, data_dir, output)
        assert {
            row.book_id: row.balance for row in books_df.collect()
        } == expected_balances


def test_scenario_is_announced_once_when_all_months_have_arrived(
    spark, tmp_path, output
):
    points = [(1, t, 0.05, BASE_TIMESTAMP) for t in range(360)]
    for batch_index, (rows, expected_count) in enumerate(
        [(points[1:], 0), (points[:1], 1), (points, 1)]
    ):
        write_batch_file(tmp_path, "rate_points", batch_index, rows)
        streams.stream_scenario_readiness(spark, str(tmp_path), output)
        assert Output(spark, output).read("announcements").count() == expected_count


def test_late_reports_and_corrections_merge_split_and_retract_alerts(
    spark, tmp_path, output
):
    high_prepayment = Decimal(100)
    no_prepayment = Decimal(0)
    steps = [
        ([0, 1, 2, 4, 5], high_prepayment, {(0, 2)}),
        ([3, 6], high_prepayment, {(0, 6)}),
        ([3], no_prepayment, {(0, 2), (4, 6)}),
        ([1], None, {(4, 6)}),
    ]
    for batch_index, (months, prepaid, expected) in enumerate(steps):
        report_fields = (BASE_TIMESTAMP, 40, 0.06, Decimal(1000), Decimal(0), prepaid)
        reports = [
            (10 * batch_index + month, 1, 1, MONTHS[month], *report_fields)
            for month in months
        ]
        write_batch_file(tmp_path, "remittances", batch_index, reports)
        alerts_df = streams.stream_speed_alerts(spark, str(tmp_path), output)
        spans = alerts_df.select("first_month", "last_month").collect()
        assert {tuple(map(MONTHS.index, span)) for span in spans} == expected


def alerts_case(spark, folder, output, size):
    report_fields = (BASE_TIMESTAMP, 40, 0.06, Decimal(1000), Decimal(0), Decimal(100))
    reports = [
        (9 * pool + m, pool, 1, MONTHS[m], *report_fields)
        for pool in range(size)
        for m in range(9)
    ]
    return SpeedAlerts(spark, output, 3.0, 3), "remittances", reports


def readiness_case(spark, folder, output, size):
    points = [
        (scenario, t, 0.05, BASE_TIMESTAMP)
        for scenario in range(size)
        for t in range(12)
    ]
    return ScenarioReadiness(spark, output, 12), "rate_points", points


def books_case(spark, folder, output, size):
    pools = [
        (n, n % 3, None, None, 40, 360, 100.0, 0.06, 0.05, None, None)
        for n in range(size)
    ]
    tape_df = read_table(spark, write_tables(folder, {"pools": pools}), "pools")
    pool_fields = (40, 360, 50.0, 0.06, 0.05)
    updates = [
        (n, n, False, BASE_TIMESTAMP, BASE_TIMESTAMP, n % 3, *pool_fields)
        for n in range(0, size, 2)
    ]
    return BookSpeeds(spark, output, psa(), tape_df), "pool_updates", updates


@pytest.mark.parametrize("case", [alerts_case, readiness_case, books_case])
def test_incremental_io_is_independent_of_history_size(spark, tmp_path, case):
    def count_rows(files):
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    def measure_incremental_io(size):
        folder = tmp_path / str(size)
        scanned_files = []
        original_scan = StoredTable._scan
        folder.mkdir()
        job, source, (new_row, *history) = case(spark, folder, f"{folder}/output", size)
        write_batch_file(folder, source, 0, history)
        job.catch_up(stream_table(spark, folder, source))
        write_batch_file(folder, source, 1, [new_row])
        existing_files = set(folder.rglob("*.parquet"))

        def scan_and_capture_files(*args):
            scanned_files.extend((df := original_scan(*args)).inputFiles())
            return df

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "_scan", scan_and_capture_files)
            query = job.start(stream_table(spark, folder, source))
            query.awaitTermination()
        (progress,) = query.recentProgress
        assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 1
        return count_rows(scanned_files), count_rows(
            set(folder.rglob("*.parquet")) - existing_files
        )

    assert measure_incremental_io(3000) == measure_incremental_io(100) != (0, 0)


def test_salting_distributes_skewed_book_across_state_partitions(
    spark, tmp_path, output
):
    requested_at, received_at = (
        BASE_TIMESTAMP + dt.timedelta(hours=hours) for hours in (30, 60)
    )
    pool_fields = (40, 360, 1e6, 0.06, 0.05)
    updates = [
        (n, n, False, BASE_TIMESTAMP, received_at, n if n % 3 else 0, *pool_fields)
        for n in range(1500)
    ]
    write_batch_file(tmp_path, "pool_updates", 0, updates)
    write_batch_file(
        tmp_path,
        "run_requests",
        0,
        [(n, requested_at, n % 2, 1, None, 12) for n in range(10)],
    )

    # Salts are hash-partitioned, so an even distribution needs many more salts than partitions.
    job = StaleRequests(spark, output, within_hours=168, salts=200)
    input_streams = (
        stream_table(spark, tmp_path, name) for name in ("run_requests", "pool_updates")
    )
    pairs_df = job.catch_up(*input_streams, state_partitions=10)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert_results_equal(
        pairs_df, run_sql(tmp_path, get_equivalent_sql()["stream_stale_requests"])
    )
    rows_per_file = [
        row["count"] for row in pairs_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert len(rows_per_file) >= 8 and max(rows_per_file) < sum(rows_per_file) / 4
    with pytest.raises(ValueError, match="was started with"):
        StaleRequests(spark, output, within_hours=168, salts=8)


def test_state_preserves_ids_beyond_double_precision(spark, tmp_path, output):
    large_id = 2**62 + 1
    reports = [
        (
            month,
            pool,
            1,
            MONTHS[month],
            BASE_TIMESTAMP,
            40,
            0.06,
            Decimal(1000),
            Decimal(0),
            prepaid,
        )
        for pool, prepaid in [
            (large_id, Decimal(100)),
            *((1000 * n, Decimal(0)) for n in range(60)),
        ]
        for month in range(3)
    ]
    write_batch_file(tmp_path, "remittances", 0, reports)
    assert (
        streams.stream_speed_alerts(spark, str(tmp_path), output).first().pool_id
        == large_id
    )


def test_state_dataframes_do_not_accumulate_in_worker_memory(spark, tmp_path, setting):
    def count_live_dataframes(old_state, new_state):
        is_sampled = new_state["scenario_id"][0] % 100 == 99
        live_count = (
            sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
            if is_sampled
            else 0
        )
        return pd.DataFrame(
            {"scenario_id": new_state["scenario_id"][:1], "held": live_count}
        )

    setting("spark.sql.shuffle.partitions", "1")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    ids = [(1 << 60) + n for n in range(900)]
    output_rows = []
    write_batch_file(
        tmp_path, "rate_points", 0, [(n, 0, 0.05, BASE_TIMESTAMP) for n in ids]
    )
    points_df = stream_table(spark, tmp_path, "rate_points").select("scenario_id", "t")
    schema = "scenario_id bigint, held bigint"
    counts_df = track_latest(
        points_df, points_df.scenario_id, ["t"], [], count_live_dataframes, schema
    )
    writer = counts_df.writeStream.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    writer = writer.trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(row.scenario_id for row in output_rows) == ids
    assert 0 < max(row.held for row in output_rows) < 600
