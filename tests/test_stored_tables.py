"""Tests for atomic commits, version history and idempotent batch writes in stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from poolspeed.operators.ordering import get_latest_records
from poolspeed.sources.merged import MergeOnReadTable
from poolspeed.sources.shared_folder import Folder, new_output_path, get_shared_folder
from poolspeed.sources.stored import StoredTable
from poolspeed.sources.tables import create_local_df
from tests.support.stops import stopped_before_commit

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replace_keeps_previous_version_readable(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path / "with space")
    table.replace(rows((1, 1)))
    table.replace(table.read().union(rows((2, 2))))
    assert content(StoredTable(spark, tmp_path / "with space").read()) == [
        (1, 1),
        (2, 2),
    ]
    assert content(table.read(version=1)) == [(1, 1)]
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder.removeprefix("file:")).is_dir()


def test_uncommitted_write_is_not_visible(spark, rows, output):
    table = StoredTable(spark, output)
    table.replace(rows((1, 1)))
    with stopped_before_commit("output", 2):
        table.replace(rows((2, 2)))
    assert content(table.read()) == [(1, 1)]


def test_reading_unwritten_table_requires_schema(spark, output):
    assert content(StoredTable(spark, output, schema=SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_replayed_batch_is_ignored(spark, rows, output):
    for batch_id in (0, 0, 1, 1):
        StoredTable(spark, output).append(rows((batch_id, 0)), batch_id)
    assert content(StoredTable(spark, output).read()) == [(0, 0), (1, 0)]
    with pytest.raises(ValueError, match="checkpoint"):
        StoredTable(spark, output).append(rows((2, 0)), batch_id=0)


def test_only_written_or_cleared_partitions_are_replaced(spark, rows, output):
    table = StoredTable(spark, output, partition_by=["key"])
    table.replace(rows((1, 1), (-2, 1), (3, 1), (None, 1)))
    written_df = table.replace_partitions(
        rows((1, 2)), cleared=rows((-2, 0), (None, 0))
    )
    assert content(written_df) == [(1, 2)]
    assert content(table.read()) == [(1, 2), (3, 1)]


def test_upsert_matches_null_keys_and_can_delete_rows(spark, rows, output):
    table = StoredTable(spark, output)
    table.replace(rows((1, 1), (2, 1), (None, 1)))
    table.upsert(rows((None, 2)), replacing=rows((None, 0), (2, 0)).select("key"))
    assert content(table.read()) == [(1, 1), (None, 2)]


def test_merge_on_read_results_are_unchanged_by_compaction(spark, rows, output):
    stored_table = StoredTable(spark, output, schema=SCHEMA)
    table = MergeOnReadTable(
        stored_table,
        ["key"],
        lambda df: get_latest_records(df, ["key"], "value"),
        max_pending=2,
    )
    max_by_key = {}
    for batch in (
        [(1, 5), (1, 6), (2, 1)],
        [(1, 2)],
        [(3, 1), (2, 4)],
        [(1, 2)],
        [(3, 9)],
    ):
        table.merge(rows(*batch))
        for key, value in batch:
            max_by_key[key] = max(value, max_by_key.get(key, value))
        assert content(table.read()) == sorted(max_by_key.items())
        assert len(stored_table.writes) <= 3
    assert content(table.lookup(rows((3, 0)).select("key"))) == [(3, 9)]


def test_partitioned_merge_reads_and_rewrites_only_affected_partitions(
    spark, rows, output
):
    stored_table = StoredTable(spark, output, partition_by=["key"], schema=SCHEMA)
    table = MergeOnReadTable(
        stored_table,
        ["key"],
        lambda df: get_latest_records(df, ["key"], "value"),
        max_pending=1,
    )
    table.merge(rows((1, 1), (2, 1)))
    (untouched_file,) = table.lookup(rows((2, 0)).select("key")).inputFiles()
    for value in (3, 2):
        table.merge(rows((1, value)))
    assert content(stored_table.read()) == [(1, 3), (2, 1)]
    assert untouched_file in stored_table.read().inputFiles()


def test_merging_small_batches_does_not_rewrite_base_files(spark, rows, output):
    stored_table = StoredTable(spark, output, schema=SCHEMA)
    table = MergeOnReadTable(
        stored_table,
        ["key"],
        lambda df: get_latest_records(df, ["key"], "value"),
        max_pending=2,
    )
    table.merge(spark.range(20_000).selectExpr("id AS key", "0 AS value"))
    (base_write,) = stored_table.writes
    for value in range(1, 8):
        table.merge(rows((value % 2, value)))
        assert stored_table.writes[0] == base_write and len(stored_table.writes) <= 3
    assert content(table.read().where("key < 3")) == [(0, 6), (1, 7), (2, 0)]


def test_partitions_are_listed_from_commit_metadata(spark, rows, output):
    table = StoredTable(spark, output, partition_by=["key"])
    table.replace(rows((1, 1), (1, 2), (-2, 1), (None, 1)))
    assert content(table.partitions) == [(-2,), (1,), (None,)]
    assert not table.partitions.inputFiles()


def test_second_writer_cannot_overwrite_commit(spark, output):
    Folder(spark, output).publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, output).publish_text("commit", "second")
    assert Folder(spark, output).read_text("commit") == "first"


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_output_path(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_output_path(spark, "run") != new_output_path(spark, "run")


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
