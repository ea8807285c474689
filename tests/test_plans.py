"""Tests for physical plan structure and for data skew when one key holds a third of the rows."""

import re
import statistics
import threading
from inspect import signature

import pytest
from pyspark.sql import functions as F

from poolspeed import (
    Output,
    const_cpr,
    project,
    project_cashflows,
    project_paths,
    psa,
)
from poolspeed.operators import partitioning
from poolspeed.operators.ordering import (
    compute_order_statistics,
    rank_descending,
    range_bucket_id,
)
from poolspeed.operators.partitioning import (
    repartition_by_group,
    join_salted,
    join_summary,
    spread,
    task_count,
)
from poolspeed.operators.sweep import Cases, partition_into_tiles
from poolspeed.plans import projections
from poolspeed.plans.catalog import get_standard_runs
from poolspeed.plans.house import SCURVE
from poolspeed.sources.shared_folder import checkpoint_reliably
from poolspeed.sources.stored import StoredTable

RUNS_WITHOUT_OUTPUT = [
    name
    for name, run in get_standard_runs().items()
    if "output" not in signature(run).parameters
]


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(30_000).withColumns(
        {"key": key, "value": F.col("id") * 7919 % 1013}
    )


@pytest.mark.parametrize("run", [project, project_paths])
@pytest.mark.parametrize(
    "model", [psa(), const_cpr(0.06), SCURVE], ids=lambda m: type(m).__name__
)
def test_projection_shuffles_only_tape_and_avoids_python_udfs(table, plan, run, model):
    speeds_df = run(model, table("pools"), 36, table("scenarios"), skip_invalid=True)
    plan_text = plan(
        speeds_df.select("pool_id", "smm" if run is project else "smm_path")
    )
    post_shuffle, pre_shuffle = plan_text.split("Exchange")
    assert not re.search("Join|Python|Arrow|Sort|Window", plan_text)
    assert "Generate" not in pre_shuffle
    assert "GreaterThanOrEqual(age,0)" in pre_shuffle
    assert "remarks" not in plan_text


def test_age_driven_cash_flows_need_no_window(table, plan):
    assert not re.search(
        "Window|Sort|Python", plan(project_cashflows(psa(), table("pools"), 360))
    )


@pytest.fixture
def written_plans(plan, monkeypatch):
    """Capture the physical plan of the last write to each stored table, keyed by table name."""
    plans = {}
    original_write = StoredTable._write
    lock = threading.Lock()

    def write_and_capture_plan(table, df):
        with lock:
            plans[table._folder.uri.rpartition("/")[2]] = plan(df)
        return original_write(table, df)

    monkeypatch.setattr(StoredTable, "_write", write_and_capture_plan)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "project_psa",
        "project_models",
        "project_refi_scurve",
        "project_behavioral",
        "audit_stamps",
    ],
)
def test_stored_runs_shuffle_only_the_tape(spark, awkward_dir, written_plans, name):
    get_standard_runs()[name](spark, awkward_dir)
    post_shuffle, pre_shuffle = written_plans["speeds"].split("Exchange")
    assert "Generate" in post_shuffle and "Generate" not in pre_shuffle


def test_golden_diff_joins_paths_before_exploding(spark, awkward_dir, written_plans):
    get_standard_runs()["golden_diff"](spark, awkward_dir)
    assert "Generate" not in written_plans["differences"].partition("Exchange")[2]
    assert written_plans["verdicts"].count("FileScan") == 1


def test_reading_one_audited_result_set_prunes_partitions(
    spark, awkward_dir, output, plan
):
    get_standard_runs()["audit_stamps"](spark, awkward_dir, output)
    filtered_df = (
        Output(spark, output)
        .read("speeds")
        .where("model_version = 2 AND scenario_id = 3")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*model_version[^\]]*scenario_id", plan(filtered_df)
    )


def test_tiling_colocates_small_groups_and_splits_skewed_group(spark, skewed):
    cases = Cases(spark.range(3).toDF("case_id"), ["case_id"], width=1)
    tiled_df, _ = partition_into_tiles(skewed, ["id"], cases, group="key")
    blocks_per_key = dict(
        tiled_df.groupBy("key").agg(F.count_distinct("row_block")).collect()
    )
    assert (
        blocks_per_key.pop(0) >= 10 and statistics.median(blocks_per_key.values()) == 1
    )
    assert tiled_df.groupBy("row_block").count().agg(F.max("count")).first()[0] < 2500


def test_sql_functions_are_inlined(spark, awkward_dir, plan):
    assert not re.search(
        "Join|Python|Exchange", plan(projections.project_sql(spark, awkward_dir))
    )


@pytest.mark.parametrize("name", RUNS_WITHOUT_OUTPUT)
def test_plans_avoid_cartesian_joins_and_single_partitions(
    spark, awkward_dir, plan, name
):
    plan_text = plan(get_standard_runs()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan_text
    )


def test_task_count_scales_with_input_and_ignores_unreliable_size_estimates(
    spark, table
):
    pools_df = table("pools")
    assert task_count(pools_df, growth=1) == spark.sparkContext.defaultParallelism
    assert task_count(pools_df, growth=2e8) == pytest.approx(
        2 * task_count(pools_df, growth=1e8), abs=1
    )
    joined_df = checkpoint_reliably(
        pools_df.join(table("loans").select("pool_id"), "pool_id")
    )
    assert task_count(joined_df, growth=1e4) == spark.sparkContext.defaultParallelism


def test_tape_with_many_splits_is_shuffled_only_for_oversized_tasks(
    table, plan, setting
):
    setting("spark.sql.files.maxPartitionBytes", "100")
    assert "Exchange" not in plan(project(psa(), table("pools"), 360))
    assert "Exchange" in plan(spread(table("pools"), growth=1e9))


def test_join_summary_uses_skew_join_when_broadcast_is_disabled(skewed, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "60")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined_df = join_summary(skewed, skewed.groupBy("key").count(), "key", "left")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


def test_repartition_by_group_splits_skewed_group(skewed, monkeypatch):
    monkeypatch.setattr(
        "poolspeed.operators.partitioning.task_count", lambda df, growth: 30
    )
    partition_sizes_df = (
        repartition_by_group(skewed, 1, "key", "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000


def test_range_buckets_are_ordered_and_balanced(skewed, monkeypatch):
    monkeypatch.setattr(
        "poolspeed.operators.ordering.task_count", lambda df, growth: 37
    )
    buckets = skewed.groupBy(range_bucket_id(skewed, F.col("id")))
    bucket_stats = buckets.agg(F.min("id"), F.max("id"), F.count("*")).collect()
    _, min_ids, max_ids, sizes = zip(*sorted(bucket_stats))
    assert [min_id - 1 for min_id in min_ids[1:]] == list(max_ids[:-1])
    assert max(sizes) < 1.5 * 30_000 / 37


def test_order_statistics_are_exact_despite_ties(skewed):
    ranks = {"least": F.lit(1), "third": F.ceil(F.col("n") / 3), "most": F.col("n")}
    values_by_key = (
        skewed.toPandas().sort_values("value").groupby("key").value.agg(list)
    )
    actual = compute_order_statistics(skewed, ["key"], "value", ranks).collect()
    assert {row.key: (row.least, row.third, row.most) for row in actual} == {
        key: (values[0], values[(len(values) - 1) // 3], values[-1])
        for key, values in values_by_key.items()
    }


def test_ties_share_a_rank_and_nulls_are_unranked(skewed):
    df = skewed.withColumn("value", F.nullif("value", F.lit(5)))
    ranked_pdf = rank_descending(df, F.col("value"), "place").toPandas()
    assert ranked_pdf.place.equals(ranked_pdf.value.rank(method="min", ascending=False))


def test_salted_join_distributes_hot_key_across_partitions(spark, setting, monkeypatch):
    monkeypatch.setattr(partitioning, "_ROWS_PER_SALT", 50)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "20")
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") > 1, F.col("id") % 500)
    df = spark.range(9000).withColumn("key", key)
    summary_df = df.where("key != 7").groupBy("key").count()
    joined_df = join_salted(df, summary_df, "key", "count", F.col("id"))
    assert set(joined_df.collect()) == set(df.join(summary_df, "key", "left").collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 900
