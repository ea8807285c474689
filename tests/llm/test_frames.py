import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from poolspeed.llm import frames
from poolspeed.llm.components import connected_components
from poolspeed.llm.frames import prefix_sums, salted_hash, materialize, add_row_position
from tests.llm.samples import find_connected_components


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_prefix_sums_across_array_lengths(spark):
    rng = random.Random(7)
    arrays = [
        rng.choices(range(-9, 99), k=length) for length in [*range(35), 1024, 1025]
    ]
    df = spark.createDataFrame(
        [[values] for values in [*arrays, None]], "numbers array<bigint>"
    )
    actual = [
        totals for (totals,) in df.select(prefix_sums(F.col("numbers"))).collect()
    ]
    assert actual == [*(list(accumulate(values)) for values in arrays), None]


def test_salted_hash_distributes_skewed_and_null_keys_evenly(crowded):
    bucket_sizes = dict(
        crowded.groupBy(F.pmod(salted_hash(crowded, "doc_id", 0), 20)).count().collect()
    )
    assert max(bucket_sizes.values()) < 1.2 * crowded.count() / 20


def test_salted_hash_prunes_text_column_for_unique_keys(documents_of, plan_of):
    df = materialize(documents_of(["one", "two"]), "distinct")
    assert "ReadSchema: struct<doc_id:bigint>" in plan_of(
        df.select(salted_hash(df, "doc_id", 0))
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_row_position_follows_sort_order(spark, setting, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", broadcast_rows)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.files.maxRecordsPerFile", "70")
    conflicting_cols = {
        name: F.lit("mine")
        for name in ("_metadata", "file", "index", "start", "position")
    }
    sorted_df = spark.range(900, numPartitions=5).withColumn(
        "text", F.repeat(F.lit("x"), "id")
    )
    materialized_df = materialize(sorted_df.withColumns(conflicting_cols), "sorted")
    rows = add_row_position(materialized_df).collect()
    assert sorted((row.position, row.id) for row in rows) == [
        (n, n) for n in range(900)
    ]
    assert {row[2:-1] for row in rows} == {("mine",) * 4}


def test_row_position_is_null_for_unmaterialized_rows(spark, no_documents):
    assert add_row_position(spark.range(2)).collect() == [(0, None), (1, None)]
    assert add_row_position(materialize(no_documents, "none")).collect() == []


@pytest.mark.parametrize("links_per_task", [20, 10**6])
def test_connected_components_on_path_star_and_random_graphs(
    spark, setting, links_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(800, 999)),
        (5, 5),
        (1200, 1200),
    ]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)]
    duplicated_edges_df = spark.createDataFrame(edges * 2, "one bigint, other bigint")
    components_df = connected_components(duplicated_edges_df, links_per_task)
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)
