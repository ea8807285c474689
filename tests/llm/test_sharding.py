import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from poolspeed.llm import queries, sharding
from poolspeed.llm.sharding import (
    assign_shards,
    communication_matrix,
    sample_hypergeometric,
    write_shards,
)


def assert_shard_slots_contiguous(rows, shards):
    sizes = [
        len(rows) // shards + (shard < len(rows) % shards) for shard in range(shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def assert_chi_square_fit(observed, expected):
    """Assert that Pearson's chi-square statistic is within four standard deviations of its mean."""
    observed, expected = np.broadcast_arrays(observed, expected)
    statistic = ((observed - expected) ** 2 / expected).sum()
    assert abs(statistic - observed.size) < 4 * math.sqrt(2 * observed.size)


def sample_draws(spark, num_samples, *params):
    sample_col = sample_hypergeometric(
        *(F.lit(param).cast("bigint") for param in params), F.col("id")
    )
    return spark.range(num_samples).select(sample_col).toArrow()[0].to_numpy()


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_assigns_shard_and_slot_to_every_edge_case_row(odd, shards):
    conflicting_cols = {
        name: F.create_map(F.lit(1), F.lit(2))
        for name in ("shard", "row", "luck", "a.b")
    }
    sharded_df = assign_shards(odd.withColumns(conflicting_cols), shards)
    assert sharded_df.columns == [*odd.columns, "row", "luck", "a.b", "shard", "slot"]
    rows = sharded_df.collect()
    assert_shard_slots_contiguous(rows, shards)
    assert Counter(row[:4] for row in rows) == Counter(odd.collect())


def test_hot_key_does_not_skew_partitions(crowded, monkeypatch):
    max_partition_sizes = []

    def spy_communication_matrix(sizes_df, *args):
        max_partition_sizes.extend(sizes_df.agg(F.max("count")).first())
        return communication_matrix(sizes_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    rows = assign_shards(crowded, 5).collect()
    assert_shard_slots_contiguous(rows, 5)
    assert Counter(row[:3] for row in rows) == Counter(crowded.collect())
    assert max(max_partition_sizes) < len(rows) / 10


def test_empty_input_and_invalid_shard_count(no_documents):
    assert assign_shards(no_documents, 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_documents, 0)


def test_shuffle_is_uniform_and_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(70_003).toDF("doc_id")
    baseline, repartitioned, reseeded = (
        assign_shards(df, 7, seed=seed).orderBy("doc_id").toPandas()
        for df, seed in ((ids_df, 1), (ids_df.repartition(5), 1), (ids_df, 2))
    )
    assert_shard_slots_contiguous(list(baseline.itertuples()), 7)
    assert baseline.equals(repartitioned)
    assert_chi_square_fit(
        np.bincount(baseline.shard * 7 + reseeded.shard), len(baseline) / 49
    )
    id_bucket = baseline.doc_id * 20 // len(baseline)
    slot_decile = baseline.slot * 10 // 10_001
    assert_chi_square_fit(
        np.bincount((id_bucket * 7 + baseline.shard) * 10 + slot_decile),
        len(baseline) / 1400,
    )


def test_samples_follow_hypergeometric_distribution(spark):
    pmf = [
        math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    ]
    assert_chi_square_fit(
        np.bincount(sample_draws(spark, 20_000, 7, 12, 8))[3:], 20_000 * np.array(pmf)
    )
    for *params, expected in [(0, 0, 0, 0), (5, 5, 3, 3), (0, 9, 4, 0), (4, 9, 9, 4)]:
        assert set(sample_draws(spark, 5, *params)) == {expected}


def test_hypergeometric_sampling_handles_large_populations(spark):
    standardized = (
        sample_draws(spark, 200, 10**6, 4 * 10**10, 2 * 10**10) - 500_000
    ) / 500
    assert abs(standardized.mean()) < 0.3 and 0.8 < standardized.std() < 1.2


def test_communication_matrix_has_exact_marginals_and_expected_variance(spark):
    sizes = {
        partition: 100 + 7 * partition for partition in range(128) if partition % 9
    }
    total = sum(sizes.values())
    quotas = [total // 2, 0, total // 3, total - total // 2 - total // 3]
    sizes_df = spark.createDataFrame(sizes.items(), "partition bigint, count bigint")
    counts_by_partition = dict(
        communication_matrix(sizes_df, 7, quotas, seed=5).collect()
    )
    matrix = np.array([counts_by_partition.pop(partition) for partition in sizes])
    assert not counts_by_partition
    assert (matrix.sum(axis=0).tolist(), matrix.sum(axis=1).tolist()) == (
        quotas,
        [*sizes.values()],
    )
    row_counts = np.array([*sizes.values()])
    assert (
        0.75 < ((matrix[:, 0] - row_counts / 2) / np.sqrt(row_counts / 4)).std() < 1.25
    )


def test_written_shards_are_sorted_by_slot(spark, output):
    write_shards(spark.range(100).toDF("doc_id"), output, 3)
    for shard, size in enumerate([34, 33, 33]):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        assert pq.read_table(files)["slot"].to_pylist() == list(range(size))


def test_query_shards_every_document_without_python_udfs(spark, larger_dir, plan_of):
    sharded_df = queries.shuffled_shards(spark, larger_dir)
    assert not any(
        keyword in plan_of(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    rows = sharded_df.collect()
    assert_shard_slots_contiguous(rows, queries.SHARDS)
    documents = queries.read_corpus_table(spark, larger_dir, "documents").collect()
    texts = ((row.doc_id, row.text.encode()) for row in documents)
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(row[:3] for row in rows) == sorted(expected)
