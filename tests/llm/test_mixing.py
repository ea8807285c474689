from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm import mixing, queries
from poolspeed.llm.frames import number_by_slices
from poolspeed.llm.kernels.pfair import PfairSchedule, find_level_minima
from poolspeed.llm.mixing import mix_sources, schedule_pfair_period, schedule_sources


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return spark.createDataFrame([*enumerate(sources)], "doc_id bigint, source string")


def assert_pfair(schedule, weights):
    """Assert that every prefix of ``schedule`` is less than one block off each source's share."""
    total_weight = sum(weights.values())
    block_counts = Counter()
    for elapsed, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] * total_weight - w * elapsed) < total_weight
            for s, w in weights.items()
        )


def sources_by_slot(scheduled_df):
    blocks = (
        scheduled_df.where("selected")
        .select("slot", "source")
        .distinct()
        .orderBy("slot")
        .collect()
    )
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    return [block.source for block in blocks]


@settings(deadline=None, database=None)
@given(quotas=st.lists(st.integers(0, 60), min_size=1, max_size=12))
def test_schedule_is_pfair_and_meets_deadlines_for_any_quotas(quotas):
    turns = list(schedule_pfair_period(quotas))
    assert all(turn.release <= turn.slot < turn.deadline for turn in turns)
    assert_pfair([turn.source_no for turn in turns] * 2, dict(enumerate(quotas)))


@settings(deadline=None, database=None, max_examples=500)
@given(
    sources=st.lists(
        st.tuples(st.integers(0, 60) | st.integers(0, 10**20), st.integers(1, 30)),
        min_size=1,
        max_size=12,
    ),
    size=st.integers(1, 20),
)
def test_windowed_schedule_matches_sequential_schedule(sources, size):
    quotas, block_counts = zip(*sources, strict=True)
    pending = sorted(
        (
            -(-(turn + 1) * sum(quotas) // quota),
            source_no,
            turn,
            turn * sum(quotas) // quota,
        )
        for source_no, (quota, count) in enumerate(sources)
        for turn in range(count if quota else 0)
    )
    expected, slot = [], -1
    while pending:
        slot = max(slot + 1, min(block[3] for block in pending))
        deadline, source_no, turn, release = next_block = next(
            block for block in pending if block[3] <= slot
        )
        pending.remove(next_block)
        expected.append((source_no, turn, release, deadline, slot))

    schedule, turns, prefix_minima = PfairSchedule(quotas, block_counts), [], []
    for window_index in range(len(expected) // size + 1):
        start, stop, window_minima = schedule.window(window_index, size)
        turns += schedule.turns(start, stop, prefix_minima)
        prefix_minima = find_level_minima([*prefix_minima, *window_minima])
    assert [turn[:5] for turn in turns] == expected
    assert_pfair(
        [turn.source_no for turn in turns if turn.selected], dict(enumerate(quotas))
    )


def test_long_mixture_does_not_drift_from_target_weights(spark):
    sizes = {"hot": 250_000, "b": 70_001, "c": 50_003, "d": 20_011, "rare": 13}
    source_dfs = (
        spark.range(size).select(
            F.col("id").alias("doc_id"), F.lit(source).alias("source")
        )
        for source, size in sizes.items()
    )
    scheduled_df = schedule_sources(reduce(DataFrame.union, source_dfs), block_size=1)
    selected = scheduled_df.where("selected").toArrow().sort_by("slot").to_pydict()
    assert {**Counter(selected["source"]), "hot": sizes["hot"]} == sizes
    assert selected["slot"] == list(range(len(selected["slot"])))
    weights = mixing.tempered_weights(sizes)
    assert_pfair(selected["source"], weights)
    expected_shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    actual_shares = dict(
        zip(selected["source"], selected["target_weight"], strict=True)
    )
    assert actual_shares == pytest.approx(expected_shares, rel=1e-12)


def test_excess_rows_of_near_zero_weight_source_are_returned_unselected(spark):
    documents = make_corpus(spark, {"heavy": 20, "light": 5})
    rows = schedule_sources(
        documents, {"heavy": 1, "light": 1e-30}, block_size=1
    ).collect()
    assert len(rows) == 25
    assert Counter(row.source for row in rows if row.selected) == {
        "heavy": 20,
        "light": 1,
    }


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    documents = make_corpus(spark, {"web": 3000, "books": 400, None: 500, "spam": 50})
    weights = {"web": 0.5, "books": 0.2, None: 0.3}
    scheduled_df = schedule_sources(documents, weights | {"absent": 9}, block_size=4)
    assert_pfair(sources_by_slot(scheduled_df), {"web": 5, "books": 2, None: 3})

    rows = scheduled_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(3950))
    selected = [row for row in rows if row.selected]
    assert sorted(row.position for row in selected) == list(range(len(selected)))
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert {row.source: row.target_weight for row in selected} == weights
    assert Counter(row.source for row in selected)[None] == 500
    assert {(row.slot, row.selected) for row in rows if row.source == "spam"} == {
        (None, False)
    }


def test_weights_can_apply_to_token_counts(spark):
    max_tokens = {"posts": 20, "books": 900}
    weights = {"posts": 3, "books": 1}
    block_size = 64
    token_limit = F.when(F.col("source") == "posts", max_tokens["posts"]).otherwise(
        max_tokens["books"]
    )
    documents = make_corpus(spark, {"posts": 4000, "books": 300})
    documents = documents.withColumn(
        "n_tokens", F.pmod(F.xxhash64("doc_id"), token_limit) + 1
    )
    scheduled_df = schedule_sources(documents, weights, block_size, size="n_tokens")
    rows = scheduled_df.where("selected").orderBy("position").collect()

    token_counts = Counter()
    for row in rows:
        assert divmod(token_counts[row.source], block_size) == (
            row.block,
            row.position - row.slot * block_size,
        )
        assert (
            abs(token_counts[row.source] - row.target_weight * row.position)
            < block_size
        )
        token_counts[row.source] += row.n_tokens
    assert Counter(row.source for row in rows)["posts"] == 4000
    assert (
        -block_size
        < token_counts["books"] - token_counts["posts"] / 3
        < 2 * block_size + max_tokens["books"]
    )
    mixed_df = mix_sources(documents, weights, block_size, size="n_tokens")
    assert mixed_df.collect() == [row[:3] for row in rows]


def test_invalid_sizes_default_to_one(spark):
    sizes = [None, 0.0, -4.0, float("nan"), 1.0]
    rows = [(doc_id, "only", size) for doc_id, size in enumerate(sizes)] * 2
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, size double")
    scheduled_rows = schedule_sources(documents, block_size=3, size="size").collect()
    assert sorted(row.position for row in scheduled_rows) == list(range(len(rows)))


def test_default_weights_downsample_dominant_source_and_exhaust_others(spark):
    sizes = {"hot": 6400, "b": 800, "c": 500, "d": 299, "tiny": 1}
    source_counts = Counter(
        row.source for row in mix_sources(make_corpus(spark, sizes)).collect()
    )
    assert source_counts.pop("hot") == pytest.approx(3200, rel=0.02)
    assert source_counts == {
        source: size for source, size in sizes.items() if source != "hot"
    }


def test_negligible_weight_source_does_not_truncate_mixture(spark):
    source = F.when(F.col("id") == 0, "light").otherwise("heavy").alias("source")
    documents = spark.range(150_000).select(F.col("id").alias("doc_id"), source)
    assert (
        mix_sources(documents, {"heavy": 1e7, "light": 1}, block_size=1).count()
        == 150_000
    )


def test_mixture_order_depends_on_seed_not_partitioning(spark):
    documents = make_corpus(spark, {"a": 700, "b": 300})
    scheduled_df = schedule_sources(documents).where("selected").orderBy("position")
    expected = scheduled_df.select(*documents.columns).collect()
    assert mix_sources(documents.repartition(5)).collect() == expected
    assert mix_sources(documents, seed=1).collect() != expected


def test_hot_key_does_not_skew_slices(crowded, monkeypatch):
    max_slice_sizes = []

    def spy_number_by_slices(df, *args, **kwargs):
        max_slice_sizes.extend(df.groupBy("slice").count().agg(F.max("count")).first())
        return number_by_slices(df, *args, **kwargs)

    monkeypatch.setattr(mixing, "number_by_slices", spy_number_by_slices)
    rows = schedule_sources(crowded).collect()
    assert sorted(row.position for row in rows) == list(range(crowded.count()))
    assert max(max_slice_sizes) < len(rows) / 10


def test_edge_case_rows_column_conflicts_and_empty_input(odd, no_documents):
    conflicting_cols = "slot", "rank", "name", "offset", "units"
    documents = odd.withColumns({name: F.lit("mine") for name in conflicting_cols})
    rows = schedule_sources(documents, block_size=1).collect()
    assert Counter(row[:4] for row in rows) == Counter(odd.collect())
    assert len({row.slot for row in rows}) == len(rows)
    assert {row.slot for row in mix_sources(documents).collect()} == {"mine"}
    assert (
        schedule_sources(no_documents).collect() == mix_sources(odd, {}).collect() == []
    )


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(odd, weight):
    with pytest.raises(ValueError):
        schedule_sources(odd, {"s0": weight})


def test_query_schedules_every_document(spark, larger_dir):
    scheduled_df = queries.source_mixture(spark, larger_dir)
    assert (
        scheduled_df.count()
        == queries.read_corpus_table(spark, larger_dir, "documents").count()
    )
    weights = dict(scheduled_df.select("source", "target_weight").distinct().collect())
    assert_pfair(sources_by_slot(scheduled_df), weights)
