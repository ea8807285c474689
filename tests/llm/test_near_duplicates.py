import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolspeed.llm import frames, near_duplicates, queries
from poolspeed.llm.kernels.order_minhash import BandHasher, has_common_subsequence
from poolspeed.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    find_connected_components,
    make_random_text,
    make_shingles,
)


def lcs_length(left, right):
    right, dp_row = np.array(right), np.zeros(len(right) + 1, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_duplicate_classes(texts):
    kmers = [[hash(shingle) for shingle in make_shingles(text)] for text in texts]
    kmer_counts = [Counter(doc_kmers) for doc_kmers in kmers]

    def is_similar(i, j):
        min_overlap = 4 * (len(kmers[i]) + len(kmers[j])) / 9
        return (
            not kmer_counts[i].keys().isdisjoint(kmer_counts[j])
            and (kmer_counts[i] & kmer_counts[j]).total() >= min_overlap
            and lcs_length(kmers[i], kmers[j]) >= min_overlap
        )

    indices = range(len(texts))
    roots = find_connected_components(
        pair for pair in combinations(indices, 2) if is_similar(*pair)
    )
    return [roots.get(index, index) for index in indices]


def collect_duplicate_classes(documents):
    return [
        row.class_id for row in sorted(cluster_near_duplicates(documents).collect())
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    """Return texts covering a large cluster, an edit chain, shared boilerplate and repetition.

    Many pairs are close to the similarity threshold.
    """
    base = make_random_text("base", 120)
    boilerplate = make_random_text("boilerplate", 90)
    repeated_phrase = make_random_text("chant", 7) + " "
    texts = [apply_random_edits(base, seed % 7, seed) for seed in range(150)]
    texts += [
        f"{boilerplate} {make_random_text(seed, 8 + seed % 30)}" for seed in range(120)
    ]
    texts += [
        apply_random_edits(repeated_phrase * (20 + seed), seed % 4, seed)
        for seed in range(12)
    ]
    texts.append(make_random_text("chain", 150))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(documents_of, tangled_texts, setting, monkeypatch):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_duplicate_classes(
        documents_of(tangled_texts)
    ) == brute_force_duplicate_classes(tangled_texts)


def test_query_matches_brute_force_on_generated_documents(spark, larger_dir):
    documents = (
        queries.read_corpus_table(spark, larger_dir, "documents")
        .sort("doc_id")
        .collect()
    )
    class_ids = [
        documents[i].doc_id
        for i in brute_force_duplicate_classes([row.text for row in documents])
    ]
    class_sizes = Counter(class_ids)
    assert sorted(queries.duplicate_classes(spark, larger_dir).collect()) == [
        (row.doc_id, class_id, class_sizes[class_id], row.doc_id == class_id)
        for row, class_id in zip(documents, class_ids)
    ]


def test_large_clusters_and_boilerplate_require_few_alignments(
    documents_of, monkeypatch
):
    original_verify = near_duplicates._verify
    pair_counts = []

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    base = make_random_text("base", 150)
    boilerplate = make_random_text("boilerplate", 100)
    texts = [apply_random_edits(base, seed % 6, seed) for seed in range(1500)]
    texts += [f"{boilerplate} {make_random_text(seed, 25)}" for seed in range(1500)]
    class_ids = collect_duplicate_classes(documents_of(texts))
    assert class_ids[1500:] == list(range(1500, 3000))
    assert {class_ids[seed] for seed in range(1500) if seed % 6 <= 3} == {0}
    assert sum(pair_counts) < 6 * len(texts)


def test_reordered_passages_are_not_near_duplicates(documents_of):
    first = make_random_text(1, 200)
    second = make_random_text(2, 200)
    texts = [f"{first} {second}", f"{second} {first}", f" {first}\n{second}"]
    assert collect_duplicate_classes(documents_of(texts)) == [0, 1, 0]


def test_clusters_edge_case_rows(odd):
    rows = cluster_near_duplicates(odd.withColumn("class_id", F.lit("mine"))).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd.collect()
    )
    duplicate_rows = Counter(tuple(row) for row in rows if row.class_size > 1)
    blank_rows = [
        (0, 0, 4, True),
        (1, 0, 4, False),
        (2, 0, 4, False),
        (None, 0, 4, False),
    ]
    assert duplicate_rows == Counter([*blank_rows, (4, 4, 2, True), (4, 4, 2, False)])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", 0)
    long_duplicate_df = spark.createDataFrame(
        [(50, apply_random_edits(EDGE_CASE_TEXTS[-1], 500, 1), "", "")], odd.schema
    )
    documents = odd.union(long_duplicate_df).withColumns(
        {"key": F.lit(1), "row": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        3,
        *range(3, 14),
    ]


def test_empty_input_no_duplicates_and_invalid_config(no_documents, documents_of):
    assert drop_near_duplicates(no_documents).collect() == []
    assert collect_duplicate_classes(
        documents_of([make_random_text(1, 50), make_random_text(2, 50)])
    ) == [0, 1]
    with pytest.raises(ValueError):
        OrderMinHash(threshold=0)


def test_sketches_are_sensitive_to_order_and_repetition_unlike_plain_minhash():
    hasher = BandHasher(2000, 1, 3)
    kmers = np.arange(1000, dtype=np.uint64) * 1000

    def collision_rate(other_kmers):
        return (hasher.keys(kmers) == hasher.keys(other_kmers)).mean()

    assert collision_rate(kmers[:800]) == pytest.approx(0.8**3, abs=0.04)
    assert collision_rate(np.roll(kmers, 500)) == pytest.approx(0.25, abs=0.04)
    assert collision_rate(np.tile(kmers, 2)) == pytest.approx(0.5**3, abs=0.04)
    assert collision_rate(kmers[::-1]) == 0


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_is_exact(seed):
    rng = np.random.default_rng(seed)
    alphabet_size = rng.choice([2, 9, 500])
    left, noise = (
        rng.integers(0, alphabet_size, rng.integers(1, 400), np.uint64)
        for _ in range(2)
    )
    right = (
        np.concatenate([noise[:90], np.roll(left, seed * 3)[seed:]])
        if seed % 2
        else noise
    )
    max_length = lcs_length(left, right)
    assert has_common_subsequence(
        left, right, max_length
    ) and not has_common_subsequence(left, right, max_length + 1)
