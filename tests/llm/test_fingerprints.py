import numpy as np
import pytest
from pyspark.sql import functions as F

from poolspeed.llm.fingerprints import Fingerprinter, add_fingerprints, as_hex
from tests.llm.samples import (
    apply_random_edits,
    make_random_text,
    make_shingles,
    split_words,
)


def likeness(spark, pairs, fingerprinter):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    estimate = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    return np.array([row[0] for row in pairs_df.select(estimate).collect()])


def jaccard(left, right):
    left_shingles = set(make_shingles(left))
    right_shingles = set(make_shingles(right))
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


@pytest.mark.parametrize("bins, bits", [(256, 4), (1024, 1), (192, 16)])
@pytest.mark.parametrize("length", [30, 2000])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(
    spark, bins, bits, length
):
    pairs = [
        (text := make_random_text(i, length), apply_random_edits(text, length // 15, i))
        for i in range(100)
    ]
    errors = likeness(spark, pairs, Fingerprinter(bins, bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012
    assert errors.std() < 0.05


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [
        (f"a{i} {make_random_text(i, i % 9)}", f"b{i} {make_random_text(-i, i % 3)}")
        for i in range(300)
    ]
    assert likeness(spark, pairs, Fingerprinter()).max() < 0.1


def test_fingerprints_match_iff_word_sequences_match(odd):
    rows = add_fingerprints(odd).select("text", as_hex("fingerprint")).collect()
    assert len(rows) == odd.count()
    pairs = {(tuple(split_words(text)), fingerprint) for text, fingerprint in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(bytes.fromhex(fingerprint)) for _, fingerprint in pairs} == {128}


def test_fingerprints_are_independent_of_partitioning(odd):
    single_partition, multi_partition = (
        add_fingerprints(odd.repartition(n)).collect() for n in (1, 7)
    )
    assert sorted(map(repr, single_partition)) == sorted(map(repr, multi_partition))


def test_self_similarity_is_one_and_null_propagates(odd):
    fingerprinter = Fingerprinter()
    null_col = F.lit(None).cast("array<bigint>")
    similarity_cols = (
        fingerprinter.likeness("fingerprint", other)
        for other in ("fingerprint", null_col)
    )
    assert set(add_fingerprints(odd).select(*similarity_cols).collect()) == {
        (1.0, None)
    }


def test_column_conflicts_empty_input_and_invalid_config(odd, no_documents):
    result_df = add_fingerprints(odd.withColumn("fingerprint", F.lit("mine")))
    assert result_df.dtypes == [*odd.dtypes, ("fingerprint", "array<bigint>")]
    assert add_fingerprints(no_documents).collect() == []
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=4)
