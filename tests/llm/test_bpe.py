import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from poolspeed.llm import queries
from poolspeed.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from poolspeed.llm.files import resolve_vocabulary_file
from poolspeed.llm.kernels.ragged import RaggedArray, from_binary
from poolspeed.llm.kernels.rank_queue import PairMerger, RankQueue
from poolspeed.llm.kernels.token_cache import PieceCache
from tests.llm.samples import EDGE_CASE_TEXTS, TRICKY_CHARACTERS


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_file(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def expected(ranks_file):
    return make_reference_encoder(read_ranks(ranks_file))


@pytest.fixture(scope="module")
def codec(ranks_file):
    return BytePairCodec(read_ranks(ranks_file))


def test_edge_case_rows_match_tiktoken_and_round_trip(odd, ranks_file, expected):
    encoded_df = encode_texts(odd.withColumn("token_ids", F.lit("mine")), ranks_file)
    rows = decode_ids(encoded_df, ranks_file).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert row.token_ids == expected(row.text)
        assert row.decoded == (row.text or "").encode()


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, expected
):
    def compute_digests(text):
        ids = expected(text)
        joined_ids = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in (joined_ids, text)
        )

    documents = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    actual = queries.bpe_round_trip(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (row.doc_id, *compute_digests(row.text)) for row in documents
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text(TRICKY_CHARACTERS, max_size=30), max_size=6))
def test_whitespace_and_contractions_match_tiktoken_and_round_trip(
    codec, expected, texts
):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == [expected(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_very_long_pre_token(codec, expected):
    text = "".join(random.Random(1).choices("aeinrst", k=200_000))
    assert codec.encode(pa.array([text])).values.tolist() == expected(text)


def test_supports_custom_vocabulary_and_split_pattern():
    ranks = read_ranks(resolve_vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    pattern = r"\p{L}+ ?|\p{N}"
    ids = BytePairCodec(ranks, pattern).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_lists().to_pylist() == list(
        map(make_reference_encoder(ranks, pattern), EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("seed", range(5))
def test_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    merger = PairMerger(ranks)
    reference_encoder = make_reference_encoder(ranks)
    for _ in range(200):
        piece = bytes(rng.choices(b"ab", k=rng.randint(1, 40)))
        assert merger.merge(piece) == reference_encoder(piece.decode())


def test_rank_queue_orders_by_rank_then_position():
    rng, queue = random.Random(2), RankQueue(300_000)
    ranks = [0, 63, 64, 4096, 299_999, *rng.sample(range(300_000), 100)]
    entries = [(rng.choice(ranks), rng.randrange(500)) for _ in range(999)]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)
    assert list(queue.drain()) == []


@pytest.mark.parametrize(
    "capacity, times_asked", [(1, [21]), (300, range(2, 21)), (10**6, [1])]
)
def test_cache_reduces_encoding_and_preserves_ids_at_any_capacity(
    capacity, times_asked
):
    cache_misses = []

    def encode_bytes_as_ids(pieces):
        cache_misses.extend(pieces.to_pylist())
        data, offsets = from_binary(pieces)
        return RaggedArray(data.astype(np.int32), offsets)

    cache = PieceCache(capacity)
    for batch_index in [*range(20), 5]:
        pieces = [
            b"rare%d" % batch_index,
            b"common",
            b"odd%d" % batch_index,
            b"common",
            b"",
        ]
        actual = cache.ids_of(pa.array(pieces, pa.large_binary()), encode_bytes_as_ids)
        assert actual.to_lists().to_pylist() == [list(piece) for piece in pieces]
    assert cache_misses.count(b"common") in times_asked


def test_handles_unknown_ids_invalid_utf8_and_empty_input(
    spark, ranks_file, no_documents
):
    ids_df = spark.createDataFrame(
        [[None], [[]], [[64, None]], [[-1]], [[99999]]], "ids array<int>"
    )
    decoded = decode_ids(ids_df, ranks_file, "ids").collect()
    assert [row.decoded for row in decoded] == [b"", b"", None, None, None]
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    actual = (
        encode_texts(invalid_utf8_df, ranks_file, with_decoded=True)
        .select("decoded")
        .first()
    )
    assert actual.decoded == f"a{chr(0xFFFD)}b".encode()
    assert encode_texts(no_documents, ranks_file).collect() == []


def test_two_columns_are_encoded_once_each(spark, ranks_file, expected, plan_of):
    input_df = spark.createDataFrame([("one text", "another")], ["text", "title"])
    title_encoded_df = encode_texts(
        input_df, ranks_file, text="title"
    ).withColumnRenamed("token_ids", "of_title")
    result_df = encode_texts(title_encoded_df, ranks_file, with_decoded=True).drop(
        "text", "title"
    )
    assert result_df.collect() == [
        (expected("another"), expected("one text"), b"one text")
    ]
    assert plan_of(result_df).count("slice_by_slice(") == 2


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not byte-level"):
        read_ranks(tmp_path / "ranks")
