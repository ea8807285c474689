import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from poolspeed.llm import queries
from poolspeed.llm.files import resolve_vocabulary_file
from poolspeed.llm.kernels.context_mixing import MixingModel
from poolspeed.llm.kernels.range_coder import (
    MAX_ID,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from poolspeed.llm.kernels.words import mix64
from poolspeed.llm.token_files import (
    library_encoder,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import EDGE_CASE_TEXTS, TRICKY_CHARACTERS


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    return make_reference_encoder(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return library_encoder(tokenizer_file.read_text())


def bits_per_id(ids):
    return 8 * sum(map(len, encode_blocks(ids, 4096))) / len(ids)


def test_edge_case_rows_round_trip_in_id_order_across_segments(
    odd, output, tokenizer_file, expected
):
    documents = odd.withColumn("start", F.lit("mine")).repartition(4)
    manifest = write_token_files(
        documents, output, tokenizer_file, 2, block_ids=500, segment_ids=40
    )
    assert manifest.count() > 4
    rows = sorted(
        odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or "")
    )
    token_ids = [[*expected(row.text), 2] for row in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    actual = read_token_files(odd.sparkSession, output).orderBy("start").collect()
    assert actual == [
        (r.doc_id, start, len(ids), ids)
        for r, ids, start in zip(rows, token_ids, offsets)
    ]


def test_query_returns_offset_length_and_checksum_per_document(
    spark, sample_dir, expected
):
    documents = queries.read_corpus_table(spark, sample_dir, "documents").orderBy(
        "doc_id"
    )
    expected_rows, start = [], 0
    for row in documents.collect():
        ids = np.array([*expected(row.text), queries.END_ID], "<u4")
        expected_rows.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.stored_token_ids(spark, sample_dir).collect()) == expected_rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text(TRICKY_CHARACTERS, max_size=30), max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(encoder, expected, texts):
    actual = encoder(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [expected(text) for text in texts]


def test_normalizing_tokenizer_encodes_whole_texts():
    path = resolve_vocabulary_file("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[:11]
    actual = library_encoder(path.read_text())(pa.array(texts)).to_lists().to_pylist()
    assert actual == list(map(make_reference_encoder(path), texts))


@pytest.mark.parametrize(
    "length, block_ids", [(1, 4096), (5, 1), (3000, 700), (70_000, 65_536)]
)
@pytest.mark.parametrize("highest", [0, 3, 50_000, MAX_ID])
def test_blocks_round_trip(length, block_ids, highest):
    ids = np.random.default_rng(length).integers(0, highest, length, endpoint=True)
    assert np.array_equal(decode_blocks(encode_blocks(ids, block_ids)), ids)


@pytest.mark.parametrize(
    "block_ids, stored_crc32",
    [(80, 1950182535), (81, 3312658580), (721, 2197352566), (4096, 1334572702)],
)
def test_block_encoding_is_vectorized_and_byte_stable(
    monkeypatch, block_ids, stored_crc32
):
    ids = (50_000 // (mix64(np.arange(9000) % 2500) % 2000 + 1)).astype(np.int64)
    with monkeypatch.context() as patch:
        patch.setattr(MixingModel, "advance", None)
        blocks = encode_blocks(ids, block_ids)
    assert zlib.crc32(b"".join(blocks)) == stored_crc32
    assert np.array_equal(decode_blocks(blocks), ids)


def test_blocks_encode_and_decode_independently():
    ids = np.random.default_rng(1).zipf(1.3, 5300) % 50_000
    for index, block in enumerate(encode_blocks(ids, 1000)):
        chunk = ids[1000 * index :][:1000]
        assert encode_blocks(chunk, 1000) == [block]
        assert np.array_equal(decode_blocks([block]), chunk)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    uniform_ids = rng.integers(0, 16, 8192)
    skewed_ids = rng.choice(16, 8192, p=[0.85] + [0.01] * 15)
    assert 2 * bits_per_id(skewed_ids) < 4 < bits_per_id(uniform_ids)
    context_ids = rng.integers(0, 256, 4096)
    assert bits_per_id(np.column_stack([context_ids, context_ids + 256]).ravel()) < 6
    second_order_ids = [0, 1]
    while len(second_order_ids) < 8192:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 11)
    assert bits_per_id(np.array(second_order_ids)) < 0.7


def test_detects_block_corruption_at_every_offset():
    (block,) = encode_blocks(np.arange(40) % 7, 100)
    for offset in range(len(block)):
        # Simulate corruption with a bit flip and with truncation.
        flipped = block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
        for corrupted in (flipped, block[:offset]):
            with pytest.raises(CorruptDataError):
                decode_blocks([corrupted])


@pytest.mark.parametrize("place", [0, 20, -3])
def test_corrupt_segment_error_includes_file_name(
    spark, documents_of, output, tokenizer_file, place
):
    write_token_files(documents_of(["some text"]), output, tokenizer_file, 2)
    (segment,) = Path(output).glob("*.tokmix")
    # Simulate corruption with a bit flip.
    content = bytearray(segment.read_bytes())
    content[place] ^= 1
    segment.write_bytes(content)
    with pytest.raises(PythonException, match=segment.name):
        read_token_files(spark, output).collect()


def test_empty_input_and_existing_output_dir(
    spark, no_documents, output, tokenizer_file
):
    assert write_token_files(no_documents, output, tokenizer_file, 2).count() == 0
    assert read_token_files(spark, output).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, output, tokenizer_file, 2)
