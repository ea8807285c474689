"""Read and write a tokenized corpus as range-coded binary files, sorted by ascending document id.

A corpus is a directory of *segments* and a Parquet ``manifest`` that lists each segment's name and
starting token offset. The manifest is written last, so a partially written corpus is not readable.
Documents never span segments. The segment layout is little-endian:

    magic (8 bytes) | document count, block count (32 bits each) | per document: id (64 bits),
    has-id flag (8 bits), token count (32 bits) | per block: size in bytes (32 bits) |
    CRC-32 of the preceding bytes | blocks (see ``kernels.range_coder``)
"""

import json
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from poolspeed.llm.files import create_empty_folder, open_stream, publish
from poolspeed.llm.frames import materialize
from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets, iter_slices
from poolspeed.llm.kernels.range_coder import (
    CHECKSUM_BYTES,
    CorruptDataError,
    checksum,
    decode_blocks,
    encode_blocks,
)
from poolspeed.llm.kernels.token_cache import (
    SLICE_BYTES,
    EncodeFunction,
    CachingEncoder,
)
from poolspeed.llm.tasks import limit_arrow_batches, cache_per_worker
from poolspeed.operators.partitioning import task_count, clamp_task_count
from poolspeed.sources.shared_folder import Folder

_MAGIC = b"TOKMIX01"
_HEADER = "<8sII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_WRITE_RESULT_SCHEMA = (
    "part int, segment string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
# Approximate cost of tokenizing and range coding a text, relative to shuffling it.
_MEMORY_PER_BYTE = 24
_SEGMENTS_PER_TASK = 4


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str | PathLike,
    end_id: int,
    block_ids: int = 4096,
    segment_ids: int = 1 << 22,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the token ids, and return the manifest.

    ``tokenizer_file`` is in the ``tokenizers`` library format. No special tokens are added, and
    special token strings in the input are encoded as plain text. ``output_dir`` must be new or
    empty, on storage shared by all executors. Texts are shuffled once, range-partitioned by
    ``doc_id``. Each task buffers about ``segment_ids`` token ids, or one document if that is longer.

    A null or empty text is stored as just ``end_id``, and invalid UTF-8 is replaced with U+FFFD.
    Rows with a null id sort first, and rows with duplicate ids are all written, ordered by text.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives an empty manifest.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    uri = create_empty_folder(spark, output_dir)
    get_encoder = cache_per_worker(
        spark, library_encoder, Path(tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokenized = _tokenize_batches(batches, get_encoder(), end_id)
        for segment_num, (index, ids) in enumerate(
            _group_into_segments(tokenized, segment_ids)
        ):
            name = f"ids-{partition_id:06d}-{segment_num:06d}.tokmix"
            content = _pack_segment(index, encode_blocks(ids, block_ids))
            with publish(f"{uri}/{name}") as stream:
                stream.write(content)
            stats = {
                "n_docs": [len(index)],
                "n_tokens": [len(ids)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch(
                {"part": pa.array([partition_id], pa.int32()), "segment": [name]}
                | stats
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    partitioned = texts.repartitionByRange(
        task_count(texts, _MEMORY_PER_BYTE), "doc_id"
    )
    segments = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _WRITE_RESULT_SCHEMA
    )
    _add_start_offsets(materialize(segments, "segments")).write.parquet(
        f"{uri}/manifest"
    )
    return spark.read.parquet(f"{uri}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` includes the end id and is
    an array, or a binary value of little-endian 32-bit integers if ``packed``. A corrupt segment
    fails the job with a :class:`CorruptDataError` that names the file.
    """
    uri = Folder(spark, input_dir).uri
    manifest = spark.read.parquet(f"{uri}/manifest").select("segment", "start")

    def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            index, ids = read_segment(f"{uri}/{entry['segment']}")
            columns = {
                "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                "start": entry["start"] + ids.bounds[:-1],
                "n_tokens": ids.lengths,
                "token_ids": (
                    ids.to_binary().cast(pa.binary()) if packed else ids.to_lists()
                ),
            }
            yield pa.record_batch(columns)

    num_tasks = clamp_task_count(manifest, manifest.count() / _SEGMENTS_PER_TASK)
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartitionByRange(num_tasks, "start").mapInArrow(
        read_segments,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
    )


def read_segment(uri: str) -> tuple[np.ndarray, RaggedArray]:
    """Read a segment and return its document index and each document's token ids."""
    with open_stream(uri) as stream:
        content = stream.read()
    try:
        index, blocks = _unpack_segment(content)
        return index, RaggedArray(
            decode_blocks(blocks), lengths_to_offsets(index["n_tokens"])
        )
    except CorruptDataError as error:
        raise CorruptDataError(f"{uri}: {error}") from None


def library_encoder(definition: str) -> EncodeFunction:
    """Build a function that encodes texts to token ids with the ``tokenizers`` library.

    For a plain byte-level BPE, encodings are cached per word, which gives the same ids several
    times faster. Any other tokenizer encodes full texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(batch: pa.Array) -> RaggedArray:
        texts = batch.fill_null("").to_pylist()
        # Encode one text per call so the library does not use cores allocated to other tasks.
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [encoding.ids for (encoding,) in encodings]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets([*map(len, ids)]),
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return encode
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return CachingEncoder(encode, token_lengths).encode


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(model.get(option) for option in unsupported_options)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: EncodeFunction, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index entries and token ids for each slice of documents."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            doc_ids = batch["doc_id"][row_slice]
            ids = encode(batch["text"][row_slice])
            index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
            index["doc_id"] = doc_ids.fill_null(0).to_numpy()
            index["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            index["n_tokens"] = ids.lengths + 1
            yield index, np.insert(ids.values, ids.bounds[1:], end_id)


def _group_into_segments(
    tokenized: Iterable[tuple[np.ndarray, np.ndarray]], segment_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group whole documents into segments, flushing each once it reaches ``segment_ids`` tokens."""
    buffer, remaining = [], segment_ids
    for index, ids in tokenized:
        while len(ids) >= remaining:
            offsets = lengths_to_offsets(index["n_tokens"])
            num_docs = np.searchsorted(offsets, remaining)
            buffer.append((index[:num_docs], ids[: offsets[num_docs]]))
            segment = _concat_parts(buffer)
            buffer = []
            remaining = segment_ids
            yield segment
            index = index[num_docs:]
            ids = ids[offsets[num_docs] :]
        if len(index):
            buffer.append((index, ids))
            remaining -= len(ids)
    if buffer:
        yield _concat_parts(buffer)


def _concat_parts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    indexes, ids = zip(*parts, strict=True)
    return np.concatenate(indexes), np.concatenate(ids)


def _pack_segment(index: np.ndarray, blocks: list[bytes]) -> bytes:
    sizes = np.array([len(block) for block in blocks], "<u4")
    metadata = (
        struct.pack(_HEADER, _MAGIC, len(index), len(blocks))
        + index.tobytes()
        + sizes.tobytes()
    )
    return b"".join([metadata, checksum(metadata), *blocks])


def _unpack_segment(content: bytes) -> tuple[np.ndarray, list[bytes]]:
    if len(content) < _HEADER_BYTES or not content.startswith(_MAGIC):
        raise CorruptDataError("not a segment of token ids")
    _, num_docs, num_blocks = struct.unpack_from(_HEADER, content)
    sizes_start = _HEADER_BYTES + num_docs * _DOCUMENT_DTYPE.itemsize
    metadata_end = sizes_start + 4 * num_blocks
    if not content.startswith(checksum(content[:metadata_end]), metadata_end):
        raise CorruptDataError("the index does not match its checksum")
    sizes = np.frombuffer(content, "<u4", num_blocks, sizes_start)
    block_offsets = metadata_end + CHECKSUM_BYTES + lengths_to_offsets(sizes)
    index = np.frombuffer(content, _DOCUMENT_DTYPE, num_docs, _HEADER_BYTES)
    return index, [
        content[start:end] for start, end in pairwise(block_offsets.tolist())
    ]


def _add_start_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's starting token offset.

    The unpartitioned window runs in a single task but only sees one total per write task.
    """
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("segment")
    )
    return (
        segments.join(totals.select("part", partition_offset.alias("ahead")), "part")
        .withColumn("start", F.col("ahead") + running_total - F.col("n_tokens"))
        .drop("part", "ahead")
    )
