"""Byte-level BPE encoding and decoding from a file of merge ranks.

Pre-tokens are merged through a hierarchical-bitmap rank queue (``kernels.rank_queue``), and each
worker caches the token ids of the words it has seen. Neither encoding nor decoding shuffles, and
only the vocabulary is broadcast.
"""

import base64
from collections.abc import Callable
from functools import partial
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets, from_binary
from poolspeed.llm.kernels.rank_queue import PairMerger
from poolspeed.llm.kernels.token_cache import SLICE_BYTES, CachingEncoder
from poolspeed.llm.tasks import apply_text_kernel_streaming, cache_per_worker

# GPT-2-style pre-tokenizer pattern, common to 50,000-entry byte-level vocabularies: English
# contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    documents: DataFrame,
    ranks_file: str | PathLike,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the concatenated token ids of every match of ``pattern`` in the text.

    ``ranks_file`` has one base64 token and its rank per line. Special tokens are not supported and
    are encoded as ordinary text. ``with_decoded`` also adds ``decoded``, the ids decoded back to
    bytes, in the same pass.

    A null or empty text has no ids, and invalid UTF-8 is replaced with U+FFFD. All rows are kept,
    including duplicates. Other columns pass through unless an output column overwrites them.
    """
    get_codec = cache_per_worker(
        documents.sparkSession, BytePairCodec, read_ranks(ranks_file), pattern
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        decoded = [get_codec().decode(ids)] if with_decoded else []
        return pa.StructArray.from_arrays(
            [ids.to_lists(), *decoded], list(output_types)
        )

    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if with_decoded else {}
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded = apply_text_kernel_streaming(
        encode, f"struct<{schema}>", F.make_valid_utf8(text), SLICE_BYTES
    )
    return documents.withColumns({name: encoded[name] for name in output_types})


def decode_ids(
    df: DataFrame, ranks_file: str | PathLike, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: each array of token ids decoded to bytes, which may not be valid UTF-8.

    A null or empty array decodes to empty bytes. An array with a null or unknown id gives null.
    """
    get_codec = cache_per_worker(df.sparkSession, BytePairCodec, read_ranks(ranks_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return get_codec().decode(
            RaggedArray(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))


def read_ranks(ranks_file: str | PathLike) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a rank file, which must cover all 256 single bytes."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{ranks_file} is not byte-level: some single bytes have no rank"
        )
    return ranks


class BytePairCodec:
    """Encodes and decodes Arrow batches inside one worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The slot after the highest id is a null sentinel for unknown ids.
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )
        splitter = regex.compile(pattern)
        if splitter.groups:
            raise ValueError("the split pattern must not capture groups")
        self._encode = encode_uncached = partial(
            _pretokenize_and_merge, splitter.findall, PairMerger(ranks)
        )
        if pattern == SPLIT_PATTERN:
            token_lengths = from_binary(self._tokens).lengths
            self._encode = CachingEncoder(encode_uncached, token_lengths).encode

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return self._encode(texts)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes, or to null if it contains an unknown id."""
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where(
            (ids.values < 0) | (ids.values > unknown_id), unknown_id, ids.values
        )
        tokens = pa.LargeListArray.from_arrays(
            ids.bounds, self._tokens.take(lookup_ids)
        )
        return pc.binary_join(tokens, b"")


def _pretokenize_and_merge(
    split: Callable[[str], list], merger: PairMerger, texts: pa.Array
) -> RaggedArray:
    """Return the token ids of each text, merging each distinct pre-token only once."""
    matches = [split(text or "") for text in texts.to_pylist()]
    pre_tokens = pa.array(
        chain.from_iterable(matches), pa.large_binary()
    ).dictionary_encode()
    ids, offsets = [], [0]
    for pre_token in pre_tokens.dictionary.to_numpy(zero_copy_only=False):
        ids += merger.merge(pre_token)
        offsets.append(len(ids))
    distinct_encodings = RaggedArray(
        np.array(ids, np.int32), np.array(offsets)
    ).to_binary()
    encoded = from_binary(distinct_encodings.take(pre_tokens.indices), np.int32)
    return RaggedArray(
        encoded.values,
        encoded.bounds[lengths_to_offsets([len(row) for row in matches])],
    )
