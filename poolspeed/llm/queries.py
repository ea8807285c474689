"""Queries that run each corpus operator with default settings on a full table in a data directory.

When an operator's output is large, such as files or token ids, the query returns digests instead
so that two runs can be compared.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm import (
    bpe,
    mixing,
    near_duplicates,
    quality,
    repetition,
    sharding,
    warc,
)
from poolspeed.llm.files import resolve_vocabulary_file
from poolspeed.llm.token_files import read_token_files, write_token_files
from poolspeed.sources.shared_folder import new_output_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 24
# Documents have no URL, so use source as the host and language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL over the input tables that defines the result of query ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC transactions, read them back, and return a summary of each page."""
    output_dir = new_output_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    captures = warc.assemble_captures(warc.read_records(spark, output_dir))
    payload = F.coalesce("original.content", "response.content")
    page_id, original_id = (
        warc.get_metadata_field(metadata_col, warc.PAGE_ID_FIELD).cast("bigint")
        for metadata_col in ("metadata", "original.metadata")
    )
    return warc.resolve_revisits(captures).select(
        page_id.alias("page_id"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        warc.payload_digest(payload).alias("payload_digest"),
        "response.record_type",
        original_id.alias("refers_to"),
        "response.http_status",
        F.size("requests").alias("n_requests"),
        F.size("metadata").alias("n_metadata"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode_texts(
        documents, resolve_vocabulary_file(RANKS_FILE), with_decoded=True
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, read them back, and summarize each one."""
    output_dir = new_output_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, resolve_vocabulary_file(TOKENIZER_FILE), END_ID
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row count and return each one's shard and slot."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_text_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.classify_quality(documents, model, **SITE_COLUMNS).select(
        "doc_id", "kept", "quality_score", "text_score", "host_prior", "path_prior"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights the largest sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.schedule_sources(documents.select("doc_id", "source"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repetition.measure_repetition(documents.select("doc_id", "text")).drop(
        "text"
    )
