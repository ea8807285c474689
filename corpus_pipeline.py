"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix sources, and tokenize.

Each stage consumes the full output of the previous one. Its result is written to shared storage as
Parquet and read back, so losing an executor never recomputes an earlier stage. See each stage's
operator for how nulls, duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm import bpe, mixing, near_duplicates, quality, repetition
from poolspeed.llm.files import resolve_vocabulary_file
from poolspeed.llm.frames import materialize, add_row_position
from poolspeed.llm.queries import RANKS_FILE, SITE_COLUMNS, read_corpus_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return repetition.drop_repetitive(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the classifier on the labelled subset of ``docs`` and drop low-quality documents."""
    model = quality.fit_text_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, **SITE_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources using temperature-scaled weights, downsampling the largest."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``decodes_exactly`` round-trip flag.

    ``position`` is the document's row position in the stored mixture and defines the training
    order. It is null if ``docs`` is not read from a Parquet table.
    """
    positioned_df = add_row_position(docs)
    encoded_df = bpe.encode_texts(
        positioned_df, resolve_vocabulary_file(RANKS_FILE), with_decoded=True
    )
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decodes_exactly": F.col("decoded")
        == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the ``documents`` table of a data folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
