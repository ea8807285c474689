"""Near-duplicate detection with Order MinHash, verified by banded alignment.

Each text is represented as a sequence of word k-mers. The *similarity* of two texts is the fraction
of columns in their best alignment that match. This equals the Jaccard similarity of their k-mers
when the shared k-mers appear in the same order, and is lower when passages are reordered. Clusters
are the connected components of the graph whose edges link similar texts.

1. Texts with identical words collapse into one node, so exact duplicates add no further cost.
2. Nodes that match on a band of Order MinHash sketches share an LSH bucket.
3. Each bucket's most central node (the pivot) is aligned with the others, and the resulting edges
   merge components. A bucket contained in one component is resolved, so a group of near duplicates
   takes about one alignment per member.
4. Nodes in unresolved buckets are rebucketed with an exact prefix filter (Xiao, Wang, Lin and Yu,
   2008), which separates texts that share only boilerplate without comparing them.
5. The remaining buckets are processed with further pivots until all are resolved, so no candidate
   is skipped.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.llm.components import connected_components
from poolspeed.llm.frames import broadcast_if_small, materialize
from poolspeed.llm.kernels.order_minhash import (
    BandHasher,
    has_common_subsequence,
    add_occurrence_labels,
)
from poolspeed.llm.kernels.ragged import RaggedArray, from_binary
from poolspeed.llm.kernels.words import hash_shingles, split_words
from poolspeed.llm.tasks import apply_text_kernel
from poolspeed.operators.partitioning import join_salted

# Pivots per bucket per iteration. For limits up to 1,000, Spark takes the top-k before the shuffle.
_FEW_PIVOTS, _MANY_PIVOTS = 16, 512
_ROUNDING_EPSILON = 1e-6
_SKETCH_SCHEMA = "struct<digest binary, length int, buckets array<bigint>>"


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity s match on a band with probability about ``s ** (minima * sketches_per_band)``.
    The default false negative rate is 1 in 15,000 at the threshold and under 1 in a billion at 0.9.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    minima: int = 3
    sketches_per_band: int = 2
    bands: int = 32

    def __post_init__(self):
        counts = self.kmer_words, self.minima, self.sketches_per_band, self.bands
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and every count be at least 1"
            )

    def matches_needed(self, left_length, right_length):
        """Return how many k-mers must align to reach the threshold. Accepts numbers or columns."""
        return (left_length + right_length) * (
            self.threshold / (1 + self.threshold)
        ) - _ROUNDING_EPSILON


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``documents``.

    ``class_id`` is the lowest ``doc_id`` in the cluster. Exactly one row per cluster is ``kept``,
    and it has that id. Full texts are compared word by word, including case and punctuation.

    Null, empty and blank texts are duplicates of each other, and a text shorter than a k-mer matches
    only its exact duplicates. Rows stay distinct even if their ``doc_id`` is null or duplicated; a
    cluster has a null id only if all its rows do. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    clusters_df = _assign_clusters(documents, method or OrderMinHash())
    return clusters_df.select("key.doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash | None = None
) -> DataFrame:
    """Return the row :func:`cluster_near_duplicates` keeps for each cluster, with all its columns."""
    clusters_df = _assign_clusters(documents, method or OrderMinHash())
    by_key = clusters_df.where("class_size > 1").groupBy("key")
    keep_flags_df = by_key.agg(
        F.max("kept").alias("some_kept"), F.min("kept").alias("all_kept")
    )
    dropped_df = materialize(keep_flags_df.where("NOT all_kept"), "dropped")
    rows_df = documents.select(F.struct("*").alias("row"), _row_key())
    kept_df = rows_df.join(broadcast_if_small(dropped_df.select("key")), "key", "anti")

    # Rows with the same id and text share a join key, so they must be deduplicated after the join.
    duplicate_keys_df = dropped_df.where("some_kept").select("key")
    if duplicate_keys_df.isEmpty():
        return kept_df.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("row").cast("string"))
    )
    duplicates_df = rows_df.join(
        broadcast_if_small(duplicate_keys_df), "key"
    ).withColumn("nth", row_number)
    return kept_df.select("row.*").union(duplicates_df.where("nth = 1").select("row.*"))


def _assign_clusters(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    texts = documents.select(_row_key(), "text")
    sketch = apply_text_kernel(
        partial(_compute_sketches, method), _SKETCH_SCHEMA, "text"
    ).alias("sketch")
    indexed_df = texts.select("key", sketch).withColumn(
        "row", F.monotonically_increasing_id()
    )
    sketches_df = materialize(indexed_df.select("key", "row", "sketch.*"), "sketches")

    by_digest_df = sketches_df.groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("n")
    )
    exact_duplicates_df = materialize(by_digest_df.where("n > 1"), "copies")
    rows_df = join_salted(
        sketches_df,
        broadcast_if_small(exact_duplicates_df),
        "digest",
        "n",
        F.col("row"),
    )
    rows_df = rows_df.withColumn("node", F.coalesce("node", "row"))
    roots_df = _find_component_roots(texts, rows_df.where("row = node"), method)

    row_roots_df = rows_df.select("key", "row", "node").join(
        broadcast_if_small(roots_df), "node", "left"
    )
    row_roots_df = materialize(
        row_roots_df.select("key", "row", F.coalesce("root", "node").alias("root")),
        "rooted",
    )
    sort_key = F.struct(F.isnull("key.doc_id"), "key", "row")
    by_root_df = row_roots_df.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    clusters_df = materialize(by_root_df.where("n > 1"), "classes")
    return join_salted(
        row_roots_df, broadcast_if_small(clusters_df), "root", "n", F.col("row")
    ).select(
        "key",
        F.coalesce("first.key", "key")["doc_id"].alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
    )


def _find_component_roots(
    texts: DataFrame, nodes_df: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a node with a lower id."""
    members_df = _build_bucket_members(nodes_df)
    member_nodes_df = broadcast_if_small(members_df.select("node"))
    candidates_df = materialize(
        nodes_df.select("key", "node").join(member_nodes_df, "node", "semi"),
        "candidates",
    )
    hashed_df = texts.join(broadcast_if_small(candidates_df), "key").select(
        "node", apply_text_kernel(_hash_words, "binary", "text").alias("words")
    )
    words = materialize(hashed_df.dropDuplicates(["node"]), "words")

    roots_df = members_df.select("node", "root").limit(0)
    rejected_df = members_df.select(F.col("node").alias("pivot"), "node").limit(0)
    for iteration, num_pivots in enumerate(
        chain([1, _FEW_PIVOTS], repeat(_MANY_PIVOTS))
    ):
        if members_df.isEmpty():
            return roots_df
        pivots_df = broadcast_if_small(
            materialize(_select_pivots(members_df, num_pivots), "pivots")
        )
        pairs = _generate_candidate_pairs(members_df, pivots_df, method).join(
            rejected_df, ["pivot", "node"], "anti"
        )
        alignments_df = materialize(_verify(pairs, words, method), "alignments")
        rejected_df = rejected_df.union(
            alignments_df.where("NOT similar").drop("similar")
        )
        edges_df = alignments_df.where("similar").drop("similar")
        if not edges_df.isEmpty():
            roots_df = connected_components(roots_df.union(edges_df))

        remaining_df = members_df.join(pivots_df, ["bucket", "node"], "anti").drop(
            "root"
        )
        remaining_df = remaining_df.join(broadcast_if_small(roots_df), "node", "left")
        members_df = materialize(
            _filter_unresolved_buckets(
                remaining_df.withColumn("root", F.coalesce("root", "node"))
            ),
            "members",
        )
        if iteration == 0 and not members_df.isEmpty():
            members_df = _rebucket_by_rare_kmers(members_df, words, method)


def _build_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return one row per node and bucket, excluding singleton buckets.

    ``centrality`` counts the other members across a node's buckets. ``overlap`` is an upper bound
    on the number of k-mers the node can share with another member.
    """
    entries_df = nodes_df.select("node", "length", F.explode("buckets").alias("bucket"))
    centrality = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    initial_columns = {
        "overlap": F.col("length"),
        "root": F.col("node"),
        "may_pivot": F.lit(True),
    }
    members_df = _drop_singleton_buckets(entries_df).withColumns(
        {"centrality": centrality, **initial_columns}
    )
    return materialize(members_df.drop("count"), "members")


def _drop_singleton_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep entries whose bucket has more than one entry, and add the bucket size as ``count``."""
    bucket_sizes_df = materialize(
        entries_df.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    joined_df = join_salted(
        entries_df,
        broadcast_if_small(bucket_sizes_df),
        "bucket",
        "count",
        F.col("node"),
    )
    return joined_df.dropna(subset="count")


def _select_pivots(members_df: DataFrame, num_pivots: int) -> DataFrame:
    """Select each bucket's most central nodes. All buckets use one ordering, so they share pivots."""
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("centrality"), "node")
    )
    return (
        members_df.where("may_pivot")
        .withColumn("rank", rank)
        .where(F.col("rank") <= num_pivots)
    )


def _generate_candidate_pairs(
    members_df: DataFrame, pivots_df: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Pair pivots with possible matches in other components, putting the more central node first."""
    member = F.struct(
        (-F.col("centrality")).alias("order"), "node", "root", "length", "overlap"
    )
    pivot = F.col("pivot")
    joined_df = members_df.join(
        pivots_df.select("bucket", member.alias("pivot")), "bucket"
    )
    min_matches = method.matches_needed(F.col("length"), pivot["length"])
    is_candidate = (pivot["root"] != F.col("root")) & (
        F.least("overlap", pivot["overlap"]) >= min_matches
    )
    ordered_pair = F.least(pivot, member)["node"], F.greatest(pivot, member)["node"]
    return (
        joined_df.where(is_candidate)
        .select(*ordered_pair)
        .toDF("pivot", "node")
        .distinct()
    )


def _verify(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    joined_df = pairs.join(words, "node").join(
        words.toDF("pivot", "pivot_words"), "pivot"
    )
    is_similar = apply_text_kernel(
        partial(_verify_pairs, method), "boolean", "words", "pivot_words"
    )
    return joined_df.select("pivot", "node", is_similar.alias("similar"))


def _filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the ``shortest`` length in each.

    No further pivots are drawn from the component of a bucket's most central node: whatever its
    size, the bucket is resolved once every node outside that component has been a pivot.
    """
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.min("length").alias("shortest"),
        F.max(F.struct("centrality", "root"))["root"].alias("main_root"),
        (F.min("root") < F.max("root")).alias("open"),
    )
    return (
        members_df.drop("shortest")
        .join(
            broadcast_if_small(
                materialize(bucket_stats_df.where("open"), "open-buckets")
            ),
            "bucket",
        )
        .withColumn("may_pivot", F.col("root") != F.col("main_root"))
        .drop("open", "main_root")
    )


def _rebucket_by_rare_kmers(
    members_df: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Rebucket nodes by k-mer using a prefix filter, so every similar pair still shares a bucket.

    Consider the rarest k-mer shared by two similar texts. All their other matches are more frequent,
    so their overlap is bounded by the number of k-mers at least that frequent in either text. A text
    is therefore added only to the buckets of k-mers for which this bound can meet the threshold.
    """
    node_attrs_df = members_df.select("node", "length", "centrality", "root")
    nodes_df = broadcast_if_small(materialize(node_attrs_df.distinct(), "unsettled"))
    labelled_kmers = apply_text_kernel(
        partial(_labelled_kmers, method), "array<bigint>", "words"
    )
    kmers_df = words.join(nodes_df, "node", "semi").select(
        "node", labelled_kmers.alias("kmers")
    )
    shared_kmers_df = _drop_singleton_buckets(
        kmers_df.select("node", F.explode_outer("kmers").alias("bucket"))
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked_df = shared_kmers_df.withColumn(
        "overlap", F.row_number().over(frequency_window)
    ).drop("count")
    length = F.col("length")
    overlap = F.col("overlap")
    prefixes_df = ranked_df.join(nodes_df, "node").where(
        overlap >= method.threshold * length - _ROUNDING_EPSILON
    )
    has_min_overlap = overlap >= method.matches_needed(length, F.col("shortest"))
    pruned_df = materialize(
        _filter_unresolved_buckets(materialize(prefixes_df, "prefixes")).where(
            has_min_overlap
        ),
        "prefixes",
    )
    return materialize(_filter_unresolved_buckets(pruned_df), "members")


def _row_key() -> Column:
    """Build a join key that matches a row across scans, even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _truncate_hashes(words: RaggedArray) -> RaggedArray:
    return RaggedArray(words.values.astype(np.uint32), words.bounds)


def _hash_words(texts: pa.Array) -> pa.Array:
    return (
        _truncate_hashes(split_words(from_binary(texts)).hashes)
        .to_binary()
        .cast(pa.binary())
    )


def _hash_kmers(method: OrderMinHash, word_hashes: pa.Array) -> RaggedArray:
    return hash_shingles(from_binary(word_hashes, np.uint32), method.kmer_words)


def _compute_sketches(method: OrderMinHash, texts: pa.Array) -> pa.Array:
    words = split_words(from_binary(texts)).hashes
    kmers = hash_shingles(_truncate_hashes(words), method.kmer_words)
    hasher = BandHasher(method.bands, method.sketches_per_band, method.minima)
    band_keys = np.array([hasher.keys(row) for row in kmers.rows()], np.int64)
    columns = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(row) for row in words.rows()], pa.binary()
        ),
        "length": kmers.lengths.astype(np.int32),
        "buckets": RaggedArray(
            band_keys.ravel(), np.arange(len(texts) + 1) * method.bands
        ).to_lists(),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _labelled_kmers(method: OrderMinHash, word_hashes: pa.Array) -> pa.Array:
    kmers = _hash_kmers(method, word_hashes)
    for row in kmers.rows():
        row[:] = add_occurrence_labels(row)
    return RaggedArray(kmers.values.view(np.int64), kmers.bounds).to_lists()


def _verify_pairs(method: OrderMinHash, ours: pa.Array, theirs: pa.Array) -> pa.Array:
    pairs = zip(
        _hash_kmers(method, ours).rows(),
        _hash_kmers(method, theirs).rows(),
        strict=True,
    )
    is_similar = [
        has_common_subsequence(a, b, math.ceil(method.matches_needed(len(a), len(b))))
        for a, b in pairs
    ]
    return pa.array(is_similar, pa.bool_())
