"""Document quality classification with site-level priors (hierarchical empirical Bayes).

A logistic model scores each text. The scores are aggregated per host and per path within a host,
and each rate is shrunk toward its parent: a path toward its host, a host toward the corpus.
Shrinkage is stronger for sites with few documents and when between-site variance is low. A
document's posterior combines its own evidence with the leave-one-out rate of its path.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.columns import as_column, clip
from poolspeed.llm.frames import row_hash, materialize, unwrap_row
from poolspeed.llm.kernels.text_model import (
    NUM_FEATURES,
    fit_logistic,
    extract_text_features,
)
from poolspeed.llm.tasks import apply_text_kernel
from poolspeed.operators.partitioning import join_salted

# Bounds on a prior's pseudo-count, in documents. The minimum applies when sites differ widely.
_STRENGTH_RANGE = (2.0, 1e6)
# Keep priors away from 0 and 1 so that strong text evidence can always override them.
_PRIOR_RANGE = (1e-3, 1 - 1e-3)
_MIN_SHARPNESS = 0.25


class TextModel(NamedTuple):
    """Logistic regression weights and the log-odds of the positive class in the training set."""

    weights: np.ndarray
    base_log_odds: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log-odds that a full text is high quality, based only on its features."""
        logits = apply_text_kernel(
            lambda texts: pa.array(extract_text_features(texts) @ self.weights),
            "double",
            text,
        )
        # Make the column non-nullable, or a filter on it would score every text for a null check.
        return F.coalesce(logits, F.lit(0.0))


class _Priors(NamedTuple):
    """Hyperparameters of the site priors, estimated from the corpus.

    A strength is the pseudo-count of a Beta prior, in documents. Low-confidence scores understate
    a site's deviation from the corpus ``rate``; for calibrated scores, by the factor ``sharpness``.
    """

    rate: float = 0.5
    host_strength: float = _STRENGTH_RANGE[1]
    path_strength: float = _STRENGTH_RANGE[1]
    sharpness: float = 1.0


def fit_text_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
) -> TextModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label_col`` (1 for high quality, 0 for low). Null labels and
    labels with no matching document are ignored, and multiple labels for a document are averaged.
    With no labels the model is neutral; with a single class it favors that class for every text.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("good"))
        .dropna()
    )
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    features = apply_text_kernel(_extract_packed_features, "binary", "text")
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min(features).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    targets = examples["good"].to_numpy()
    base_log_odds = np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))
    return TextModel(
        fit_logistic(matrix.reshape(-1, NUM_FEATURES), targets), float(base_log_odds)
    )


def classify_quality(
    documents: DataFrame,
    model: TextModel,
    host: Column | str = "host",
    path: Column | str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``text_score``, ``host_prior``, ``path_prior``, ``quality_score`` and ``kept``.

    The first four are probabilities of high quality based on, respectively, the text alone, the
    host's other documents, the path's other documents, and all three. ``kept`` is true when
    ``quality_score >= threshold``. Use :func:`url_host` and :func:`url_section` to derive the host
    and path from a URL. Every document contributes to the site rates; texts are scanned twice and
    shuffled at most once.

    A null text is scored as an empty string, and a null host or path forms its own group. Duplicate
    rows are each counted, and no id column is required. Other columns pass through, except that
    those with the same name as an output column are overwritten.
    """
    scored = _score_documents(documents, model, host, path, threshold)
    return unwrap_row(scored, *scored.drop("row").columns)


def drop_low_quality(
    documents: DataFrame,
    model: TextModel,
    host: Column | str = "host",
    path: Column | str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as kept, with their original columns."""
    return (
        _score_documents(documents, model, host, path, threshold)
        .where("kept")
        .select("row.*")
    )


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in extract_text_features(texts)], pa.binary()
    )


def _score_documents(
    documents: DataFrame,
    model: TextModel,
    host: Column | str,
    path: Column | str,
    threshold: float,
) -> DataFrame:
    site_keys = [as_column(level).cast("string") for level in (host, path)]
    scored = documents.select(
        F.struct("*").alias("row"),
        F.to_json(F.array(site_keys[0])).alias("host"),
        F.to_json(F.array(*site_keys)).alias("path"),
        row_hash(documents, 0).alias("luck"),
        model.log_odds("text").alias("log_odds"),
    ).withColumn("text_score", _sigmoid(F.col("log_odds")))

    text_score = F.col("text_score")
    by_path = scored.groupBy("host", "path").agg(
        F.count("*").alias("path_docs"),
        F.sum(text_score).alias("path_good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(by_path, "path-rates")
    by_host = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").alias("host_good"),
    )
    host_stats = materialize(by_host, "host-rates")
    site_stats = materialize(
        join_salted(path_stats, host_stats, "host", "paths", F.col("path")),
        "site-rates",
    )
    corpus_rate, host_strength, path_strength, sharpness = _estimate_priors(site_stats)

    def shrink_rate(level: str, strength: float, parent_rate: Column | float) -> Column:
        other_docs = F.col(f"{level}_docs") - 1
        excess = F.col(f"{level}_good") - text_score - corpus_rate * other_docs
        other_positives = corpus_rate * other_docs + excess / sharpness
        return clip(
            (other_positives + strength * parent_rate) / (other_docs + strength),
            *_PRIOR_RANGE,
        )

    host_prior = shrink_rate("host", host_strength, corpus_rate)
    path_prior = shrink_rate("path", path_strength, host_prior)
    log_likelihood_ratio = F.col("log_odds") - model.base_log_odds
    posterior = _sigmoid(log_likelihood_ratio + F.log(path_prior / (1 - path_prior)))
    return join_salted(
        scored.drop("host"), site_stats, "path", "path_docs", F.col("luck")
    ).select(
        "row",
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        posterior.alias("quality_score"),
        (posterior >= threshold).alias("kept"),
    )


def _estimate_priors(site_stats: DataFrame) -> _Priors:
    """Estimate the priors by the method of moments.

    A nested ANOVA decomposes the score variance into three components: between hosts, between
    paths within a host, and between documents within a path. A prior's strength is the ratio of
    the variance below its level to the variance at that level.
    """
    doc_count = F.col("path_docs").cast("double")
    score_sum = F.col("path_good")
    terms = {
        "docs": doc_count,
        "paths": F.lit(1),
        "hosts": 1 / F.col("paths"),
        "good": score_sum,
        "squares": F.col("squares"),
        "path_squares": score_sum * score_sum / doc_count,
        "host_squares": score_sum * F.col("host_good") / F.col("host_docs"),
        "path_sizes_in_host": doc_count * doc_count / F.col("host_docs"),
        "path_sizes": doc_count * doc_count,
        "host_sizes": doc_count * F.col("host_docs"),
    }
    totals = site_stats.select(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).first()
    if totals.docs is None:
        return _Priors()

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0) / weight if weight > 0.5 else 0.0

    def estimate_strength(within_var: float, between_var: float) -> float:
        return float(
            np.clip(
                within_var / between_var if between_var else np.inf, *_STRENGTH_RANGE
            )
        )

    num_hosts = round(totals.hosts)
    doc_var = estimate_variance(
        totals.squares - totals.path_squares, totals.docs - totals.paths
    )
    path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - num_hosts) * doc_var,
        totals.docs - totals.path_sizes_in_host,
    )
    path_term = (totals.path_sizes_in_host - totals.path_sizes / totals.docs) * path_var
    host_var = estimate_variance(
        totals.host_squares
        - totals.good**2 / totals.docs
        - (num_hosts - 1) * doc_var
        - path_term,
        totals.docs - totals.host_sizes / totals.docs,
    )
    rate = totals.good / totals.docs
    sharpness = (totals.squares / totals.docs - rate**2) / max(
        rate * (1 - rate), _PRIOR_RANGE[0]
    )
    strengths = estimate_strength(doc_var + path_var, host_var), estimate_strength(
        doc_var, path_var
    )
    return _Priors(rate, *strengths, max(sharpness, _MIN_SHARPNESS))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
