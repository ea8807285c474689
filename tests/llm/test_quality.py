import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolspeed.llm import queries
from poolspeed.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_text_model,
    url_host,
    url_section,
)
from tests.llm.samples import make_random_text

LABELS_SCHEMA = "doc_id bigint, quality int"
SITE_COLUMNS = queries.SITE_COLUMNS


class StubLogOddsModel:
    """Stub text model that parses each text as its log-odds score."""

    base_log_odds = 0.0

    def log_odds(self, text):
        return F.col(text).cast("double")


def classify_rows(spark, rows):
    records = [
        (host, path, str(log_odds), bool(label)) for host, path, log_odds, label in rows
    ]
    documents = spark.createDataFrame(
        records, "host string, path string, text string, good boolean"
    )
    return classify_quality(documents, StubLogOddsModel()).toPandas()


def test_held_out_accuracy(spark, larger_dir):
    documents, labels = (
        queries.read_corpus_table(spark, larger_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_text_model(documents, labels.where("doc_id % 2 = 0"))
    scored_df = classify_quality(documents, model, **SITE_COLUMNS).join(
        labels, "doc_id"
    )
    rates_df = (
        scored_df.where("doc_id % 2 = 1")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(rates_df.collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_site_priors_reduce_error_of_noisy_text_scores(spark):
    rng, rows = np.random.default_rng(4), []
    for host in range(60):
        host_rate = rng.beta(2, 2)
        for path in range(4):
            labels = rng.random(25) < rng.beta(6 * host_rate, 6 * (1 - host_rate))
            rows += [
                (f"h{host}", f"p{path}", rng.normal(4 * label - 2, 2), label)
                for label in labels
            ]
    scores = classify_rows(spark, rows)
    text_errors = (scores.text_score - scores.good) ** 2
    pooled_errors = (scores.quality_score - scores.good) ** 2
    assert pooled_errors.mean() < 0.85 * text_errors.mean()


def test_prior_strengths_are_learned_from_the_corpus(spark):
    rng = np.random.default_rng(5)

    def estimate_prior_after_ten_positives(strength):
        rows = [("probe", "", 30, True)] * 11
        for host in range(300):
            labels = rng.random(30) < rng.beta(strength / 2, strength / 2)
            rows += [(f"h{host}", "", 60 * label - 30, label) for label in labels]
        scores = classify_rows(spark, rows)
        return scores.host_prior[scores.host == "probe"].mean()

    for strength in (4, 30, 1e5):
        expected = (10 + strength / 2) / (10 + strength)
        assert estimate_prior_after_ten_positives(strength) == pytest.approx(
            expected, abs=0.04
        )


def test_sparse_sites_shrink_toward_parent_prior(spark):
    rows = [
        (f"h{n}", path, 9 if n % 4 else -9, n % 4)
        for n in range(20)
        for path in "pq" * 15
    ]
    rows += [
        ("lone", "p", -9, False),
        ("h0", "new", 1, True),
        *[("pair", "p", -9, False)] * 2,
    ]
    scores = classify_rows(spark, rows)
    by_site = scores.drop_duplicates(["host", "path"]).set_index(["host", "path"])
    global_mean = scores.text_score.mean()
    assert by_site.path_prior["lone", "p"] == pytest.approx(global_mean)
    assert by_site.host_prior["h0", "p"] < by_site.host_prior["pair", "p"] < global_mean
    assert by_site.path_prior["h0", "new"] == pytest.approx(
        prior := by_site.host_prior["h0", "new"]
    )
    odds = math.e * prior / (1 - prior)
    assert by_site.quality_score["h0", "new"] == pytest.approx(odds / (1 + odds))
    assert not by_site.kept["h0", "new"]


def test_edge_case_rows_labels_and_column_conflicts(spark, odd):
    label_rows = [
        (13, 1),
        (13, 1),
        (12, 0),
        (11, 0),
        (3, 1),
        (0, None),
        (None, 1),
        (99, 0),
    ]
    documents = odd.withColumns(
        {name: F.lit("mine") for name in ("kept", "host", "good")}
    )
    model = fit_text_model(documents, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    rows = classify_quality(documents, model, **SITE_COLUMNS).collect()
    assert Counter(row[:4] for row in rows) == Counter(odd.collect())
    assert all(0 <= row.quality_score <= 1 and row.host == "mine" for row in rows)
    predictions = {row.doc_id: row.kept for row in rows}
    assert (predictions[13], predictions[12], predictions[11]) == (True, False, False)
    filtered_df = drop_low_quality(documents, model, **SITE_COLUMNS)
    assert (filtered_df.columns, filtered_df.count()) == (
        documents.columns,
        sum(row.kept for row in rows),
    )


@pytest.mark.parametrize("labelled", [[], [(0, 1), (1, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, documents_of, labelled):
    documents = documents_of([make_random_text(seed, 60) for seed in range(9)])
    model = fit_text_model(documents, spark.createDataFrame(labelled, LABELS_SCHEMA))
    assert drop_low_quality(documents, model, F.lit(None), F.lit(None)).count() == 9


def test_filter_evaluates_scoring_udf_once(spark, documents_of, plan_of):
    documents = documents_of([make_random_text(seed, 9) for seed in range(5)])
    model = fit_text_model(
        documents, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    plan = plan_of(drop_low_quality(documents, model, F.lit("host"), F.lit("path")))
    assert plan.count("ArrowEvalPython") == 1


def test_empty_input(spark, no_documents):
    model = fit_text_model(no_documents, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert classify_quality(no_documents, model, **SITE_COLUMNS).collect() == []


def test_training_sample_is_capped_at_max_examples(spark, documents_of):
    documents = documents_of([make_random_text(seed, 9) for seed in range(40)])
    labels = documents.withColumn("quality", F.lit(1))
    model = fit_text_model(documents, labels, max_examples=7)
    assert model.base_log_odds == pytest.approx(math.log(7.5 / 0.5))


def test_extracts_host_and_section_from_urls(spark):
    urls = [
        ["https://Example.com:8/news/a/b?c"],
        ["http://example.org/top"],
        ["no url"],
        [None],
    ]
    parsed_df = spark.createDataFrame(urls, "url string").select(
        url_host("url"), url_section("url")
    )
    assert (
        parsed_df.collect()
        == [("example.com", "news"), ("example.org", "")] + [(None, None)] * 2
    )


def test_query_scores_every_document(spark, sample_dir):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert (
        len(rows) == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
    assert 0.7 < np.mean([row.kept for row in rows]) < 0.95
