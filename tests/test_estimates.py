"""Tests that sketches, samples and clusterings stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from poolspeed import Output
from poolspeed.operators.cohorts import assign_rep_lines
from poolspeed.operators.loans import sample_loans
from poolspeed.plans import actuals, inputs, portfolio
from tests.support.compare import assert_results_equal, query_exact_rows, query_rows


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


def test_speed_quantiles_are_within_rank_error(spark, data_dir):
    estimates = (
        actuals.speed_quantiles(spark, data_dir).orderBy("servicer_id").collect()
    )
    for row, exact in zip(estimates, query_exact_rows(data_dir, "speeds"), strict=True):
        assert (row.servicer_id, row.n_reports) == (
            exact["servicer_id"],
            len(exact["speeds"]),
        )
        for percentile in (50, 90, 99):
            assert_near_rank(
                row[f"p{percentile}"], exact["speeds"], percentile / 100, 0.002
            )


def test_rate_bands_are_within_rank_error(spark, data_dir):
    estimates = inputs.rate_path_bands(spark, data_dir).orderBy("t").collect()
    for row, exact in zip(estimates, query_exact_rows(data_dir, "rates"), strict=True):
        rates = exact["rates"]
        assert row[:3] == pytest.approx((exact["t"], len(rates), np.mean(rates)))
        for percentile in (5, 50, 95):
            assert_near_rank(row[f"p{percentile:02d}"], rates, percentile / 100, 0.005)


def test_distinct_pool_counts_are_within_relative_error(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in actuals.fast_pool_counts(spark, data_dir).collect()
    }
    for exact in query_exact_rows(data_dir, "pool_counts"):
        servicer_id, year, n_reports, *n_distinct = exact.values()
        estimate = estimates.pop((servicer_id, year))
        assert estimate[0] == n_reports
        assert estimate[1:] == pytest.approx(n_distinct, rel=0.04)
    assert not estimates


def test_rep_line_count_is_configurable(table):
    assert assign_rep_lines(table("pools"), 7).select("line_id").distinct().count() == 7


def test_loan_sample_is_independent_of_partitioning(table):
    sample_df = sample_loans(table("loans"), 100)
    assert 30 < sample_df.count() <= 100
    assert_results_equal(sample_df, sample_loans(table("loans").repartition(7), 100))


def test_pool_clusters_are_compact_and_converged(spark, data_dir, output):
    query = """SELECT pool_id, least(age, 30), wac, least(original_term - age, 360)
        FROM live_pools ORDER BY pool_id"""
    features = pd.DataFrame(query_rows(data_dir, query)).set_index("pool_id")
    standardized = (features - features.mean()) / features.std(ddof=0)
    assignments = portfolio.pool_clusters(spark, data_dir, output).toPandas()
    assignments = assignments.set_index("pool_id").sort_index()
    assert assignments.index.equals(standardized.index)
    assert assignments.cluster_no.between(0, 15).all()

    centroids = standardized.groupby(assignments.cluster_no).mean()
    assigned_distances = np.linalg.norm(
        standardized - centroids.loc[assignments.cluster_no].to_numpy(), axis=1
    )
    min_distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances**2).sum() <= 0.12 * standardized.size
    assert (assigned_distances <= min_distances + 1e-12).mean() >= 0.95
    cluster_sizes = (
        Output(spark, output).read("clusters").select("cluster_no", "n_pools").collect()
    )
    assert dict(cluster_sizes) == assignments.cluster_no.value_counts().to_dict()
