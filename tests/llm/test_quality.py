"""Test robust covariance against exhaustive search, and quality filters on injected outliers."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.llm.quality import drop_low_quality, evaluate_quality
from claimsift.llm.robust_covariance import (
    chi_square_quantile,
    fit_block,
    fit_groups,
    mahalanobis_distance,
    reweight_estimate,
)
from tests.comparing import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose, make_words

TINY_RIDGE = 1e-12 * np.eye(2)


def make_points_with_outliers(count, centre, seed):
    """Generate correlated points around ``centre``, with 35% in a tight, distant outlier cluster."""
    rng = np.random.default_rng(seed)
    points = centre + rng.normal(size=(count, 2)) @ np.array([[2, 1], [0, 0.5]])
    num_outliers = int(0.35 * count)
    points[:num_outliers] = (
        centre + np.array([-8, 12]) + rng.normal(size=(num_outliers, 2))
    )
    return points


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(6, 0.975) == pytest.approx(14.4494, abs=1e-4)


@pytest.mark.parametrize("seed", range(5))
def test_fit_block_finds_minimum_covariance_determinant_subset(seed):
    points = make_points_with_outliers(12, np.zeros(2), seed)
    subsets = [points[list(indices)] for indices in combinations(range(12), 7)]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    assert fit_block(points, TINY_RIDGE).centre == pytest.approx(
        best_subset.mean(axis=0)
    )


def test_multi_block_estimate_matches_single_block_fit(spark):
    groups = {
        1: make_points_with_outliers(6000, np.array([5, -3]), 1),
        2: make_points_with_outliers(300, np.zeros(2), 2),
    }
    rows = [
        (group, vector.tolist())
        for group, points in groups.items()
        for vector in points
    ]
    vectors_df = create_literal_df(spark, rows, "group long, vector array<double>")
    estimates_df = fit_groups(vectors_df, [1e-6, 1e-6], block_size=500)
    scored = vectors_df.join(estimates_df, "group").select(
        "group", "vector", mahalanobis_distance(2)
    )
    scored = collect_rows(scored)
    for group, points in groups.items():
        group_vectors, distances = zip(*(row[1:] for row in scored if row[0] == group))
        reference = reweight_estimate(points, fit_block(points, TINY_RIDGE), TINY_RIDGE)
        expected = np.sqrt(reference.squared_distances(np.array(group_vectors)))
        assert np.array(distances) == pytest.approx(expected, rel=0.03, abs=0.03)
        assert np.mean(np.array(distances) > 5) == pytest.approx(0.35, abs=0.001)


@pytest.mark.usefixtures("either_route")
def test_per_source_baseline_is_robust_to_duplicated_outliers(spark):
    def make_table_text(seed):
        return " | ".join(make_words(40, seed))

    rows = [(i, make_prose(100 + i, i)) for i in range(60)]
    rows += [(100 + i, make_table_text("copied")) for i in range(200)]
    rows += [
        (300, make_prose(200, "loud").upper()),
        (301, make_prose(200, "noisy").replace(" ", "### ")),
    ]
    rows += [(1000 + i, make_table_text(i)) for i in range(40)] + [
        (1100, make_prose(200, "stray"))
    ]
    docs = documents(spark, rows).withColumn(
        "source", F.expr("if(doc_id < 1000, 'news', 'tables')")
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_rows(filtered_df, "doc_id")) == [
        (doc_id,) for doc_id in [*range(60), *range(1000, 1040)]
    ]


def test_base_rule_thresholds_and_edge_cases(spark):
    def make_repetitive_text(num_filler_words):
        return " ".join(
            make_words(25, "twice")
            + make_words(num_filler_words, "once")
            + make_words(25, "twice")
        )

    rows = [
        (1, make_prose(49, 1)),
        (2, make_prose(50, 2)),
        (3, make_repetitive_text(50)),
        (4, make_repetitive_text(49)),
    ]
    rows += [
        (doc_id, make_prose(90, doc_id)) for doc_id in range(10, 30)
    ] + make_edge_case_rows()
    docs = documents(spark, rows).withColumn(
        "lang", F.expr("if(doc_id = 2, NULL, 'en')")
    )
    results = collect_rows(
        evaluate_quality(docs), "doc_id", "base_failed", "kept", "distance"
    )
    flags_by_id = {
        doc_id: (base_failed, is_kept) for doc_id, base_failed, is_kept, _ in results
    }
    assert len(results) == len(rows)
    assert all(
        (distance is None) == base_failed for _, base_failed, _, distance in results
    )
    assert {flags_by_id[doc_id] for doc_id in (1, 4, 9001, 9002, 9003, 9006)} == {
        (True, False)
    }
    assert {flags_by_id[doc_id] for doc_id in (2, 9005, 9007, 9008)} == {(False, True)}
    assert not flags_by_id[3][0]
