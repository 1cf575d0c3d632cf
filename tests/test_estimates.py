"""Tests for the error bounds and invariants of jobs with approximate or non-unique results."""

import numpy as np
import pytest

from kinscope.operators import segments
from kinscope.operators.preprocessing import assemble_features, fit_feature_stats
from kinscope.operators.shards import ShardedVectors
from kinscope.plans import audits, audits_sql, embeddings, profiles
from kinscope.plans.book import SavedArtifacts
from kinscope.schemas import FEATURE_TABLE, to_ddl
from tests.support import make_df, run_sql, collect_sorted_rows, normalize_vectors


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(audits.active_accounts_approx(spark, data_dir))
    exact = collect_sorted_rows(run_sql(audits_sql.ACTIVE_ACCOUNTS, data_dir))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    table = run_sql("FROM saved_profiles", data_dir)
    actual = collect_sorted_rows(profiles.feature_quantiles_approx(spark, data_dir))
    assert len(actual) == 50
    for column, percentile, count, value in actual:
        values = table[column].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == value) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= count / 1_000 + 1


def compute_best_kmeans_cost(points):
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 8, replace=False
        )
        for _ in range(60):
            labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(
                axis=1
            )
            cost = ((points - centroids[labels]) ** 2).sum()
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(cost)
    return min(costs)


def test_segments_are_converged_compact_and_numbered_by_first_account(spark, data_dir):
    account_ids, vectors = zip(
        *collect_sorted_rows(SavedArtifacts(spark, data_dir).embeddings)
    )
    actual = collect_sorted_rows(embeddings.account_segments(spark, data_dir))
    ids, labels, distances = map(np.array, zip(*actual))
    assert tuple(ids) == account_ids and list(dict.fromkeys(labels)) == list(range(8))
    points = normalize_vectors(np.array(vectors))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(8)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(ids)), labels], abs=1e-9
    )
    assert (distance_matrix.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 1.25 * compute_best_kmeans_cost(points)


@pytest.mark.parametrize("kinds", [0, 3, 8])
def test_rare_vectors_get_own_segments_despite_many_duplicates(spark, kinds):
    labels = [*range(kinds), *[0] * 20_000 * bool(kinds)]
    rows = enumerate(np.eye(8)[labels].tolist())
    embeddings_df = make_df(spark, "account_id bigint, embedding array<double>", rows)
    segments_df = segments.segment_accounts(embeddings_df.repartition(3), width=8)
    assert collect_sorted_rows(segments_df) == [
        (n, label, 0.0) for n, label in enumerate(labels)
    ]


def test_outliers_get_own_segments_despite_dense_cluster(spark):
    dense_cluster = np.eye(8)[0] + np.random.default_rng(0).normal(
        scale=3e-3, size=(30_000, 8)
    )
    rows = enumerate(np.vstack([np.eye(8)[1:5], dense_cluster]).tolist())
    embeddings_df = make_df(spark, "account_id bigint, embedding array<double>", rows)
    actual = collect_sorted_rows(segments.segment_accounts(embeddings_df, width=8))
    assert actual[:4] == [(n, n, 0.0) for n in range(4)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_eight_directions_yield_eight_segments_regardless_of_magnitude(
    spark, partitions
):
    rng = np.random.default_rng(partitions)
    labels = rng.permutation([0] * 39_734 + [7] * 260 + [1, 2, 3, 4, 5, 6])
    vectors = np.vstack([np.eye(8)[:7], -np.eye(1, 8)])[labels] * rng.uniform(
        1, 9, (40_000, 1)
    )
    embeddings_df = make_df(
        spark, "account_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    actual = collect_sorted_rows(
        segments.segment_accounts(embeddings_df.repartition(partitions), width=8)
    )
    label_order = list(dict.fromkeys(labels))
    assert actual == [
        (n, label_order.index(label), 0.0) for n, label in enumerate(labels)
    ]


def test_empty_segment_is_reseeded_and_non_convergence_raises(spark, monkeypatch):
    rows = [(n, [*vector, 1.0]) for n, vector in enumerate(np.eye(2).tolist())]
    shards = ShardedVectors(
        make_df(spark, "account_id bigint, vector array<double>", rows), "account_id", 3
    )
    initial_centroids = np.array([[[0.5, 0.5], [-9.0, -9.0]]])
    assert sorted(
        segments._run_lloyd_iterations(shards, initial_centroids)[1].tolist()
    ) == [[0, 1], [1, 0]]
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        segments._run_lloyd_iterations(shards, initial_centroids)


def test_constant_and_empty_columns_encode_as_zero(spark):
    rows = [(n, None, None, "", 3, 0.1 if n % 4 else None) for n in range(1_000)]
    features_df = make_df(spark, to_ddl(FEATURE_TABLE), rows)
    assert collect_sorted_rows(assemble_features(features_df, []).distinct()) == [
        ([1.0, -1.0] + [0.0] * 12,)
    ]
    assert fit_feature_stats(features_df.limit(0))["wallet_amount"].scale == 1
