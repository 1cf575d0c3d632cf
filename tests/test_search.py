"""Compare every nearest-neighbor search strategy with brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.functions import pivots as geometry
from kinscope.functions.matching import find_top_matches
from kinscope.functions.pivots import (
    fit_pivots,
    might_reach,
    nearest_pivots,
    find_candidate_cells,
)
from kinscope.operators import cells, search
from kinscope.operators.refresh import LIST_KEYS, refresh_neighbors
from kinscope.operators.search import ApproximateSearch, ExactSearch
from kinscope.plans import lookalikes
from kinscope.plans.book import SavedArtifacts
from kinscope.sources.saved import UpsertTable
from tests.support import (
    brute_force_top_k,
    fail,
    make_df,
    read_rows,
    collect_sorted_rows,
    normalize_vectors,
)

VECTOR_DIM = 6


def embeddings(spark, vectors):
    rows = (
        (account_id, list(map(float, vector))) for account_id, vector in vectors.items()
    )
    return make_df(spark, "account_id bigint, embedding array<double>", rows)


def listed(neighbors_df):
    return collect_sorted_rows(neighbors_df.select("query_id", "rank", "account_id"))


def make_adversarial_vectors(seed):
    """Generate vectors with clusters, outliers and near or exact ties; a third are identical."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(5, VECTOR_DIM))
    parts = [
        centroids[rng.integers(5, size=350)]
        + rng.normal(scale=0.2, size=(350, VECTOR_DIM)),
        rng.normal(size=(100, VECTOR_DIM)),
        np.tile(centroids[0], (300, 1)),
        centroids[1] * rng.uniform(0.5, 9, (50, 1))
        + rng.normal(scale=1e-7, size=(50, VECTOR_DIM)),
        rng.choice([-1.0, 1.0], (100, VECTOR_DIM)),
    ]
    return dict(zip((rng.permutation(900) - 100).tolist(), np.concatenate(parts)))


@pytest.fixture(
    params=["broadcast candidates", "broadcast queries", "cells", "split cells"]
)
def every_route(request, monkeypatch):
    """Lower the size thresholds so that small tables exercise each search strategy."""
    if request.param != "broadcast candidates":
        monkeypatch.setattr(search, "BROADCAST_CANDIDATE_VALUES", -1)
    if request.param.endswith("cells"):
        monkeypatch.setattr(search, "BROADCAST_QUERY_VALUES", -1)
        monkeypatch.setattr(cells, "MIN_CELL_ROWS", 20)
        monkeypatch.setattr(cells, "CELL_GROWTH", 1)
        monkeypatch.setattr(cells, "EXACT_CELL_FACTOR", 2)
        monkeypatch.setattr(cells, "LEAF_QUERIES", 10)
        monkeypatch.setattr(geometry, "LEAF_ROWS", 8)
    if request.param == "split cells":
        monkeypatch.setattr(cells, "BLOCK_MEMBERS", 8)
        monkeypatch.setattr(cells, "STRIPE_QUERIES", 150)


def test_all_accounts_search_matches_brute_force(spark, every_route):
    vectors = make_adversarial_vectors(1)
    neighbors_df = ExactSearch(
        embeddings(spark, vectors), width=VECTOR_DIM
    ).lookalikes()
    assert listed(neighbors_df) == brute_force_top_k(vectors, vectors)


def test_external_queries_match_brute_force_and_exclude_self_matches(
    spark, every_route
):
    candidates = make_adversarial_vectors(1)
    queries = make_adversarial_vectors(2)
    exact_search = ExactSearch(embeddings(spark, candidates), k=1, width=VECTOR_DIM)
    neighbors_df = exact_search.lookalikes(embeddings(spark, queries))
    assert listed(neighbors_df) == brute_force_top_k(candidates, queries, k=1)


def test_search_by_id_matches_brute_force(spark, every_route):
    vectors = make_adversarial_vectors(1)
    query_ids = [3, 4, 4, 500, 10_000]
    neighbors_df = search.search_by_id(
        embeddings(spark, vectors), query_ids, width=VECTOR_DIM
    )
    assert listed(neighbors_df) == brute_force_top_k(
        vectors, {n: vectors[n] for n in (3, 4, 500)}
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, every_route, count):
    vectors = dict(list(make_adversarial_vectors(3).items())[:count])
    neighbors_df = ExactSearch(
        embeddings(spark, vectors), width=VECTOR_DIM
    ).lookalikes()
    assert listed(neighbors_df) == (
        brute_force_top_k(vectors, vectors) if count else []
    )


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.integers(0, 2**32), st.integers(1, 20_000), st.integers(1, 40), st.integers(1, 4)
)
def test_find_top_matches_agrees_with_stable_sort(seed, num_candidates, k, dim):
    rng = np.random.default_rng(seed)
    candidates, queries = (
        normalize_vectors(rng.integers(-3, 3, (n, dim)) + 0.5)
        for n in (num_candidates, 9)
    )
    expected = np.argsort(-(queries @ candidates.T).round(9), kind="stable")[:, :k]
    assert (find_top_matches(queries, candidates, k)[0] == expected).all()


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(2, 32),
    st.sampled_from([1e-8, 1e-5, 1e-2, 1, 100]),
)
def test_bounds_never_prune_vectors_meeting_similarity_threshold(
    seed, dim, noise_scale
):
    rng = np.random.default_rng(seed)
    points = normalize_vectors(1 + rng.normal(scale=noise_scale, size=(320, dim)))
    queries, members = points[:20], points[20:]
    pivots = fit_pivots(members, 12, 1)
    member_cells = nearest_pivots(members, pivots)[:, 0]
    radii = np.zeros(len(pivots))
    np.maximum.at(
        radii,
        member_cells,
        np.arccos((members * pivots[member_cells]).sum(axis=1).clip(-1, 1)),
    )
    for query in queries[:, None]:
        cosines = members @ query[0]
        query_cell = nearest_pivots(query, pivots)[0, 0]
        threshold = np.sort(cosines)[[-rng.choice([1, 5, 250])]]
        required_cells = set(member_cells[cosines.round(9) >= threshold.round(9)])
        assert required_cells <= {
            query_cell,
            *find_candidate_cells(query, threshold, query_cell[None], pivots, radii)[1],
        }
        assert all(
            might_reach(query, threshold, members[member_cells == cell])[0]
            for cell in required_cells
        )


@pytest.mark.parametrize("leaf_rows", [3, 40])
def test_leaf_search_preserves_matches_and_prunes_most_pairs(monkeypatch, leaf_rows):
    pair_counts = []

    def might_reach_spy(queries, thresholds, members):
        pair_counts.append(len(queries) * len(members))
        return might_reach(queries, thresholds, members)

    monkeypatch.setattr(geometry, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(geometry, "might_reach", might_reach_spy)
    points = normalize_vectors(np.array(list(make_adversarial_vectors(7).values())))
    indices, _ = geometry.find_top_matches_by_leaf(
        points, np.full(len(points), -1.0), points, 6
    )
    assert (indices == find_top_matches(points, points, 6)[0]).all()
    assert sum(pair_counts) < 0.4 * len(points) ** 2


def test_batched_query_routing_preserves_matches(monkeypatch):
    monkeypatch.setattr(geometry, "LEAF_ROWS", 20)
    monkeypatch.setattr(geometry, "ROUTED_QUERIES", 70)
    points = normalize_vectors(np.array(list(make_adversarial_vectors(7).values())))
    indices, _ = geometry.find_top_matches_by_leaf(
        points, np.full(len(points), -1.0), points, 6
    )
    assert (indices == find_top_matches(points, points, 6)[0]).all()


def test_hot_cell_shuffle_replication_is_bounded(spark):
    members_df = spark.range(60_000).selectExpr(
        "id account_id", "array(1D) embedding", "0 cell"
    )
    cell_metadata = pa.table(
        {"cell": [0], "pivot": [[1.0]], "size": [60_000], "radius": [0.0]}
    )
    routes_df = spark.range(400_000).selectExpr(
        "id list_id", "id query_id", "array(1D) embedding", "array(0) cells"
    )

    def count_rows(_tile, queries, block):
        return pa.table({"queries": [len(queries)], "members": [len(block)]})

    index = cells.CellIndex(members_df, cell_metadata, 5)
    tile_counts_df = index._join_tiles(
        routes_df, count_rows, "queries bigint, members bigint"
    )
    assert tuple(tile_counts_df.groupBy().sum().first()) == (400_000, 120_000)


def test_pivots_are_normalized_centroids_of_all_members(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 1_500)
    noise = np.random.default_rng(8).normal(0, 0.05, (2, 1_500, VECTOR_DIM))
    clusters = normalize_vectors(np.eye(VECTOR_DIM)[:2, None] + noise)
    embeddings_df = embeddings(spark, dict(enumerate(np.concatenate(clusters))))
    pivots = cells.CellIndex.build(embeddings_df, VECTOR_DIM, 5, exact=False).pivots
    assert pivots[pivots[:, 1].argsort()] == pytest.approx(
        normalize_vectors(clusters.sum(axis=1)), abs=1e-6
    )


@pytest.mark.parametrize("every", [17, 2], ids=["few changes", "many changes"])
def test_refresh_neighbors_matches_full_recompute(spark, tmp_path, every):
    before = make_adversarial_vectors(4)
    replacements = make_adversarial_vectors(5)
    updates = {n: replacements[n] for n in range(-100, 800, every)}
    updates |= {1_000 + n: replacements[n] for n in range(30)}
    deleted_ids = range(-99, 800, 23)
    after = {
        n: vector for n, vector in (before | updates).items() if n not in deleted_ids
    }
    store = UpsertTable(spark, f"{tmp_path}/store", ["account_id"], compact_every=2)
    neighbors_table = UpsertTable(spark, f"{tmp_path}/lists", LIST_KEYS)
    store.upsert(embeddings(spark, before))
    refresh_neighbors(neighbors_table, store, width=VECTOR_DIM)

    # Write twice between refreshes; the second write compacts the store.
    store.upsert(embeddings(spark, updates))
    store.upsert(
        embeddings(spark, {}),
        deleted=make_df(spark, "account_id bigint", zip(deleted_ids)),
    )
    for _ in range(2):
        refresh_neighbors(neighbors_table, store, width=VECTOR_DIM)
        assert listed(neighbors_table.load()) == brute_force_top_k(after, after)
        assert len(neighbors_table.versions()) == 2


def assert_high_recall(neighbors, vectors, query_ids):
    """Assert five correctly scored neighbors per query and recall@5 >= 0.9 (ties count as hits)."""
    index_by_id = {account_id: index for index, account_id in enumerate(vectors)}
    matrix = normalize_vectors(np.array(list(vectors.values()), float))
    neighbors, hits = collect_sorted_rows(neighbors), 0
    assert [row[:2] for row in neighbors] == [
        (n, rank) for n in sorted(query_ids) for rank in range(1, 6)
    ]
    for start in range(0, len(neighbors), 5):
        (query_id, *_), _, account_ids, scores = zip(*neighbors[start : start + 5])
        cosines = matrix @ matrix[index_by_id[query_id]]
        exact_scores = cosines[[index_by_id[account_id] for account_id in account_ids]]
        assert len({query_id, *account_ids}) == 6 and (np.diff(scores) < 1e-9).all()
        assert np.abs(exact_scores - scores).max() < 0.51e-4
        hits += (exact_scores >= np.partition(cosines, -6)[-6] - 1e-6).sum()
    assert hits >= 0.9 * len(neighbors)


def test_approximate_search_has_high_recall_on_all_accounts(spark, large_dir):
    vectors = dict(SavedArtifacts(spark, large_dir).embeddings.collect())
    assert_high_recall(
        lookalikes.lookalikes_all_approx(spark, large_dir), vectors, vectors
    )


def test_approximate_search_has_high_recall_on_unclustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 50)
    monkeypatch.setattr(cells, "CELL_GROWTH", 1)
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(2_000, 32))))
    embeddings_df = embeddings(spark, vectors)
    neighbors_df = ApproximateSearch.build(embeddings_df).lookalikes(embeddings_df)
    assert_high_recall(neighbors_df, vectors, vectors)
    subset_df = ApproximateSearch.build(embeddings_df.repartition(3)).lookalikes(
        embeddings_df.filter("account_id < 9")
    )
    assert listed(subset_df) == listed(neighbors_df.filter("query_id < 9"))


def test_saved_index_is_reused_without_rebuilding(
    spark, large_dir, tmp_path, monkeypatch
):
    vectors = dict(SavedArtifacts(spark, large_dir).embeddings.collect())
    query_ids = {
        account_id for _, account_id in read_rows(large_dir, "lookalike_requests")
    } & set(vectors)
    first_run_df = lookalikes.recommend_batch_approx(spark, large_dir, str(tmp_path))
    assert_high_recall(first_run_df, vectors, query_ids)
    monkeypatch.setattr(ApproximateSearch, "build", fail)
    second_run_df = lookalikes.recommend_batch_approx(spark, large_dir, str(tmp_path))
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(first_run_df)
