"""Compare skewed joins, root resolution, global ranks and connected components with brute force."""

import random

import pytest

from kinscope.operators import graph, hierarchy, joins
from kinscope.operators.ranking import order_by_score_desc, rank_all
from kinscope.plans import (
    audits,
    audits_sql,
    families,
    families_sql,
    features,
    features_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def keys_get_hot_early(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_matches_regular_join(spark, keys_get_hot_early, how):
    keys = [1] * 9 + [2] * 8 + [None] * 7 + [3] * 3 + [4] * 2 + [5, 6]
    fact_df = make_df(
        spark, "detail int, key int", ((n % 3, key) for n, key in enumerate(keys))
    )
    dim_df = make_df(
        spark, "key int, name string", zip([1, 3, 4, 5, 7, None], "abcdef")
    )
    assert joins.find_hot_keys(fact_df, "key") == [1, 2, None]
    assert_same_rows(
        joins.join_many_to_one(fact_df, dim_df, "key", how),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (features.account_features, features_sql.ACCOUNT_FEATURES),
        (families.sibling_login_recency, families_sql.SIBLING_LOGIN_RECENCY),
        (audits.source_validation, audits_sql.SOURCE_VALIDATION),
    ],
    ids=["wallets", "siblings", "unknown accounts"],
)
def test_jobs_match_sql_with_hot_keys(spark, awkward_dir, keys_get_hot_early, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_resolve_roots_matches_naive_traversal_at_any_depth(spark, monkeypatch):
    monkeypatch.setattr(hierarchy, "PRUNE_ROWS", 0)
    rng = random.Random(3)
    parents = {n: rng.choice([0, None, 9_999, *range(1, 60)]) for n in range(1, 200)}
    parents |= dict.fromkeys(range(3_000, 9_000), 0)
    parents |= {n: n - 1 for n in range(1_001, 1_300)} | {1_000: 0}
    parents |= {n: 2_000 + (n + 1) % 16 for n in range(2_000, 2_040)}

    def find_root(start_id):
        current_id = start_id
        for depth in range(len(parents)):
            if parents[current_id] == 0:
                return start_id, "rooted", current_id, depth
            if parents[current_id] not in parents:
                return (
                    start_id,
                    "missing_parent" if parents[current_id] else "null_parent",
                    None,
                    None,
                )
            current_id = parents[current_id]
        return start_id, "cycle", None, None

    accounts_df = make_df(spark, "account_id bigint, parent_id bigint", parents.items())
    assert collect_sorted_rows(hierarchy.resolve_roots(accounts_df)) == sorted(
        map(find_root, parents)
    )


def test_ranks_are_consecutive_across_partitions_and_ties(spark):
    scores = {n: (n * 7 % 5) / 5 + n * 1e-14 for n in range(500)}
    scores_df = make_df(spark, "account_id bigint, cosine double", scores.items())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = rank_all(scores_df, order_by_score_desc())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted(scores, key=lambda n: (-round(scores[n], 9), n))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(ranked_df.select("rank", "account_id")) == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("remainder", [40, graph.REMAINDER_EDGES])
def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, monkeypatch, remainder
):
    monkeypatch.setattr(graph, "REMAINDER_EDGES", remainder)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(200)] + [(250, n) for n in range(251, 300)]
    edges += [tuple(sorted(rng.sample(range(300, 500), 2))) for _ in range(90)]
    components = {n: {n} for n in range(520)}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)

    accounts_df = spark.range(520).toDF("account_id")
    actual_df = graph.connected_components(
        accounts_df, make_df(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_rows(actual_df) == [
        (n, min(nodes), len(nodes)) for n, nodes in components.items()
    ]
