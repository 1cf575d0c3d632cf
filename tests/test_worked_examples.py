"""Tests for audits, statistics and evaluations on small tables with hand-computed results."""

from math import cos, radians, sin

import numpy as np
import pytest

from kinscope.operators import graph, preprocessing, refresh
from kinscope.plans import (
    audits,
    embeddings,
    evaluation,
    families,
    lookalikes,
    profiles,
)
from kinscope.schemas import FEATURE_TABLE, to_ddl
from kinscope.sources.saved import SnapshotTable
from tests.support import fail, make_df, collect_sorted_rows, write_rows, write_tables
from tests.test_feature_table import SOURCE_ROWS


def profile(account_id, **values):
    """Build a `saved_profiles` row, defaulting `company_size` to "1-25" and other features to 0."""
    fields = {"account_id": account_id, "company_size": "1-25", **values}
    return account_id, *(fields.get(name, 0) for name in FEATURE_TABLE)


def make_profile_line(account_id, **values):
    return account_id, ",".join(map(str, profile(account_id, **values)[1:]))


def make_vector_at_angle(degrees):
    return [cos(radians(degrees)), sin(radians(degrees)), *[0.0] * 30]


def make_status_model():
    """Build weights that embed (10, subscription_status), so closer statuses are more similar."""
    widths = (18, 128, 64, 32, 64, 128, 18)
    weights = [np.eye(out_dim, in_dim) for in_dim, out_dim in zip(widths, widths[1:])]
    biases = [np.zeros(width) for width in widths[1:]]
    weights[0][:], biases[0][0] = 0, 10
    weights[0][1, 8] = 1
    return [(n + 1, weights[n].tolist(), biases[n].tolist()) for n in range(6)]


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    wallets = [
        *SOURCE_ROWS["wallets"],
        *[(5, 2, "1", "0")] * 2,
        (6, 6, "7", "0"),
        (7, 77, "1", "0"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("book"), SOURCE_ROWS | {"wallets": wallets}
    )


@pytest.fixture(scope="module")
def fan_dir(tmp_path_factory):
    """Write seven accounts at increasing angular gaps: no top-5 list has 7, and 7's omits 1."""
    angles = dict(enumerate([0, 1, 3, 7, 15, 31, 160], start=1))
    amounts = {1: 10.0, 2: 20.0, 3: None, 4: 40.0, 5: float("nan"), 6: -6.0, 7: 70.0}
    tables = {
        "saved_embeddings": [
            (n, make_vector_at_angle(angle)) for n, angle in angles.items()
        ],
        "saved_profiles": [
            profile(
                n,
                is_premium=int(n < 3),
                subscription_status=status,
                wallet_amount=amounts[n],
            )
            for n, status in zip(angles, [0, 1, 2, 3, 4, 5, 90])
        ],
        "profile_lines": [
            make_profile_line(6, subscription_status=900),
            make_profile_line(8, subscription_status=6),
        ],
        "saved_weights": make_status_model(),
        "lookalike_requests": [(1, 2), (2, 2), (3, 99)],
    }
    return write_tables(tmp_path_factory.mktemp("fan"), tables)


def test_source_validation_counts_and_records_invalid_values(spark, book_dir, tmp_path):
    result_df = audits.source_validation(spark, book_dir, str(tmp_path))
    report = {name: counts for name, *counts in collect_sorted_rows(result_df)}
    assert len(report) == 17
    assert report["accounts.company_size"] == [10, 2, 1, 1]
    assert report["accounts.parent_id"] == [10, 1, 0, 1]
    assert report["wallets.wallet_amount"] == [8, 0, 0, 2]
    assert report["wallets.is_unlimited"] == [8, 1, 1, 0]
    assert report["kits.account_id"] == [5, 1, 0, 0]
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{tmp_path}/invalid_values").load()
    ) == [
        ("accounts.company_size", 7, "huge"),
        ("accounts.is_premium", 7, "x"),
        ("accounts.parent_id", 9, "99"),
        ("logins.last_login", 6, "2024-06-10 12:00:00"),
        ("subscriptions.subscription_amount", 3, "-3"),
        ("subscriptions.subscription_amount", 6, "abc"),
        ("wallets.account_id", 7, "77"),
        ("wallets.wallet_amount", 3, "-5"),
        ("wallets.wallet_amount", 4, "abc"),
    ]


def test_activity_rows_get_first_matching_attribution_category(spark, book_dir):
    attribution_df = audits.unattributed_activity(spark, book_dir)
    assert collect_sorted_rows(
        attribution_df.filter("source_table IN ('job_postings', 'kits', 'wallets')")
    ) == [
        ("job_postings", "child", 1, 1),
        ("job_postings", "detached", 1, 1),
        ("job_postings", "root", 2, 1),
        ("job_postings", "unverified", 1, 1),
        ("kits", "child", 2, 1),
        ("kits", "detached", 1, 1),
        ("kits", "no_id", 1, 0),
        ("kits", "root", 1, 1),
        ("wallets", "child", 3, 1),
        ("wallets", "root", 4, 3),
        ("wallets", "unknown", 1, 1),
    ]


def test_fanout_audit_reports_overcount_for_child_with_three_wallet_rows(
    spark, book_dir
):
    result_df = audits.wallet_fanout_audit(spark, book_dir)
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 2, 4, 0), (6, 2, 0, 0, 0, 0)]


def test_family_login_recency_includes_child_logins(spark, book_dir):
    result_df = families.family_login_recency(spark, book_dir)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 0, 1),
        (6, 0, 0, 0),
        (7, 4, 4, 0),
        (10, 4, 4, 0),
    ]


def test_deep_rollup_includes_grandchildren_and_excludes_unverified_accounts(
    spark, book_dir
):
    assert collect_sorted_rows(families.rollup_activity_deep(spark, book_dir)) == [
        (1, 4, 2, 3, 2, 2, 3, 4, 1),
        (6, 1, 0, 0, 1, 1, 0, 0, 2),
        (7, 1, 0, 0, 0, 0, 1, 0, 0),
        (10, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_lookalike_exposure(spark, fan_dir):
    assert collect_sorted_rows(evaluation.lookalike_exposure(spark, fan_dir)) == [
        (1, 5, 1, 5),
        (2, 6, 2, 5),
        *((n, 6, 1, 5) for n in (3, 4, 5, 6)),
        (7, 0, 0, 0),
    ]


def test_lookalike_agreement(spark, fan_dir):
    report = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            evaluation.lookalike_agreement(spark, fan_dir)
        )
    }
    # On is_premium, accounts 1 and 2 match one neighbor each, 3-6 match three, and 7 matches four.
    assert report["is_premium"] == pytest.approx([35, 18, 18 / 35, (4 + 25) / 49])
    assert report["subscription_status"] == pytest.approx([35, 0, 0, 1 / 7])
    assert report["company_size"] == [35, 35, 1, 1]


def test_lookalike_overlap(spark, fan_dir):
    # The model finds the same neighbors, but its angular gaps shrink where the saved ones grow.
    top1_matches = {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True}
    result_df = evaluation.lookalike_overlap(spark, fan_dir)
    assert collect_sorted_rows(result_df) == [
        (n, 5, is_same) for n, is_same in top1_matches.items()
    ]
    schema = "query_id bigint, rank int, account_id bigint"
    old_df, new_df = (
        make_df(spark, schema, [(1, 1, 2), (1, 2, neighbor_id)])
        for neighbor_id in (3, 4)
    )
    accounts_df = make_df(spark, "account_id bigint", [(1,), (9,)])
    assert collect_sorted_rows(graph.neighbor_overlap(accounts_df, old_df, new_df)) == [
        (1, 1, True),
        (9, 0, False),
    ]


def test_refresh_returns_same_new_entries_after_failure_at_any_step(
    spark, fan_dir, tmp_path, monkeypatch
):
    def run_refresh():
        return lookalikes.lookalike_lists_refresh(spark, fan_dir, str(tmp_path))

    for step in ("ExactSearch", "changed_rows"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(refresh, step, fail)
            run_refresh()
    # Account 6's embedding moves past account 7's. Account 8 replaces it and enters every list.
    new_entries = sorted(
        [(6, 7), *((n, 8) for n in range(1, 8)), *((8, n) for n in range(1, 6))]
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                run_refresh().filter("is_new").select("query_id", "account_id")
            )
            == new_entries
        )


def test_closed_account_purge_refills_affected_lists(spark, tmp_path):
    vectors = [(n, make_vector_at_angle(2**n)) for n in range(1, 8)]
    tables = {
        "saved_embeddings": vectors,
        "saved_profiles": map(profile, (1, 2, 4, 5, 6, 7)),
    }
    data_dir = write_tables(tmp_path, tables)
    for _ in range(2):
        lists_df = lookalikes.closed_account_purge(spark, data_dir, f"{tmp_path}/work")
        result_df = lists_df.filter("query_id IN (1, 3)").select(
            "rank", "account_id", "previous_rank"
        )
        assert collect_sorted_rows(result_df) == [
            (1, 2, 1),
            (2, 4, 3),
            (3, 5, 4),
            (4, 6, 5),
            (5, 7, None),
        ]


def test_drift_is_scaled_by_saved_stddev_and_null_for_constant_features(
    spark, tmp_path
):
    rows = [
        profile(n, is_unlimited=1, wallet_amount=0.1, sub_user=n % 2 * 4)
        for n in range(1_020)
    ]
    for start, end in ((0, 374), (374, 721), (721, 917), (917, None)):
        part_path = tmp_path / f"saved_profiles.parquet/{start}.parquet"
        write_rows(part_path, "saved_profiles", rows[start:end])
    data_dir = write_tables(
        tmp_path,
        {
            "profile_lines": [
                make_profile_line(1, sub_user=1),
                make_profile_line(2, sub_user=9),
            ]
        },
    )
    report = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            profiles.feature_drift(spark, data_dir)
        )
    }
    assert report["sub_user"] == pytest.approx([1_020, 2, 2, 5, 2, 1.5, 1])
    assert report["is_unlimited"] == [1_020, 2, 1, 0, 0, None, 2]
    assert report["wallet_amount"] == [1_020, 2, 0.1, 0, 0, None, 2]


def test_extreme_balances_produce_finite_vectors(spark):
    rows = [
        profile(1, wallet_amount=amount)[1:] for amount in (1.5e308, 1.5e308, 0.0, None)
    ]
    features_df = make_df(spark, to_ddl(FEATURE_TABLE), rows)
    stats = preprocessing.fit_feature_stats(features_df)
    assert stats["wallet_amount"].fill_value == pytest.approx(1e308)
    assert np.isfinite(
        collect_sorted_rows(preprocessing.apply_features(features_df, stats, []))
    ).all()


def test_small_overdrafts_are_preserved_when_enabled(spark):
    rows = [
        profile(n, wallet_amount=amount)[1:]
        for n, amount in enumerate([-0.5, -1.0, 1.0])
    ]
    features_df = make_df(spark, to_ddl(FEATURE_TABLE), rows)
    stats = preprocessing.fit_feature_stats(features_df, overdrafts=True)
    scaled_df = preprocessing.fill_and_scale(features_df, stats, overdrafts=True)
    assert [row[5] for row in collect_sorted_rows(scaled_df)] == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )


def test_recency_cardinality_limit_applies_only_to_one_hot_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(preprocessing, "MAX_LISTED_BUCKETS", 10_000)
    buckets = [*range(10_200), 9_999, None]
    rows = [profile(n, since_last_login=bucket) for n, bucket in enumerate(buckets)]
    data_dir = write_tables(
        tmp_path, {"saved_profiles": rows, "saved_weights": make_status_model()}
    )
    assert (
        collect_sorted_rows(profiles.impute_profiles(spark, data_dir))[-1][-1] == 9_999
    )
    assert profiles.scale_measures(spark, data_dir).count() == len(rows)
    assert embeddings.embedding_store(spark, data_dir).count() == 32 * len(rows)
    with pytest.raises(ValueError, match="too many to list"):
        profiles.profile_vectors(spark, data_dir)
