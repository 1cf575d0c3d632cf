"""Tests for the feature table build, using a small dataset with hand-computed expected results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinscope.operators import accounts
from kinscope.operators.refresh import FeatureStore
from kinscope.plans import features, profiles
from kinscope.rules import FeatureRules
from kinscope.sources.saved import UpsertTable
from kinscope.sources.tables import read_sources
from tests.support import (
    assert_same_rows,
    fail,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

SOURCE_ROWS = {
    "accounts": [
        (1, "1", 0, "1", "1", "26-100"),
        (2, "1", 1, "0", "1", "101-500"),
        (3, "1", 1, "0", "0", "26-100"),
        (4, "0", 1, "1", "1", "1-25"),
        (5, "1", 2, "0", "0", "101-500"),
        (6, "1", 0, "", "2", ""),
        (7, "1", 0, "x", None, "huge"),
        (8, "1", None, "0", "0", None),
        (9, "1", 99, "0", "0", None),
        (10, "1", 0, "1.9", "3", "More than 1000"),
    ],
    "wallets": [
        (1, 1, "100.25", "1"),
        (2, 2, "999", "1"),
        (3, 6, "-5", ""),
        (4, 7, "abc", None),
    ],
    "subscriptions": [
        (1, 1, "10.25", 0),
        (2, 1, "850", 1),
        (3, 1, "-3", 0),
        (4, 2, "500", 0),
        (5, 6, "170", None),
        (6, 7, "abc", 0),
    ],
    "logins": [
        (1, 1, "2024-05-11 11:24:30"),
        (2, 1, "2023-01-01 00:00:00"),
        (3, 2, "2024-06-09 00:00:00"),
        (4, 3, None),
        (5, 6, "2024-05-11 12:00:00"),
        (6, 7, "2024-06-10 12:00:00"),
        (7, 7, "2024-06-01 00:00:00"),
    ],
    "invitations": [
        (1, 1, "1", "0"),
        (2, 1, "2", "1"),
        (3, 2, "1", "2"),
        (4, 3, "2", None),
        (5, 4, "1", "0"),
        (6, 5, "1", "0"),
        (7, 6, "2", "0"),
        (8, 7, "3", ""),
    ],
    "kits": list(enumerate([1, 2, 2, 5, None])),
    "job_postings": list(enumerate([3, 4, 6, 6, 9])),
}
EXPECTED_FEATURES = [
    (1, 1, 1, "26-100", 2, 100.2, 1, 20.2, 3, 2, 2, 1, 3, 3, 1, 1),
    (6, 0, 0, "101-500", 0, 0.0, 0, 2.0, 1, 0, 1, 1, 0, 0, 2, 0),
    (7, 0, 0, "huge", 0, 0.0, 0, 0.0, 1, 0, 0, 0, 1, 0, 0, 4),
    (10, 1, 3, "More than 1000", 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 4),
]
# Adds a late-arriving parent, changes the most frequent size, and adds a wallet and activity
# to child accounts.
INCREMENTAL_ROWS = {
    **{table: [] for table in SOURCE_ROWS},
    "accounts": [(99, "1", 0, "0", "0", "26-100")],
    "wallets": [(5, 2, "1", "0")],
    "logins": [(8, 1, "2024-06-10 00:00:00")],
    "invitations": [(9, 3, "1", "0")],
}


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("book"), SOURCE_ROWS)


def test_complete_table_is_reused_and_incomplete_table_is_rebuilt(
    spark, book_dir, tmp_path
):
    work_dir = str(tmp_path)
    assert (
        collect_sorted_rows(features.account_features(spark, book_dir, work_dir))
        == EXPECTED_FEATURES
    )
    assert (
        collect_sorted_rows(
            features.account_features(spark, "/no/such/sources", work_dir)
        )
        == EXPECTED_FEATURES
    )

    [marker] = tmp_path.rglob("_SUCCESS")
    assert all(
        f.read_text().startswith("account_id,") for f in marker.parent.glob("*.csv")
    )
    marker.unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        features.account_features(spark, "/no/such/sources", work_dir)


def test_each_rule_set_has_its_own_table(spark, book_dir, tmp_path):
    later_rules_df = features.account_features(
        spark, book_dir, str(tmp_path), datetime(2024, 6, 11)
    )
    assert [row[-1] for row in collect_sorted_rows(later_rules_df)] == [1, 1, 0, 4]
    variant_rows = collect_sorted_rows(
        features.account_features_variant(spark, book_dir, str(tmp_path))
    )
    assert [row[5] for row in variant_rows] == [100.2, -5.0, 0.0, 0.0]
    assert [row[9:13] for row in variant_rows] == [(2, 1, 1, 2), *[(0, 0, 0, 0)] * 3]


def test_wallet_join_fanout_duplicates_root_rows_and_multiplies_child_counts(
    spark, tmp_path
):
    wallets = [*SOURCE_ROWS["wallets"], (5, 2, "1", "0"), (6, 1, "7", "0")]
    data_dir = write_tables(tmp_path, SOURCE_ROWS | {"wallets": wallets})
    rows = collect_sorted_rows(features.account_features(spark, data_dir))
    counts = (3, 2, 1, 4, 5, 1)
    assert [(row[5], row[9:15]) for row in rows if row[0] == 1] == [
        (7.0, counts),
        (100.2, counts),
    ]


def test_child_logins_roll_up_to_root_when_requested(spark, book_dir):
    assert [
        row[-1]
        for row in collect_sorted_rows(features.rollup_accounts(spark, book_dir))
    ] == [0, 0, 4, 4]


def test_vectors_encode_observed_buckets_and_population_z_scores(spark, book_dir):
    rows = collect_sorted_rows(profiles.account_vectors(spark, book_dir))
    assert len(rows) == 4 * 16
    assert [value for _, feature_index, value in rows if feature_index == 3] == [
        1,
        2,
        -1,
        4,
    ]
    sub_user_z_scores = [
        value for _, feature_index, value in rows if feature_index == 7
    ]
    assert sub_user_z_scores == pytest.approx(
        [1.7321, -0.5774, -0.5774, -0.5774], abs=1e-4
    )


def test_missing_source_column_raises(spark, tmp_path):
    write_tables(tmp_path, SOURCE_ROWS)
    pq.write_table(pa.table({"account_id": [1]}), tmp_path / "logins.parquet")
    with pytest.raises(ValueError, match="logins lacks the columns last_login"):
        features.account_features(spark, str(tmp_path))


def test_accepts_numeric_source_columns_declared_as_strings(spark, tmp_path):
    columns = {
        "account_id": [1, 1],
        "interview_mode": [1, 2],
        "interview_status": [0, None],
    }
    pq.write_table(pa.table(columns), tmp_path / "invitations.parquet")
    assert collect_sorted_rows(features.invitation_summary(spark, str(tmp_path))) == [
        (1, 1, 1, 1, 1)
    ]


def test_incremental_batches_match_full_rebuild_after_failure_and_retry(
    spark, book_dir, tmp_path, monkeypatch
):
    rules = FeatureRules(invitation_join="left")
    store = FeatureStore(spark, str(tmp_path / "store"), rules)
    store.apply("first", read_sources(spark, book_dir))
    initial_rows = collect_sorted_rows(store.features.load())

    incremental_batch = read_sources(
        spark, write_tables(tmp_path / "arrivals", INCREMENTAL_ROWS)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(UpsertTable, "upsert", fail)
        store.apply("second", incremental_batch)
    assert collect_sorted_rows(store.features.load()) == initial_rows

    store.apply("second", incremental_batch)
    store.apply("second", incremental_batch)
    full_data_dir = write_tables(
        tmp_path / "all", {t: SOURCE_ROWS[t] + INCREMENTAL_ROWS[t] for t in SOURCE_ROWS}
    )
    rebuilt_df = accounts.account_features(read_sources(spark, full_data_dir), rules)
    assert_same_rows(store.features.load(), rebuilt_df)
    latest_version_dir = Path(store.features.folder, store.features.versions()[-1].name)
    assert sorted(pq.read_table(latest_version_dir)["account_id"].to_pylist()) == [
        1,
        6,
        99,
    ]


def test_refresh_matches_full_rebuild_after_each_file_batch(spark, tmp_path):
    data_dir = tmp_path / "data"
    old_timestamp = datetime(2021, 1, 1)
    recent_timestamp = datetime(2024, 6, 5)

    def refresh_and_get_changes(file_stem, cutoff=features.REFRESH_CUTOFF, **tables):
        for table, rows in tables.items():
            write_rows(
                data_dir / f"{table}.parquet" / f"{file_stem}.parquet", table, rows
            )
        refreshed_df = features.account_features_refresh(
            spark, str(data_dir), str(tmp_path), cutoff=cutoff
        )
        rows = collect_sorted_rows(refreshed_df)
        rebuilt_df = accounts.account_features(read_sources(spark, str(data_dir)))
        assert [row[:-1] for row in rows] == collect_sorted_rows(rebuilt_df)
        return {row[0]: row[-1] for row in rows if row[-1] != "unchanged"}

    assert refresh_and_get_changes(
        "a", **SOURCE_ROWS | {"kits": [*SOURCE_ROWS["kits"], (7, 6, recent_timestamp)]}
    ) == {6: "updated"}
    # Ingest a duplicate of an existing row and a row that arrives years late.
    expected_changes = {6: "updated", 7: "updated"}
    assert (
        refresh_and_get_changes(
            "b", kits=[(7, 6, recent_timestamp), (8, 7, old_timestamp)]
        )
        == expected_changes
    )
    success_markers = sorted(tmp_path.rglob("_SUCCESS"))
    assert refresh_and_get_changes("none", cutoff=recent_timestamp) == expected_changes
    assert sorted(tmp_path.rglob("_SUCCESS")) == success_markers
    assert refresh_and_get_changes("c", **INCREMENTAL_ROWS) == {
        1: "updated",
        6: "updated",
        99: "inserted",
    }
    # Overwrite an already ingested file to remove account 99.
    assert refresh_and_get_changes("c", accounts=[]) == {6: "updated"}


def test_rerunning_backfill_date_preserves_other_dates(spark, book_dir, tmp_path):
    work_dir = str(tmp_path / "work")
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    features.login_recency_backfill(spark, book_dir, work_dir, [may, june])
    corrected_dir = write_tables(
        tmp_path, SOURCE_ROWS | {"logins": [(1, 1, "2024-05-01 00:00:00")]}
    )
    backfill_df = features.login_recency_backfill(
        spark, corrected_dir, work_dir, [june]
    ).filter("account_id = 1")
    assert collect_sorted_rows(backfill_df) == [(may, 1, 486, 4), (june, 1, 31, 1)]
