"""Test streaming jobs with failures before a batch commits, restarts and out-of-order input."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kinscope.plans import features_sql
from kinscope.schemas import TABLES
from kinscope.sources.feature_files import parse_feature_lines, get_quarantine_table
from kinscope.sources.saved import AppendOnlyTable
from kinscope.sources.tables import read_table
from kinscope.streaming import feeds, serving, serving_sql, summaries, summaries_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail,
    read_rows,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job between its second batch's write and commit, then reruns it.

    Each streamed table is randomly split into three files; the last is added before the restart.
    """

    def start_with_failure(stream, folder, handle_batch, *args, **kwargs):
        def handle_batch_then_fail(batch_df, label):
            handle_batch(batch_df, label)
            if label == "batch1":
                fail()

        return feeds.start(stream, folder, handle_batch_then_fail, *args, **kwargs)

    def run(job, *streamed_tables):
        data_dir = tmp_path / "data"
        write_tables(
            data_dir,
            {t: read_rows(awkward_dir, t) for t in TABLES if t not in streamed_tables},
        )

        def write_input_part(part):
            for table in streamed_tables:
                rows = read_rows(awkward_dir, table)
                random.Random(0).shuffle(rows)
                write_rows(
                    data_dir / f"{table}.parquet" / f"{part}.parquet",
                    table,
                    rows[part::3],
                )

        write_input_part(0)
        write_input_part(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(f"{job.__module__}.start", start_with_failure)
            job(spark, str(data_dir), str(tmp_path))
        write_input_part(2)
        return job(spark, str(data_dir), str(tmp_path))

    return run


def test_payments_are_counted_exactly_once(interrupted, awkward_dir):
    totals_df = interrupted(summaries.stream_subscription_summary, "subscriptions")
    assert_matches_sql(totals_df, features_sql.SUBSCRIPTION_SUMMARY, awkward_dir)


def test_late_arriving_login_does_not_overwrite_newer_login(interrupted, awkward_dir):
    latest_logins_df = interrupted(summaries.stream_login_recency, "logins")
    assert_matches_sql(latest_logins_df, summaries_sql.LATEST_LOGINS, awkward_dir)


def test_invitations_are_deduplicated_across_batches(interrupted, awkward_dir):
    counts_df = interrupted(summaries.stream_monthly_invitations, "invitations")
    assert_matches_sql(counts_df, summaries_sql.MONTHLY_INVITATIONS, awkward_dir)


def test_activity_streams_are_aggregated_by_root_account(interrupted, awkward_dir):
    counts_df = interrupted(
        summaries.stream_rollup_activity, "invitations", "kits", "job_postings"
    )
    assert_matches_sql(counts_df, summaries_sql.ACTIVE_ROOTS, awkward_dir)


def test_keeps_latest_profile_and_quarantines_malformed_lines_once(
    spark, interrupted, awkward_dir, tmp_path
):
    embeddings_df = interrupted(serving.stream_profile_embeddings, "profile_lines")
    assert_matches_sql(embeddings_df, serving_sql.LATEST_EMBEDDINGS, awkward_dir)
    malformed_df = parse_feature_lines(
        read_table(spark, awkward_dir, "profile_lines")
    ).broken
    assert_same_rows(
        get_quarantine_table(spark, f"{tmp_path}/streams/profile_embeddings").load(),
        malformed_df,
    )


def test_each_request_is_answered_or_recorded_exactly_once(
    spark, interrupted, awkward_dir, tmp_path
):
    recommendations_df = interrupted(
        serving.stream_recommendations, "lookalike_requests"
    )
    assert_matches_sql(recommendations_df, serving_sql.ANSWERS, awkward_dir)
    unanswered_df = AppendOnlyTable(
        spark, f"{tmp_path}/streams/recommendations/unanswered"
    ).load()
    handled_requests = collect_sorted_rows(
        recommendations_df.filter("rank = 1")
        .select("request_id", "query_id")
        .union(unanswered_df)
    )
    assert handled_requests == sorted(set(read_rows(awkward_dir, "lookalike_requests")))


def test_single_file_is_replayed_once_in_multiple_batches(spark, small_dir, tmp_path):
    for _ in range(2):
        totals_df = summaries.stream_subscription_summary(
            spark, small_dir, str(tmp_path)
        )
        assert_matches_sql(totals_df, features_sql.SUBSCRIPTION_SUMMARY, small_dir)
        assert len(list(tmp_path.rglob("commits/[0-9]*"))) == feeds.BACKLOG_BATCHES


@pytest.mark.parametrize(
    "later_file", ["a b+%.parquet", "next.parquet"], ids=["grown", "added"]
)
def test_single_file_folder_is_batched_and_new_rows_are_ingested(
    spark, tmp_path, later_file
):
    folder = tmp_path / "subscriptions.parquet"
    payments = [(1, 7, "1", 0)] * 6
    write_rows(folder / "a b+%.parquet", "subscriptions", payments)
    run = partial(
        summaries.stream_subscription_summary, spark, str(tmp_path), f"{tmp_path}/work"
    )
    assert collect_sorted_rows(run()) == [(7, 6.0, 6)]
    assert len(list(tmp_path.rglob("commits/[0-9]*"))) == feeds.BACKLOG_BATCHES
    existing_rows = payments if (folder / later_file).exists() else []
    write_rows(folder / later_file, "subscriptions", [*existing_rows, payments[0]])
    assert collect_sorted_rows(run()) == [(7, 7.0, 7)]


def test_state_is_stored_on_disk_and_session_conf_is_unchanged(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    summaries.stream_login_recency(spark, small_dir, str(tmp_path))
    assert any(tmp_path.rglob("*.changelog")) and spark.conf.getAll == original_conf


def test_running_stream_picks_up_new_files(spark, tmp_path):
    folder = tmp_path / "subscriptions.parquet"
    write_rows(folder / "0.parquet", "subscriptions", [(1, 7, "1.5", 0)])
    payments_df = feeds.stream_table(
        spark, str(tmp_path), "subscriptions", f"{tmp_path}/work"
    )
    stream = summaries.start_subscription_summary_stream(
        payments_df, f"{tmp_path}/work", "100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        write_rows(tmp_path / "next.parquet", "subscriptions", [(2, 7, "85", 1)])
        (folder / "1.parquet").hardlink_to(tmp_path / "next.parquet")
        stream.query.processAllAvailable()
        assert collect_sorted_rows(stream.table.load()) == [(7, 2.5, 2)]
    finally:
        stream.query.stop()
