"""Per-account summaries maintained incrementally from streaming sources.

The streams reuse the operators from the batch build. They set no watermark, because late rows
must always be counted. Each micro-batch writes only the keys that it changed.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from kinscope.functions.recency import timestamp_ntz_literal
from kinscope.operators import accounts
from kinscope.operators.aggregates import conditional_counts, sum_by_key
from kinscope.operators.filters import fill_defaults, filter_verified
from kinscope.operators.hierarchy import family_members
from kinscope.operators.joins import broadcast_if_small, union_all
from kinscope.rules import AS_OF, OLDEST_RECENCY_BUCKET
from kinscope.schemas import ACTIVITY_COUNTS, INVITATION_COUNTS
from kinscope.session import run_concurrently
from kinscope.sources.saved import UpsertTable
from kinscope.sources.tables import read_table
from kinscope.sources.workspace import (
    checkpoint_and_count,
    scratch_table,
    resolve_work_folder,
)
from kinscope.streaming.feeds import (
    StreamingTable,
    deduplicate_stream,
    start,
    stream_table,
)


def start_subscription_summary_stream(
    payments: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that maintains each account's payment total and count."""
    return _start_upsert_stream(
        accounts.summarize_subscriptions(payments), ["account_id"], folder, interval
    )


def start_latest_logins_stream(
    logins: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that maintains each account's latest login. Recency is computed on read."""
    return _start_upsert_stream(
        accounts.latest_logins(logins), ["account_id"], folder, interval
    )


def start_monthly_invitations_stream(
    invitations: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Start a stream that counts invitations per account and month, deduplicated by invitation id."""
    flag_columns = (
        predicate.alias(name)
        for name, predicate in accounts.invitation_predicates().items()
    )
    month = expr("trunc(date(created_at), 'month') AS month")
    valid_invitations = invitations.dropna(subset=["account_id", "created_at"])
    counts = (
        deduplicate_stream(
            valid_invitations.select(
                "invitation_id", "account_id", month, *flag_columns
            ),
            "invitation_id",
        )
        .groupBy("account_id", "month")
        .agg(*(count_if(name).alias(name) for name in INVITATION_COUNTS))
    )
    return _start_upsert_stream(counts, ["account_id", "month"], folder, interval)


def _start_upsert_stream(
    summary: DataFrame, keys: list[str], folder: str, interval: str | None
) -> StreamingTable:
    # The state store holds the running aggregates, so replaying a micro-batch is idempotent.
    table = UpsertTable(summary.sparkSession, f"{folder}/table", keys)
    return StreamingTable(
        start(summary, folder, lambda batch_df, _: table.upsert(batch_df), interval),
        table,
    )


def start_rollup_activity_stream(
    owners: DataFrame,
    invitations: DataFrame,
    kits: DataFrame,
    postings: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain the six activity counts, rolled up over each root and its direct children in `owners`.

    Joining before a streaming aggregation would shuffle all rows of a hot account to one task.
    To avoid this skew, each micro-batch is pre-aggregated by account, mapped to root accounts,
    and then merged into the stored totals under the batch's label.
    """
    members, _ = scratch_table(family_members(filter_verified(owners)))
    table = UpsertTable(owners.sparkSession, f"{folder}/table", ["account_id"])
    activity = union_all(
        [
            invitations.withColumns(accounts.invitation_predicates()),
            kits.withColumn("pre_recorded_kit_counts", lit(True)),
            postings.withColumn("jobs_posted", lit(True)),
        ]
    ).select("account_id", *ACTIVITY_COUNTS)

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        predicates = {name: col(name) for name in ACTIVITY_COUNTS}
        account_counts, num_accounts = checkpoint_and_count(
            conditional_counts(batch_df, "account_id", predicates)
        )
        member_counts = members.join(
            broadcast_if_small(account_counts, num_accounts), "account_id"
        )
        partial_counts = [
            member_counts.selectExpr("root_id AS account_id", *ACTIVITY_COUNTS)
        ]
        if table.exists():
            affected_roots = broadcast_if_small(
                partial_counts[0].select("account_id").distinct(), num_accounts
            )
            partial_counts.append(
                table.load().join(affected_roots, "account_id", "left_semi")
            )
        table.upsert(
            sum_by_key(union_all(partial_counts), "account_id", ACTIVITY_COUNTS),
            batch_label,
        )

    return StreamingTable(start(activity, folder, merge_batch, interval), table)


def stream_subscription_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all available payments and return each account's payment total and count."""
    folder = f"{resolve_work_folder(spark, work_dir)}/streams/subscription_summary"
    payments = stream_table(spark, data_dir, "subscriptions", folder)
    return start_subscription_summary_stream(payments, folder).result()


def stream_login_recency(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stream all available logins and return each account's latest login and recency bucket."""
    folder = f"{resolve_work_folder(spark, work_dir)}/streams/latest_logins"
    latest = start_latest_logins_stream(
        stream_table(spark, data_dir, "logins", folder), folder
    ).result()
    recency = accounts.with_recency(latest, timestamp_ntz_literal(as_of)).drop(
        "days_since_login"
    )
    return fill_defaults(recency, {"since_last_login": OLDEST_RECENCY_BUCKET})


def stream_monthly_invitations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return monthly invitation counts per account from a stream with late and duplicate rows."""
    folder = f"{resolve_work_folder(spark, work_dir)}/streams/monthly_invitations"
    invitations = stream_table(
        spark, data_dir, "invitations", folder, ["invitation_id", "created_at"]
    )
    return start_monthly_invitations_stream(invitations, folder).result()


def stream_rollup_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream invitations, kits and postings and return activity counts per active root account."""
    folder = f"{resolve_work_folder(spark, work_dir)}/streams/rollup_activity"
    tables = ("invitations", "kits", "job_postings")
    readers = (
        partial(stream_table, spark, data_dir, table, folder) for table in tables
    )
    streams = run_concurrently(spark, readers)
    return start_rollup_activity_stream(
        read_table(spark, data_dir, "accounts"), *streams, folder
    ).result()
