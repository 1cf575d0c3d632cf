"""Account hierarchy jobs: root resolution and rollups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from kinscope.operators.accounts import (
    summarize_invitations,
    job_counts,
    kit_counts,
    login_recency,
)
from kinscope.operators.aggregates import aggregate_by_key
from kinscope.operators.filters import fill_defaults, filter_verified
from kinscope.operators.hierarchy import (
    ROOT_ID_EXPR,
    add_child_totals,
    attach_child_count,
    with_sibling_min,
    resolve_roots,
)
from kinscope.operators.joins import left_join_all
from kinscope.rules import AS_OF, NO_PARENT, RECENCY_BUCKETS, OLDEST_RECENCY_BUCKET
from kinscope.schemas import ACTIVITY_COUNTS
from kinscope.sources.tables import read_table, read_tables


def verified_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified account's parent ID and own six activity counts (null if no source rows)."""
    accounts, invitations, kits, postings = read_tables(
        spark, data_dir, "accounts", "invitations", "kits", "job_postings"
    )
    counts = [
        summarize_invitations(invitations),
        kit_counts(kits),
        job_counts(postings),
    ]
    verified_accounts = filter_verified(accounts).select("account_id", "parent_id")
    return left_join_all(verified_accounts, counts, "account_id")


def rollup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invitations, kits and postings across each root and its direct sub-accounts."""
    activity = attach_child_count(verified_activity(spark, data_dir))
    return add_child_totals(activity, ACTIVITY_COUNTS).select(
        "account_id", "sub_user", *ACTIVITY_COUNTS
    )


def account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root at any depth, or report a broken parent reference or a cycle."""
    return resolve_roots(read_table(spark, data_dir, "accounts"))


def rollup_activity_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum activity over each root's full tree, excluding unverified accounts and their descendants."""
    activity = verified_activity(spark, data_dir)
    members = (
        resolve_roots(activity)
        .filter("outcome = 'rooted'")
        .join(activity, "account_id")
    )
    aggregations = {
        "family_size": count("*"),
        "max_depth": F.max("depth"),
        **{name: zeroifnull(F.sum(name)) for name in ACTIVITY_COUNTS},
    }
    return aggregate_by_key(members, "root_id", aggregations).withColumnRenamed(
        "root_id", "account_id"
    )


def sibling_login_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each verified account's recency bucket and the most recent one in its sibling group."""
    return with_sibling_min(
        _account_recency_buckets(spark, data_dir, as_of),
        "own_bucket",
        "since_last_login",
    )


def family_login_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare root and family login recency to find dormant roots with active sub-accounts."""
    buckets = fill_defaults(
        _account_recency_buckets(spark, data_dir, as_of),
        {"own_bucket": OLDEST_RECENCY_BUCKET},
    )
    members = buckets.selectExpr(
        f"{ROOT_ID_EXPR} account_id", "parent_id", "own_bucket bucket"
    )
    # Count the members below every possible bucket to avoid joining the root's bucket back to them.
    root_bucket_expr = f"max(bucket) FILTER (WHERE parent_id = {NO_PARENT})"
    count_exprs = ", ".join(
        f"count_if(bucket < {bucket})" for bucket in RECENCY_BUCKETS
    )
    aggregations = {
        "own_bucket": expr(root_bucket_expr),
        "family_bucket": F.min("bucket"),
        "fresher_children": expr(f"array({count_exprs})[{root_bucket_expr}]"),
    }
    return aggregate_by_key(members, "account_id", aggregations).filter(
        "own_bucket IS NOT NULL"
    )


def _account_recency_buckets(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    accounts, logins = read_tables(spark, data_dir, "accounts", "logins")
    recency = filter_verified(accounts).join(
        login_recency(logins, as_of), "account_id", "left"
    )
    return recency.selectExpr(
        "account_id", "parent_id", "since_last_login AS own_bucket"
    )
