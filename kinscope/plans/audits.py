"""Data quality checks for inputs that the feature build or search would silently drop or distort."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    octet_length,
    when,
)

from kinscope.functions.cleaning import coerce_numeric
from kinscope.functions.recency import coerce_timestamp, timestamp_ntz_literal
from kinscope.functions.vectors import vector_norm
from kinscope.operators.aggregates import count_by_key
from kinscope.operators.filters import filter_hierarchy_level, filter_verified, is_root
from kinscope.operators.hierarchy import sum_children_by_parent, family_members
from kinscope.operators.joins import left_join_counts, join_many_to_one, union_all
from kinscope.plans.families import verified_activity
from kinscope.rules import AS_OF, EMBEDDING_WIDTH, SIZE_BANDS, VERIFIED
from kinscope.schemas import ACCOUNT_CHILD_TABLES, SOURCE_COLUMNS, row_id_column
from kinscope.sources.saved import SnapshotTable
from kinscope.sources.tables import read_sources, read_table, read_tables
from kinscope.sources.workspace import checkpoint_and_count, resolve_work_folder

UNIT_TOLERANCE = 0.001
TIMESTAMPED_TABLES = ("subscriptions", "invitations", "kits", "job_postings")
# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8%.
SKETCH_BITS = 14


def source_validation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count null, empty and invalid values per source column.

    The invalid values are saved with their row IDs under `invalid_values`.
    """
    sources = read_sources(
        spark, data_dir, also=[row_id_column(table) for table in SOURCE_COLUMNS]
    )
    invalid_table = SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/invalid_values"
    )
    invalid_df = invalid_table.save(
        _find_invalid_values(sources, as_of).hint("rebalance")
    )
    invalid_counts = count_by_key(invalid_df, "column_name", "invalid_count")
    missing_counts = union_all(
        _count_missing_values(table, df) for table, df in sources.items()
    )
    return left_join_counts([missing_counts, invalid_counts], "column_name")


def _value_checks(as_of: datetime) -> dict[str, dict[str, Column]]:
    """Return validation predicates for string columns, keyed by table and column."""

    def parse_numeric(column: str) -> Column:
        return coerce_numeric(col(column))

    return {
        "accounts": {
            "verified": col("verified").isin("0", "1"),
            "is_premium": isnotnull(parse_numeric("is_premium")),
            "subscription_status": isnotnull(parse_numeric("subscription_status")),
            "company_size": col("company_size").isin(*SIZE_BANDS),
        },
        "wallets": {
            "wallet_amount": parse_numeric("wallet_amount") >= 0,
            "is_unlimited": isnotnull(parse_numeric("is_unlimited")),
        },
        "subscriptions": {
            "subscription_amount": parse_numeric("subscription_amount") >= 0
        },
        "logins": {
            "last_login": coerce_timestamp(col("last_login"))
            <= timestamp_ntz_literal(as_of)
        },
        "invitations": {
            column: (octet_length(column) == 1) & col(column).between("0", "9")
            for column in ("interview_mode", "interview_status")
        },
    }


def _account_column(table: str) -> str:
    """Return the name of the table's foreign key to accounts."""
    return "parent_id" if table == "accounts" else "account_id"


def _find_unknown_account_ids(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys with no matching account, deduplicated so each is checked only once."""
    referenced_ids = union_all(
        df.select(_account_column(table)).toDF("account_id")
        for table, df in sources.items()
    )
    return (
        referenced_ids.dropna()
        .distinct()
        .join(sources["accounts"], "account_id", "left_anti")
    )


def _find_invalid_values(
    sources: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return (column_name, row_id, value) for each invalid value, from one scan per table."""
    unknown_ids, unknown_count = checkpoint_and_count(
        _find_unknown_account_ids(sources)
    )
    value_checks = _value_checks(as_of)
    invalid_dfs = []
    for table, df in sources.items():
        foreign_key = _account_column(table)
        dangling_keys = unknown_ids.selectExpr(
            f"account_id AS {foreign_key}", "true AS dangling"
        )
        if table == "accounts":
            # A parent_id of 0 marks a root; in other tables, 0 is an unknown account.
            dangling_keys = dangling_keys.filter(~is_root())
        violations = {foreign_key: col("dangling")}
        for column, is_valid in value_checks.get(table, {}).items():
            violations[column] = (col(column) != "") & ~coalesce(is_valid, lit(False))
        invalid_values = {
            f"{table}.{column}": when(is_invalid, col(column).cast("string"))
            for column, is_invalid in violations.items()
        }
        invalid_dfs.append(
            join_many_to_one(
                df, dangling_keys, foreign_key, "left", max_keys=unknown_count
            )
            .filter(reduce(or_, violations.values()))
            .select(row_id_column(table), *invalid_values.values())
            .toDF("row_id", *invalid_values)
            .unpivot("row_id", None, "column_name", "value")
        )
    return (
        union_all(invalid_dfs)
        .filter("value IS NOT NULL")
        .select("column_name", "row_id", "value")
    )


def _count_missing_values(table: str, rows: DataFrame) -> DataFrame:
    empty_exprs = {
        name: f"count_if({name} = '')"
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    count_structs = ", ".join(
        f"""struct('{table}.{name}' AS column_name, count(*) AS row_count,
                   count_if({name} IS NULL) AS null_count, {empty_expr} AS empty_count)"""
        for name, empty_expr in {_account_column(table): "0L", **empty_exprs}.items()
    )
    return rows.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline(counts)"
    )


def unattributed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows attributed to root accounts, their children, or no retained account."""
    sources = read_sources(spark, data_dir)
    row_counts = union_all(
        sources[table]
        .groupBy("account_id")
        .count()
        .withColumn("source_table", lit(table))
        for table in ACCOUNT_CHILD_TABLES
    )
    accounts = sources["accounts"].selectExpr(
        "account_id", f"verified <=> '{VERIFIED}' AS verified"
    )
    members = family_members(filter_verified(sources["accounts"]))
    attribution_expr = """CASE WHEN account_id IS NULL THEN 'no_id'
                   WHEN verified IS NULL THEN 'unknown'
                   WHEN NOT verified THEN 'unverified'
                   WHEN root_id = account_id THEN 'root'
                   WHEN root_id IS NOT NULL THEN 'child'
                   ELSE 'detached' END"""
    return (
        row_counts.join(
            accounts.join(members, "account_id", "left"), "account_id", "left"
        )
        .withColumn("fate", expr(attribution_expr))
        .groupBy("source_table", "fate")
        .agg(
            F.sum("count").alias("row_count"),
            count("account_id").alias("account_count"),
        )
    )


def wallet_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much wallet join fan-out duplicates or inflates each affected root's features."""
    activity = verified_activity(spark, data_dir)
    wallets = read_table(spark, data_dir, "wallets")
    duplicates = count_by_key(wallets, "account_id", "copies").filter("copies > 1")
    excess_cols = {
        "inflated_children": expr("1L"),
        "excess_invitations": expr("(copies - 1) * (invites_count + interview_done)"),
        "excess_kits": expr("(copies - 1) * pre_recorded_kit_counts"),
        "excess_jobs": expr("(copies - 1) * jobs_posted"),
    }
    overcounts = sum_children_by_parent(
        activity.join(duplicates, "account_id").withColumns(excess_cols),
        list(excess_cols),
    )
    roots = filter_hierarchy_level(activity, roots=True).select("account_id")
    return (
        left_join_counts([roots, duplicates, overcounts], "account_id")
        .filter("copies > 1 OR inflated_children > 0")
        .selectExpr("account_id", "greatest(copies, 1) AS feature_rows", *excess_cols)
    )


def saved_artifact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account has both a profile and a searchable embedding."""
    profiles, embeddings = read_tables(
        spark, data_dir, "saved_profiles", "saved_embeddings"
    )
    health_expr = f"""CASE WHEN embedding IS NULL THEN NULL
                      WHEN size(embedding) <> {EMBEDDING_WIDTH} THEN 'wrong_width'
                      WHEN (norm < double('inf')) IS NOT TRUE THEN 'not_finite'
                      WHEN norm = 0 THEN 'zero'
                      WHEN abs(norm - 1) > {UNIT_TOLERANCE}D THEN 'not_unit'
                      ELSE 'ok' END AS health"""
    with_norm_df = embeddings.withColumn("norm", vector_norm("embedding"))
    return (
        count_by_key(profiles, "account_id", "profiles")
        .join(with_norm_df.selectExpr("account_id", health_expr), "account_id", "full")
        .selectExpr(
            "account_id",
            "coalesce(profiles, 0) AS profile_rows",
            "if(profiles IS NULL, 'no_profile', coalesce(health, 'no_embedding')) AS status",
        )
    )


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct monthly active accounts per table and across all tables ('any').

    Only fixed-size sketches are shuffled, and 'any' is their union, which avoids a second scan.
    """
    tables = read_tables(spark, data_dir, *TIMESTAMPED_TABLES, also=["created_at"])
    activity = union_all(
        table.dropna(subset=["account_id", "created_at"]).selectExpr(
            "trunc(date(created_at), 'month') AS month",
            f"'{name}' AS source_table",
            "account_id",
        )
        for name, table in zip(TIMESTAMPED_TABLES, tables)
    )
    return (
        activity.groupBy("month", "source_table")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("account_id", SKETCH_BITS).alias("seen"),
        )
        .withColumn("source_table", expr("explode(array(source_table, 'any'))"))
        .groupBy("month", "source_table")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("active_accounts"),
        )
    )
