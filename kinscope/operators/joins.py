"""Single-key equi-join helpers, including skew-aware joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import inf
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnotnull, isnull

from kinscope.sources.workspace import checkpointed

# A key is hot above this many rows. Only the largest hot keys need skew handling: any other key
# holds less than 1 / MAX_HOT_KEYS of the table.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000

# Row limit for broadcasting a narrow table (an id and a few numeric columns).
BROADCAST_KEYS = 500_000


def left_join_all(base: DataFrame, others: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join each of `others` to `base`. All joins reuse the same partitioning by `key`."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), others, base)


def outer_join_counts(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join count tables on `key`, filling missing counts with 0."""
    return reduce(lambda acc, df: acc.join(df, key, "full"), dfs).fillna(0)


def left_join_counts(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join count tables to the first one on `key`, filling missing counts with 0."""
    return left_join_all(dfs[0], dfs[1:], key).fillna(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join_accounts(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose `account_id` appears in `other`, which may contain duplicates."""
    return rows.join(other.select("account_id").distinct(), "account_id", "left_semi")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to MAX_HOT_KEYS keys, possibly including null, with over HOT_KEY_ROWS rows."""
    hot_key_counts = df.groupBy(key).count().filter(f"count > {HOT_KEY_ROWS}")
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def join_many_to_one(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: Literal["inner", "left", "right"] = "inner",
    max_rows_per_key: float = inf,
    max_keys: float = inf,
) -> DataFrame:
    """Join `many` to a table with at most one row per key, handling skewed join keys.

    Rows with hot keys are never shuffled: the matching rows of `one` are broadcast instead.
    Detecting hot keys scans the key column of `many`. The scan is skipped if the upper bound
    `max_rows_per_key` rules out hot keys, or if `max_keys`, an upper bound on the row count of a
    narrow `one`, allows broadcasting the whole table.
    """
    if max_keys <= BROADCAST_KEYS and how != "right":
        return many.join(broadcast(one), key, how)
    hot_keys = find_hot_keys(many, key) if max_rows_per_key > HOT_KEY_ROWS else []
    if how == "right":
        # Force a sort-merge join: Spark can only broadcast `many` here, and would decide that
        # from its compressed file size.
        many = many.hint("merge")
    if not hot_keys:
        return many.join(one, key, how)
    is_hot = isnotnull(key) & col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot_or_null = is_hot | isnull(key)
    one = checkpointed(one)
    shuffled = many.filter(~is_hot_or_null).join(one.filter(~is_hot), key, how)
    hot_join_type = "left" if how == "left" else "inner"
    return shuffled.union(
        many.filter(is_hot_or_null).join(
            broadcast(one.filter(is_hot)), key, hot_join_type
        )
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark narrow `rows` for broadcast if `count`, a guaranteed row count bound, is small."""
    return broadcast(rows) if count <= BROADCAST_KEYS else rows


def compare_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `after` with a `change` column: 'inserted', 'updated' or 'unchanged'."""
    values_expr = (
        f"struct({', '.join(name for name in after.columns if name not in keys)})"
    )
    change_expr = f"""CASE WHEN _before IS NULL THEN 'inserted'
                      WHEN _before <=> {values_expr} THEN 'unchanged' ELSE 'updated' END AS change"""
    previous = before.selectExpr(*keys, f"{values_expr} AS _before")
    return after.join(previous, list(keys), "left").selectExpr(
        *after.columns, change_expr
    )


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `after` that were inserted or updated relative to `before`."""
    return (
        compare_by_key(before, after, keys)
        .filter("change <> 'unchanged'")
        .drop("change")
    )
