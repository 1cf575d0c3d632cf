"""Account hierarchy operations: child rollups, sibling aggregates and root resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from kinscope.operators.aggregates import (
    aggregate_by_key,
    min_by_key,
    sum_by_key,
    value_counts,
)
from kinscope.operators.filters import filter_hierarchy_level, sub_accounts
from kinscope.operators.joins import join_many_to_one, semi_join_accounts
from kinscope.rules import NO_PARENT
from kinscope.sources.workspace import scratch_table

ROOT_ID_EXPR = f"if(parent_id = {NO_PARENT}, account_id, parent_id)"
HAS_NO_PARENT = f"parent_id IS NULL OR parent_id = {NO_PARENT}"

# Prune the lookup table of resolved accounts to those still referenced once it exceeds both
# PRUNE_ROWS rows and PRUNE_RATIO times the number of unresolved accounts.
PRUNE_ROWS = 1_000_000
PRUNE_RATIO = 10


def attach_child_count(accounts: DataFrame) -> DataFrame:
    """Add `sub_user`, the number of direct children each account has in `accounts`."""
    child_counts = value_counts(sub_accounts(accounts), "parent_id").toDF(
        "account_id", "sub_user"
    )
    return accounts.join(child_counts, "account_id", "left").fillna(0, "sub_user")


def sum_children_by_parent(accounts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum `columns` over each parent's direct children, keyed by the parent's `account_id`."""
    return sum_by_key(sub_accounts(accounts), "parent_id", columns).toDF(
        "account_id", *columns
    )


def add_child_totals(
    accounts: DataFrame,
    columns: Sequence[str],
    child_weight: str = "1",
    child_count: str | None = None,
) -> DataFrame:
    """Return the root accounts with their direct children's `columns` added to their own.

    `child_weight` is a SQL expression that multiplies each child's values. Nulls count as 0.
    Roots and children are summed in one aggregation, so the plan behind `columns` runs once. If
    `child_count` is set, that aggregation also adds an unweighted child count under that name.
    """
    weight = f"if(parent_id = {NO_PARENT}, 1, {child_weight})"
    sums = {name: expr(f"coalesce(sum({name} * {weight}), 0)") for name in columns}
    if child_count:
        sums[child_count] = expr(f"count_if(parent_id <> {NO_PARENT})")
    keyed_by_root = accounts.withColumn("account_id", expr(ROOT_ID_EXPR))
    totals = aggregate_by_key(keyed_by_root, "account_id", sums)
    roots = filter_hierarchy_level(accounts, roots=True).drop(*sums)
    new_columns = [name for name in sums if name not in accounts.columns]
    return roots.join(totals, "account_id", "left").select(
        *accounts.columns, *new_columns
    )


def family_members(accounts: DataFrame) -> DataFrame:
    """Return (account_id, root_id) for the roots in `accounts` and their direct children."""
    account_roots = accounts.filter("parent_id IS NOT NULL").selectExpr(
        "account_id", f"{ROOT_ID_EXPR} AS root_id"
    )
    roots = filter_hierarchy_level(accounts, roots=True).selectExpr(
        "account_id AS root_id"
    )
    return join_many_to_one(account_roots, roots, "root_id").select(
        "account_id", "root_id"
    )


def with_sibling_min(accounts: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add `output_column`, the minimum of `column` over accounts with the same parent.

    A root keeps its own value, and a null parent gives null. A window partitioned by parent would
    put all siblings in one task, so the minimum is aggregated and joined back instead.
    """
    children = sub_accounts(accounts)
    min_by_parent = min_by_key(children, "parent_id", col(column), output_column)
    parentless = accounts.filter(HAS_NO_PARENT).selectExpr(
        "*", f"if(parent_id = {NO_PARENT}, {column}, NULL) AS {output_column}"
    )
    return parentless.unionByName(
        join_many_to_one(children, min_by_parent, "parent_id")
    )


def resolve_roots(accounts: DataFrame) -> DataFrame:
    """Resolve each account's root by pointer jumping: (account_id, outcome, root_id, depth).

    `outcome` is 'rooted', 'null_parent', 'missing_parent' or 'cycle'; `root_id` and `depth` are
    set only for 'rooted'. Each iteration advances an unresolved account to its ancestor's current
    ancestor, doubling the distance covered, so n links take about log2(n) iterations. At least one
    account resolves per iteration while any still can; once none does, the rest lead to cycles.
    """
    resolved = accounts.filter(HAS_NO_PARENT).selectExpr(
        "account_id",
        "account_id AS ancestor",
        "0L AS depth",
        "if(parent_id IS NULL, 'null_parent', 'rooted') AS outcome",
    )
    unresolved = sub_accounts(accounts).selectExpr(
        "account_id", "parent_id AS ancestor", "1L AS depth", "string(NULL) AS outcome"
    )
    counts = accounts.selectExpr("count(*)", f"count_if(parent_id <> {NO_PARENT})")
    lookup_count, unresolved_count = counts.first()
    lookup, previous_count = resolved, None
    while unresolved_count not in (0, previous_count):
        # Pruning is safe: pointers only advance to ancestors that are already referenced.
        if lookup_count > max(PRUNE_RATIO * unresolved_count, PRUNE_ROWS):
            referenced_ids = unresolved.selectExpr("ancestor AS account_id")
            lookup, lookup_count = scratch_table(
                semi_join_accounts(lookup, referenced_ids)
            )
        pointers = lookup.union(unresolved).toDF(
            "ancestor", "onward", "links", "ending"
        )
        advanced = join_many_to_one(
            unresolved, pointers, "ancestor", "left", unresolved_count
        ).selectExpr(
            "account_id",
            "onward AS ancestor",
            "depth + links AS depth",
            "if(onward IS NULL, 'missing_parent', ending) AS outcome",
        )
        previous_count = unresolved_count
        advanced, unresolved_count = scratch_table(advanced, counting=isnull("outcome"))
        newly_resolved = advanced.filter("outcome IS NOT NULL")
        unresolved = advanced.filter("outcome IS NULL")
        resolved = resolved.union(newly_resolved)
        lookup = lookup.union(newly_resolved)
    return resolved.union(unresolved).selectExpr(
        "account_id",
        "coalesce(outcome, 'cycle') AS outcome",
        "if(outcome = 'rooted', ancestor, NULL) AS root_id",
        "int(if(outcome = 'rooted', depth, NULL)) AS depth",
    )
