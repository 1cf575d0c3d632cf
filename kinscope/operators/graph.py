"""Graph metrics and connected components over nearest-neighbor lists."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from kinscope.operators.aggregates import aggregate_by_key, sum_by_key
from kinscope.operators.joins import join_many_to_one, union_all
from kinscope.sources.workspace import checkpoint_and_count, scratch_table

# Once contraction leaves at most this many edges, the rest are processed in a single task.
REMAINDER_EDGES = 500_000


def mutual_links(neighbors: DataFrame) -> DataFrame:
    """Return the account pairs (a, b), with a < b, that appear in each other's neighbor list."""
    pairs = neighbors.selectExpr(
        "least(query_id, account_id) a", "greatest(query_id, account_id) b"
    )
    return pairs.groupBy("a", "b").count().filter("count = 2").drop("count")


def exposure(accounts: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Count how often each account is a neighbor, a top-ranked neighbor and a mutual neighbor."""
    listed = neighbors.selectExpr(
        "account_id", "1 AS times_listed", "int(rank = 1) AS times_first"
    )
    mutual = mutual_links(neighbors).selectExpr(
        "explode(array(a, b)) AS account_id", "1 AS mutual_count"
    )
    counts = union_all([accounts.select("account_id"), listed, mutual])
    totals = sum_by_key(
        counts, "account_id", ["times_listed", "times_first", "mutual_count"]
    )
    return totals.fillna(0).withColumn("mutual_count", expr("int(mutual_count)"))


def neighbor_overlap(accounts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each account's neighbors in both `old` and `new`, and flag an unchanged top match."""
    entries = union_all(
        [
            accounts.selectExpr("account_id AS query_id"),
            old.selectExpr("query_id", "rank", "account_id AS old"),
            new.selectExpr("query_id", "rank", "account_id AS new"),
        ]
    )
    same_first = (
        "(max(old) FILTER (WHERE rank = 1) = max(new) FILTER (WHERE rank = 1)) IS TRUE"
    )
    aggregations = {
        "shared_count": expr(
            "size(array_intersect(collect_list(old), collect_list(new)))"
        ),
        "same_first": expr(same_first),
    }
    return aggregate_by_key(entries, "query_id", aggregations).toDF(
        "account_id", *aggregations
    )


def connected_components(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (account_id, group_id, group_size) for the connected components of edges (a, b).

    `group_id` is the smallest account id in the component.
    """
    labels = component_labels(edges).toDF("account_id", "label")
    labeled, account_count = checkpoint_and_count(
        accounts.join(labels, "account_id", "left").selectExpr(
            "account_id", "coalesce(label, account_id) AS label"
        )
    )
    aggregations = {"group_id": F.min("account_id"), "group_size": F.count("*")}
    groups = aggregate_by_key(labeled, "label", aggregations)
    return join_many_to_one(
        labeled, groups, "label", max_rows_per_key=account_count
    ).drop("label")


def component_labels(undirected_edges: DataFrame) -> DataFrame:
    """Compute (node, label) by randomized contraction (Bögeholz et al., ICDE 2020).

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbors. This shrinks any graph by a constant factor, including long chains.
    """
    bidirectional_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    edges, edge_count = scratch_table(undirected_edges.selectExpr(bidirectional_expr))
    mappings = []
    for seed in count():
        node_key, neighbor_key = (
            f"named_struct('draw', xxhash64({seed}, {n}), 'node', {n})" for n in "ab"
        )
        min_hash_node = expr(f"min(least({node_key}, {neighbor_key})).node")
        mapping, node_count = scratch_table(
            edges.groupBy("a").agg(min_hash_node).toDF("node", "label")
        )
        mappings.append((mapping, node_count))
        for endpoint in "ab":
            edges = _relabel(edges, endpoint, mapping, edge_count)
        edges, edge_count = scratch_table(edges.filter("a <> b").distinct())
        if edge_count <= REMAINDER_EDGES:
            break
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, label bigint"
    )
    for mapping, node_count in reversed(mappings):
        labels = _relabel(mapping, "label", labels, node_count)
    return labels


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, row_count: int
) -> DataFrame:
    joined = join_many_to_one(
        rows, labels.toDF(column, "_new"), column, "left", row_count
    )
    return joined.withColumn(column, coalesce("_new", column)).select(rows.columns)


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = np.unique(edges["a"].to_numpy())
    a, b = (nodes.searchsorted(edges[endpoint].to_numpy()) for endpoint in "ab")
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(parent, parent[a], parent[b])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
