"""An inverted-file (IVF) index that clusters vectors into cells, making search an equi-join on cell.

A query is compared only with members of the cells it is routed to. Exact search probes every cell
that distance bounds cannot prune (Lu et al., VLDB 2012); approximate search probes the nearest few.
Exact search uses large cells to limit query replication in the shuffle, and each task splits its
cell into small leaves that are pruned in the same way.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from kinscope.functions.matching import (
    MATCHES_SCHEMA,
    TIE_MARGIN,
    Matches,
    build_candidate_block,
    normalize_embeddings,
    match,
    exclude_self_matches,
)
from kinscope.functions.matrices import (
    to_ragged_list_array,
    sum_by_label,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from kinscope.functions.pivots import (
    KMEANS_ITERATIONS,
    angles_between,
    find_top_matches_by_leaf,
    nearest_pivots,
    find_candidate_cells,
    score_chunks,
)
from kinscope.functions.sampling import uniform_hash
from kinscope.operators.joins import join_many_to_one
from kinscope.operators.ranking import top_k_per_key
from kinscope.session import create_small_dataframe
from kinscope.sources.workspace import checkpointed, checkpoint_and_count

# The target cell size is the larger of MIN_CELL_ROWS and CELL_GROWTH * sqrt(row count). Pivots are
# broadcast, so their number is capped: beyond 70 billion rows only the cell size grows.
MIN_CELL_ROWS = 1_024
CELL_GROWTH = 4
BROADCAST_PIVOTS = 65_536
# A query is shuffled once per probed cell, so exact search uses only EXACT_CELLS cells as long as
# two fit in a block. The target size is at least EXACT_CELL_FACTOR * MIN_CELL_ROWS.
EXACT_CELLS = 16
EXACT_CELL_FACTOR = 8
# Unit vectors are summed in fixed point at this resolution, so sums do not depend on row order.
SUM_UNIT = 2.0**-20

# A tile pairs a block of a cell's members with a stripe of its queries. These limits bound tile
# size regardless of member or query skew. A block is shuffled once per stripe, so stripes are
# larger than blocks to keep the replicated member rows a fraction of the query rows.
BLOCK_MEMBERS = 131_072
STRIPE_QUERIES = 2 * BLOCK_MEMBERS
ROWS_PER_TASK = 65_536
# With fewer queries or members than this, splitting a tile into leaves costs more than it saves.
LEAF_QUERIES = 512

TILE_COLUMNS = ("cell", "block", "stripe")
QUERY_COLUMNS = ("list_id", "query_id", "embedding")

TileSearch = Callable[[tuple, pa.Table, pa.Table], pa.Table]


class CellIndex:
    """Candidates indexed by cell for top-`k` search. Queries must have QUERY_COLUMNS.

    members: (account_id, embedding, cell).
    cells: (cell, pivot, size, radius), where radius is the maximum angle from pivot to member.
    """

    def __init__(self, members: DataFrame, cells: pa.Table, k: int) -> None:
        self.members = members
        self.cells = cells.sort_by("cell")
        self.k = k
        self.width = len(self.cells["pivot"][0])
        self.pivots = to_matrix(self.cells["pivot"], self.width)
        self._shared_pivots = members.sparkSession.sparkContext.broadcast(self.pivots)

    @classmethod
    def build(
        cls, candidates: DataFrame, width: int, k: int, exact: bool
    ) -> "CellIndex":
        """Build an index from searchable (account_id, embedding) rows, independent of row order."""
        members, count = checkpoint_and_count(limit_duplicate_embeddings(candidates, k))
        rows_per_cell = max(
            MIN_CELL_ROWS, CELL_GROWTH * isqrt(count), count / BROADCAST_PIVOTS
        )
        if exact:
            exact_cell_rows = max(
                EXACT_CELL_FACTOR * MIN_CELL_ROWS, ceil(count / EXACT_CELLS)
            )
            rows_per_cell = max(rows_per_cell, min(exact_cell_rows, BLOCK_MEMBERS // 2))
        pivots = _fit_pivots(
            members, count, ceil(count / rows_per_cell), width, min_members=k + 1
        )
        broadcast_pivots = candidates.sparkSession.sparkContext.broadcast(pivots)
        assigned = _with_nearest_cells(members, broadcast_pivots, 1)
        assigned = checkpointed(
            assigned.selectExpr("* EXCEPT (cells)", "cells[0] AS cell")
        )

        sizes = np.zeros(len(pivots), np.int64)
        radii = np.zeros(len(pivots))
        cell_stats = assigned.groupBy("cell").agg(F.count("*"), F.max("angle"))
        for cell, size, radius in cell_stats.collect():
            sizes[cell], radii[cell] = size, radius
        cell_ids = np.arange(len(pivots), dtype=np.int32)
        cells = {
            "cell": cell_ids,
            "pivot": to_list_array(pivots),
            "size": sizes,
            "radius": radii,
        }
        return cls(assigned.drop("angle"), pa.table(cells), k)

    def search_nearest(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's top-k matches within its `probes` nearest cells."""
        routed_queries = checkpointed(
            _with_nearest_cells(queries, self._shared_pivots, probes)
        )
        matches = self._join_tiles(
            routed_queries, partial(_search_block, self.width, self.k), MATCHES_SCHEMA
        )
        return top_k_per_key(matches, "list_id", self.k)

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Return each query's exact top-k matches.

        The first pass searches the query's home (nearest) cell to get a lower bound on its k-th best
        cosine similarity. The second probes only the cells that could meet or exceed that bound.
        """
        radii = self.cells["radius"].to_numpy()
        search_home = partial(_search_home_cell, self.k, self._shared_pivots, radii)
        schema = f"""{queries.select(*QUERY_COLUMNS).schema.toDDL()},
            accounts array<bigint>, cosines array<double>, floor double, cells array<int>"""
        routed_queries = checkpointed(
            _with_nearest_cells(queries, self._shared_pivots, 1)
        )
        first_pass = checkpointed(self._join_tiles(routed_queries, search_home, schema))

        home_matches = first_pass.selectExpr(
            "list_id",
            "query_id",
            "inline(arrays_zip(accounts, cosines)) AS (account_id, cosine)",
        )
        search_other_cells = partial(_search_above_threshold, self.width, self.k)
        other_matches = self._join_tiles(
            first_pass, search_other_cells, MATCHES_SCHEMA, "floor"
        ).drop("rank")
        return top_k_per_key(home_matches.unionByName(other_matches), "list_id", self.k)

    def probes_needed(self, queries: DataFrame) -> list[tuple[int, int]]:
        """Return a (probes, match count) histogram of the probes needed to find each exact match."""
        pivots, width = self._shared_pivots, self.width

        def count_required_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch["cell"].to_numpy()[:, None]
                for chunk, scores in score_chunks(
                    normalize_embeddings(batch, width), pivots.value
                ):
                    must_probe = scores >= np.take_along_axis(
                        scores, cells[chunk], axis=1
                    )
                    yield pa.record_batch({"probes": must_probe.sum(axis=1)})

        ground_truth, count = checkpoint_and_count(self.search_exactly(queries))
        member_cells = self.members.select("account_id", "cell")
        matches = join_many_to_one(
            ground_truth, member_cells, "account_id", max_rows_per_key=count
        )
        pairs = matches.join(queries, "list_id").select("embedding", "cell")
        histogram = (
            pairs.mapInArrow(count_required_probes, "probes bigint")
            .groupBy("probes")
            .count()
        )
        return sorted(map(tuple, histogram.collect()))

    def _join_tiles(
        self,
        routed_queries: DataFrame,
        search_fn: TileSearch,
        schema: str,
        *extra_columns: str,
    ) -> DataFrame:
        """Cogroup each query with all members of its `cells` and apply `search_fn` to each tile."""
        spark = routed_queries.sparkSession
        cell_queries = routed_queries.selectExpr(
            "explode(cells) AS cell", *QUERY_COLUMNS, *extra_columns
        )
        sizes = self.cells["size"].to_pylist()
        splits = []
        shuffle_rows = 0
        for cell, num_queries in cell_queries.groupBy("cell").count().collect():
            num_blocks = max(ceil(sizes[cell] / BLOCK_MEMBERS), 1)
            num_stripes = ceil(num_queries / STRIPE_QUERIES)
            splits.append({"cell": cell, "blocks": num_blocks, "stripes": num_stripes})
            shuffle_rows += num_queries * num_blocks + sizes[cell] * num_stripes
        tile_layout = broadcast(
            create_small_dataframe(spark, splits, "cell int, blocks int, stripes int")
        )

        queries = cell_queries.join(tile_layout, "cell").selectExpr(
            *cell_queries.columns,
            "explode(sequence(0, blocks - 1)) AS block",
            "int(pmod(xxhash64(list_id), stripes)) AS stripe",
        )
        members = self.members.join(tile_layout, "cell").selectExpr(
            *self.members.columns,
            "int(pmod(xxhash64(account_id), blocks)) AS block",
            "explode(sequence(0, stripes - 1)) AS stripe",
        )
        # Tiles are compute-heavy for their size, so Spark must not coalesce partitions by byte size.
        num_partitions = max(
            ceil(shuffle_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        left, right = (
            df.repartition(num_partitions, *TILE_COLUMNS).groupBy(*TILE_COLUMNS)
            for df in (queries, members)
        )
        return left.cogroup(right).applyInArrow(
            lambda tile, a, b: search_fn(tile, a, b), schema
        )


def _fit_pivots(
    members: DataFrame, count: int, max_pivots: int, width: int, min_members: int
) -> np.ndarray:
    """Fit up to `max_pivots` pivots by running spherical k-means over all `count` members.

    Initial pivots are sampled by a hash of the member id, so dense regions get more of them. Pivots
    with too few members are dropped, which can only increase the size of the remaining cells.
    """
    if not count:
        return np.eye(1, width)
    seeds = members.orderBy(uniform_hash("account_id", seed=0), "account_id").limit(
        max_pivots
    )
    pivots = normalize_embeddings(seeds.toArrow(), width)
    for _ in range(KMEANS_ITERATIONS if max_pivots > 1 else 0):
        totals = _aggregate_cells(members, pivots)
        sums, sizes = totals[:, :-1], totals[:, -1]
        pivots = normalize_rows(np.where(sums.any(axis=1, keepdims=True), sums, pivots))
        pivots = pivots[sizes >= min(min_members, sizes.max())]
    return pivots


def _aggregate_cells(members: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """Return one row per pivot: the fixed-point sum of its assigned unit vectors, then their count."""
    broadcast_pivots = members.sparkSession.sparkContext.broadcast(pivots)
    width = pivots.shape[1]
    names = ["cell", *(f"slot{i}" for i in range(width + 1))]

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_embeddings(batch, width)
            cells, labels = np.unique(
                nearest_pivots(vectors, broadcast_pivots.value)[:, 0],
                return_inverse=True,
            )
            quantized = np.column_stack(
                [np.rint(vectors / SUM_UNIT), np.ones(len(vectors))]
            )
            columns = np.vstack([cells, sum_by_label(quantized, labels, len(cells)).T])
            yield pa.record_batch(list(columns.astype(np.int64)), names)

    partial_sums = members.select("embedding").mapInArrow(
        sum_by_cell, ", ".join(f"{n} bigint" for n in names)
    )
    cells, *sums = partial_sums.groupBy("cell").sum(*names[1:]).toArrow().columns
    totals = np.zeros((len(pivots), width + 1))
    totals[cells.to_numpy()] = np.column_stack(sums)
    return totals


def limit_duplicate_embeddings(candidates: DataFrame, k: int) -> DataFrame:
    """Among accounts with identical embeddings, keep only those that can appear in a top-`k` result.

    Ties go to the smaller id, so this keeps the `k` smallest ids plus one for self-match exclusion.
    The rest are dropped before the shuffle, but still get their own results when used as queries.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_hash", "embedding").orderBy("account_id")
    )
    hashed = candidates.withColumn("_hash", xxhash64("embedding"))
    return (
        hashed.withColumn("_place", row_number)
        .filter(f"_place <= {k + 1}")
        .drop("_hash", "_place")
    )


def _with_nearest_cells(rows: DataFrame, pivots: Broadcast, count: int) -> DataFrame:
    """Add each row's `count` nearest `cells`, and its `angle` to the first cell's pivot."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = normalize_embeddings(batch, pivots.value.shape[1])
            cells = nearest_pivots(vectors, pivots.value, count)
            angles = angles_between(vectors, pivots.value[cells[:, 0]])
            assigned = batch.append_column("cells", to_list_array(cells))
            yield assigned.append_column("angle", pa.array(angles))

    return rows.mapInArrow(
        assign_cells, f"{rows.schema.toDDL()}, cells array<int>, angle double"
    )


def _search_block(
    width: int, k: int, _: tuple, queries: pa.Table, members: pa.Table
) -> pa.Table:
    matches = match(queries, build_candidate_block(members, width), k)
    return pa.Table.from_batches([matches.as_rows(queries)])


def _search_home_cell(
    k: int,
    pivots: Broadcast,
    radii: np.ndarray,
    tile: tuple,
    queries: pa.Table,
    members: pa.Table,
) -> pa.Table:
    """Return each query with its matches in this block, similarity threshold and cells left to probe."""
    cell, block, _ = (key.as_py() for key in tile)
    width = pivots.value.shape[1]
    matches = _top_k_above_threshold(
        np.full(len(queries), -1.0), queries, members, width, k
    )
    match_counts = matches.listed.sum(axis=1)
    thresholds = np.where(
        match_counts == k,
        matches.cosines.min(axis=1, where=matches.listed, initial=1),
        -1,
    )
    # A query is replicated to every block of its home cell, so only block 0 routes it to other cells.
    candidate_cells = np.zeros(len(queries), int), np.empty(0, np.int32)
    if block == 0 and len(queries):
        home_cells = np.full(len(queries), cell)
        candidate_cells = find_candidate_cells(
            normalize_embeddings(queries, width),
            thresholds,
            home_cells,
            pivots.value,
            radii,
        )
    return pa.table(
        {
            **{name: queries[name] for name in QUERY_COLUMNS},
            "accounts": to_ragged_list_array(
                match_counts, matches.accounts[matches.listed]
            ),
            "cosines": to_ragged_list_array(
                match_counts, matches.cosines[matches.listed]
            ),
            "floor": thresholds,
            "cells": to_ragged_list_array(*candidate_cells),
        }
    )


def _search_above_threshold(
    width: int, k: int, _: tuple, queries: pa.Table, members: pa.Table
) -> pa.Table:
    matches = _top_k_above_threshold(
        queries["floor"].to_numpy(), queries, members, width, k
    )
    return pa.Table.from_batches([matches.as_rows(queries)])


def _top_k_above_threshold(
    thresholds: np.ndarray, queries: pa.Table, members: pa.Table, width: int, k: int
) -> Matches:
    """Return each query's top `k` matches that meet or exceed its similarity threshold."""
    ids, vectors = block = build_candidate_block(members, width)
    if min(len(queries), len(members)) < LEAF_QUERIES:
        matches = match(queries, block, k)
    else:
        indices, cosines = find_top_matches_by_leaf(
            normalize_embeddings(queries, width), thresholds, vectors, k + 1
        )
        matches = exclude_self_matches(queries, ids[indices], cosines, k)
    matches.listed[matches.cosines < thresholds[:, None] - TIE_MARGIN] = False
    return matches
