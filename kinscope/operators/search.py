"""Exact and approximate batch nearest-neighbor search.

Candidates and queries are (account_id, embedding) rows that have passed `filter_valid_embeddings`.
A search returns (query_id, rank, account_id, cosine) and excludes self-matches.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.matching import MATCHES_SCHEMA, build_candidate_block, match
from kinscope.functions.sampling import uniform_hash
from kinscope.operators.cells import QUERY_COLUMNS, CellIndex
from kinscope.operators.filters import lookup_accounts
from kinscope.operators.joins import semi_join_accounts
from kinscope.operators.ranking import top_k_per_key
from kinscope.rules import EMBEDDING_WIDTH, NUM_NEIGHBORS
from kinscope.sources.saved import SnapshotTable
from kinscope.sources.workspace import checkpoint_and_count

# Broadcast a side only if it has been counted and holds at most this many values (16 MiB).
BROADCAST_CANDIDATE_VALUES = BROADCAST_QUERY_VALUES = 2**21
# A brute-force scan is cheaper than an index up to this many queries or query-candidate pairs.
MAX_SCAN_QUERIES = 2_048
MAX_SCAN_PAIRS = 2**32

# An approximate index probes enough cells to reach TARGET_RECALL on a sample of its own accounts.
# The sample is CALIBRATION_SHARE of the accounts or CALIBRATION_QUERIES, whichever is larger.
TARGET_RECALL = 0.97
CALIBRATION_SHARE = 0.002
CALIBRATION_QUERIES = 512


class ExactSearch:
    """Exact k-nearest-neighbor search for any number of queries.

    Broadcasts the candidates or the queries if either side is small, and uses a `CellIndex` if
    both are large. All three strategies return the same results. The candidate broadcast and the
    index are cached across calls.
    """

    def __init__(
        self,
        candidates: DataFrame,
        k: int = NUM_NEIGHBORS,
        width: int = EMBEDDING_WIDTH,
    ) -> None:
        self.k, self.width = k, width
        vectors = candidates.select("account_id", "embedding")
        self.candidates, self.count = checkpoint_and_count(vectors)

    def lookalikes(
        self, queries: DataFrame | None = None, key: str | None = None
    ) -> DataFrame:
        """Return the nearest neighbors of each query, or of each candidate if `queries` is None.

        If an account can have multiple queries, `key` names the column that uniquely identifies
        them. It becomes the first column of the result.
        """
        query_df = _to_queries(self.candidates if queries is None else queries, key)
        query_df, query_count = (
            (query_df, self.count)
            if queries is None
            else checkpoint_and_count(query_df)
        )
        if self.count * self.width <= BROADCAST_CANDIDATE_VALUES:
            return _to_neighbor_lists(self._against_broadcast(query_df), key)
        scan_is_cheaper = (
            query_count <= MAX_SCAN_QUERIES
            or query_count * self.count <= MAX_SCAN_PAIRS
        )
        if scan_is_cheaper and query_count * self.width <= BROADCAST_QUERY_VALUES:
            return _to_neighbor_lists(
                _brute_force_search(
                    self.candidates, query_df.toArrow(), self.k, self.width
                ),
                key,
            )
        return _to_neighbor_lists(self._index.search_exactly(query_df), key)

    def for_accounts(self, accounts: DataFrame) -> DataFrame:
        """Return the nearest neighbors of each candidate whose id appears in `accounts`."""
        return self.lookalikes(semi_join_accounts(self.candidates, accounts))

    @cached_property
    def _index(self) -> CellIndex:
        return CellIndex.build(self.candidates, self.width, self.k, exact=True)

    @cached_property
    def _block(self) -> Broadcast:
        block = build_candidate_block(self.candidates.toArrow(), self.width)
        return self.candidates.sparkSession.sparkContext.broadcast(block)

    def _against_broadcast(self, queries: DataFrame) -> DataFrame:
        block, k = self._block, self.k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield match(batch, block.value, k).as_rows(batch)

        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        if queries.rdd.getNumPartitions() < parallelism:
            queries = queries.repartition(parallelism, "list_id")
        return queries.mapInArrow(search_partition, MATCHES_SCHEMA)


def search_by_id(
    candidates: DataFrame,
    account_ids: Sequence[int],
    k: int = NUM_NEIGHBORS,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Return the exact neighbors of `account_ids`. Small requests use one scan with no setup."""
    queries = lookup_accounts(candidates, account_ids)
    if len(account_ids) > min(MAX_SCAN_QUERIES, BROADCAST_QUERY_VALUES // width):
        return ExactSearch(candidates, k, width).lookalikes(queries)
    return _to_neighbor_lists(
        _brute_force_search(candidates, _to_queries(queries).toArrow(), k, width)
    )


class ApproximateSearch:
    """Approximate nearest-neighbor search over each query's nearest cells, with exact cosines."""

    def __init__(self, index: CellIndex, probes: int) -> None:
        self.index, self.probes = index, probes

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        k: int = NUM_NEIGHBORS,
        width: int = EMBEDDING_WIDTH,
        recall: float = TARGET_RECALL,
    ) -> "ApproximateSearch":
        """Index the candidates and calibrate the probe count on them to reach `recall`."""
        index = CellIndex.build(
            candidates.select("account_id", "embedding"), width, k, exact=False
        )
        cell_count = len(index.pivots)
        return cls(
            index,
            (
                min(_calibrate_probe_count(index, recall), cell_count)
                if cell_count > 1
                else 1
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ApproximateSearch | None":
        """Load the index from `folder`, or return None if it is missing or incomplete."""
        members = SnapshotTable(spark, f"{folder}/members")
        if not members.exists():
            return None
        cells = SnapshotTable(spark, f"{folder}/cells/{members.stamp()}")
        if not cells.exists():
            return None
        saved = cells.load().toArrow()
        index = CellIndex(
            members.load(), saved.drop(["k", "probes"]), saved["k"][0].as_py()
        )
        return cls(index, saved["probes"][0].as_py())

    def save(self, folder: str) -> None:
        """Save the index. Cells are written last, to a path keyed by their members snapshot."""
        spark = self.index.members.sparkSession
        members = SnapshotTable(spark, f"{folder}/members")
        members.save(self.index.members)
        cells = spark.createDataFrame(self.index.cells).coalesce(1)
        cells = cells.selectExpr(
            "*", f"{self.index.k} AS k", f"{self.probes} AS probes"
        )
        SnapshotTable(spark, f"{folder}/cells/{members.stamp()}").save(cells)

    def lookalikes(self, queries: DataFrame, key: str | None = None) -> DataFrame:
        """Return the approximate neighbors of each query, independent of the other queries."""
        return _to_neighbor_lists(
            self.index.search_nearest(_to_queries(queries, key), self.probes), key
        )


def _to_queries(rows: DataFrame, key: str | None = None) -> DataFrame:
    return rows.select(key or "account_id", "account_id", "embedding").toDF(
        *QUERY_COLUMNS
    )


def _to_neighbor_lists(matches: DataFrame, key: str | None = None) -> DataFrame:
    key_exprs = [f"list_id AS {key}"] if key else []
    return matches.selectExpr(*key_exprs, "query_id", "rank", "account_id", "cosine")


def _brute_force_search(
    candidates: DataFrame, queries: pa.Table, k: int, width: int
) -> DataFrame:
    """Broadcast a small query set and score each candidate partition; shuffle only top matches."""
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield match(
                broadcast_queries.value, build_candidate_block(batch, width), k
            ).as_rows(broadcast_queries.value)

    matches = candidates.select("account_id", "embedding").mapInArrow(
        search_partition, MATCHES_SCHEMA
    )
    return top_k_per_key(matches, "list_id", k)


def _calibrate_probe_count(index: CellIndex, recall: float) -> int:
    """Return the number of cells to probe to reach `recall` on a sample of the indexed accounts."""
    cell_sizes = index.cells["size"].to_numpy()
    sample_fraction = max(CALIBRATION_SHARE, CALIBRATION_QUERIES / cell_sizes.sum())
    queries = _to_queries(
        index.members.filter(
            uniform_hash("account_id", seed=1) < float(sample_fraction)
        )
    )
    probes, match_counts = np.array(index.probes_needed(queries)).T
    required_probes = probes[
        match_counts.cumsum().searchsorted(recall * match_counts.sum())
    ]
    # Regardless of the sample, at least one probed cell must be large enough to supply k neighbors.
    return int(max(required_probes, 1 + (cell_sizes <= index.k).sum()))
