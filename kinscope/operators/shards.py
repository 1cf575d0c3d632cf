"""Vectors packed into bounded-size shards for iterative jobs that scan them repeatedly."""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinscope.functions.matrices import to_matrix
from kinscope.sources.workspace import checkpointed

# As a table grows, the shard count rises to BASE_SHARDS, then shard size rises to MAX_SHARD_ROWS,
# then the count rises again. It depends only on the data, so results are cluster-independent.
# Shards are kept large because averaging many short runs needs more epochs than a few long ones.
MIN_SHARD_ROWS = 8_192
BASE_SHARDS = 8
MAX_SHARD_ROWS = 65_536
# Maximum number of partial sums received by any task or collect.
FAN_IN = 64
# Maximum number of model-sized partial sums collected to the driver.
BULKY_FAN_IN = 2

PACKED_SCHEMA = "shard int, numbers binary"

MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shard_count(row_count: int) -> int:
    """Return the number of shards for a table with `row_count` rows."""
    base_count = min(max(ceil(row_count / MIN_SHARD_ROWS), 2), BASE_SHARDS)
    return max(base_count, ceil(row_count / MAX_SHARD_ROWS))


class ShardedVectors:
    """A table's `vector` column, hash-partitioned and sorted within shards by the unique `key`.

    The shards are checkpointed, so a scan after executor loss sees the same matrices.
    """

    def __init__(
        self, rows: DataFrame, key: str, width: int, row_count: int | None = None
    ) -> None:
        self.width = width
        self.row_count = rows.count() if row_count is None else row_count
        self.count = shard_count(self.row_count)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                shard = pa.Table.from_batches(batches)
                yield _pack_array(
                    shard["shard"][0].as_py(), to_matrix(shard["vector"], width)
                )

        self._shards = checkpointed(
            rows.selectExpr(
                f"int(pmod(xxhash64({key}), {self.count})) AS shard", key, "vector"
            )
            .repartitionById(self.count, "shard")
            .sortWithinPartitions(key)
            .select("shard", "vector")
            .mapInArrow(pack_partition, PACKED_SCHEMA)
        )

    def total(
        self,
        map_fn: Callable[[int, np.ndarray], np.ndarray],
        merge_fn: MergeFn = np.add,
        bulky: bool = False,
    ) -> np.ndarray:
        """Sum `map_fn(shard_id, matrix)`, a flat fixed-size array, over all shards.

        The tree reduction has a fixed order, so the result is bitwise reproducible. `merge_fn` can
        be any associative function. With `bulky`, the reduction continues on executors, which
        costs an extra stage but keeps the collected data from growing with the table.
        """
        width = self.width

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, numbers in _unpack_arrays(batch):
                    yield _pack_array(shard, map_fn(shard, numbers.reshape(-1, width)))

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                branch = pa.Table.from_batches(batches)
                yield _pack_array(
                    branch["branch"][0].as_py(), _sum_in_order(branch, merge_fn)
                )

        partials = self._shards.mapInArrow(map_shards, self._shards.schema)
        count = self.count
        while count > (BULKY_FAN_IN if bulky else FAN_IN):
            count = ceil(count / FAN_IN)
            branches = partials.selectExpr("*", f"int(shard DIV {FAN_IN}) AS branch")
            partials = branches.repartitionById(count, "branch").mapInArrow(
                merge_partials, PACKED_SCHEMA
            )
        return _sum_in_order(partials.toArrow(), merge_fn)


def _pack_array(shard: int, numbers: np.ndarray) -> pa.RecordBatch:
    payload = numbers.astype(np.float64, copy=False).tobytes()
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "numbers": [payload]}
    )


def _unpack_arrays(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for shard, numbers in zip(rows["shard"], rows["numbers"]):
        yield shard.as_py(), np.frombuffer(numbers.as_buffer(), np.float64)


def _sum_in_order(partials: pa.Table, merge_fn: MergeFn) -> np.ndarray:
    sorted_partials = sorted(_unpack_arrays(partials), key=lambda item: item[0])
    return reduce(merge_fn, (numbers for _, numbers in sorted_partials))
