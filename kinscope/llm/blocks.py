"""Count fingerprints across a corpus without shuffling its text.

Documents are written once, in blocks of bounded size, to a table bucketed by block. Each block
sends its distinct fingerprints to their hash buckets, packed into one message row per bucket. Each
bucket responds with only the duplicated fingerprints, and the responses are cogrouped with the
original block. Pre-aggregating limits skew: a bucket receives a fingerprint at most once per block.

A large corpus has more buckets than a block has fingerprints, so each message would hold a single
fingerprint, and the bucket of a hot key would receive messages from millions of blocks. In that
case messages are routed through relays. Each relay aggregates the messages from a subset of blocks
for a range of buckets and routes the responses back. This limits the fan-in and fan-out of every
block, relay and bucket to a few thousand without changing the counts.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kinscope.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    factorize,
    look_up,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from kinscope.llm.memory import release_memory_after
from kinscope.llm.tables import (
    MAX_TABLE_BUCKETS,
    ROW_BYTES,
    stage_bucketed,
    column,
    corpus_size_bytes,
    checkpoint_with_metrics,
    choose_task_count,
)

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8
BUCKET_KEYS = 2 << 20
# Each sender has at most 2 ** FAN_OUT_BITS targets. One hop supports 40 GB of text, two 170 TB.
FAN_OUT_BITS = 12


@dataclass(frozen=True)
class Blocks:
    """Documents stored as (block, position, doc_id, text), followed by any passthrough columns.

    `position` is a unique row id that increases in input order.
    """

    rows: DataFrame
    size: int
    # Maps input column names to stored column names. Empty unless created with `carry`.
    stored_as: Mapping[str, str]

    @classmethod
    def of(cls, docs: DataFrame, carry: bool = False) -> "Blocks":
        """Stage documents in blocks. If `carry` is set, pass all other columns through."""
        stored_as = {
            name: "text" if name.lower() == "text" else f"carried_{index}"
            for index, name in enumerate(docs.columns if carry else ())
        }
        rows = docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            col("text").cast("string").alias("text"),
            *(
                column(name).alias(alias)
                for name, alias in stored_as.items()
                if alias != "text"
            ),
        )
        size = corpus_size_bytes(rows)
        schema = rows.selectExpr("0L AS block", "0L AS position", "*").schema
        num_tasks = choose_task_count(
            docs.sparkSession, size, BLOCKS_PER_TASK * BLOCK_BYTES
        )
        return cls(
            stage_bucketed(rows.mapInArrow(_number_rows, schema), "block", num_tasks),
            size,
            stored_as,
        )

    @property
    def carried(self) -> list[str]:
        """The stored names of the passthrough columns."""
        return self.rows.columns[4:]

    def as_input(self, rows: DataFrame) -> DataFrame:
        """Restore the input's column names and order from `text` and the passthrough columns."""
        return rows.select(*self.stored_as.values()).toDF(*self.stored_as)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block, excluding the passthrough columns."""
        grouped = self.rows.drop(*self.carried).groupBy("block")
        return grouped.applyInArrow(
            lambda block: release_memory_after(func(block)), schema
        )

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        carry: bool = False,
    ) -> DataFrame:
        """Cogroup the documents with `other` by block and apply `func` to each pair of groups.

        If `carry` is set, `func` also receives the passthrough columns and must return them last.
        """
        rows = self.rows if carry else self.rows.drop(*self.carried)
        fields = [*StructType.fromDDL(schema), *rows.schema[4:]]
        cogrouped = rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: release_memory_after(func(left, right)),
            StructType(fields),
        )


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 33
    rows_seen = bytes_seen = 0
    for batch in batches:
        byte_offsets = bytes_seen + lengths_to_offsets(
            byte_lengths(batch["text"]) + ROW_BYTES
        )
        block_ids = pa.array(base_id + byte_offsets[:-1] // BLOCK_BYTES)
        positions = pa.array(base_id + rows_seen + np.arange(len(batch)))
        yield batch.add_column(0, "position", positions).add_column(
            0, "block", block_ids
        )
        rows_seen = rows_seen + len(batch)
        bytes_seen = byte_offsets[-1]


@dataclass(frozen=True)
class Tally:
    """A distributed count of fingerprints across all blocks.

    `hops` holds the number of leading key bits used to route a message at each hop. The last hop
    ends at the buckets, and earlier hops end at relays.

    Exact mode also finds the block with the first occurrence of each fingerprint. Approximate mode
    keeps only 32 bits after the bucket prefix. It overcounts about one fingerprint in two thousand
    and never undercounts, which is sufficient for filtering.
    """

    hops: tuple[int, ...]
    exact: bool

    MESSAGES = "bucket bigint, block bigint, keys binary, counts binary, owners binary"
    ANSWERS = "bucket bigint, block bigint, keys binary, totals binary, leads binary, found bigint"

    @classmethod
    def sized_for(cls, num_fingerprints: int, exact: bool = False) -> "Tally":
        """Create a tally in which each relay and bucket receives about BUCKET_KEYS fingerprints."""
        bits = max(1, (num_fingerprints // BUCKET_KEYS).bit_length())
        num_hops = ceil(bits / FAN_OUT_BITS)
        return cls(
            tuple(ceil(bits * hop / num_hops) for hop in range(1, num_hops + 1)), exact
        )

    @property
    def bucket_bits(self) -> int:
        """The number of leading key bits that determine the bucket."""
        return self.hops[-1]

    @property
    def _key_bits(self) -> int:
        return 64 if self.exact else 32 + self.bucket_bits

    @property
    def _wire_type(self) -> type:
        return np.uint32 if self._key_bits - self.hops[0] <= 32 else np.uint64

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Convert fingerprints to keys, truncating them in approximate mode."""
        return fingerprints if self.exact else fingerprints >> (64 - self._key_bits)

    def messages(
        self,
        block: pa.Table,
        fingerprints: np.ndarray,
        owners: np.ndarray | None = None,
    ) -> pa.Table:
        """Pack a block's counts by bucket. Exact mode needs each one's doc id, sorted, in `owners`."""
        if self.exact:
            keys, first_indices, counts = np.unique(
                fingerprints, return_index=True, return_counts=True
            )
            owners = owners[first_indices]
        else:
            keys, counts = np.unique(self.keys(fingerprints), return_counts=True)
        return self._addressed(
            block["block"][0], self.hops[0], keys, counts, owners=owners
        )

    def answers(self, messages: DataFrame, hop: int = 0) -> DataFrame:
        """Return each message's corpus-wide duplicate keys and how often they occur in its block."""
        num_tasks = min(2**self.bucket_bits, MAX_TABLE_BUCKETS)
        relays_per_prefix = 2 ** (self.bucket_bits - self.hops[hop])
        if relays_per_prefix == 1:
            buckets = messages.repartition(num_tasks, "bucket").groupBy("bucket")
            return buckets.applyInArrow(
                lambda bucket: release_memory_after(self._answer(bucket)), self.ANSWERS
            )

        salt = pmod(xxhash64("block"), lit(relays_per_prefix))
        salted = messages.withColumn("relay", col("bucket") * relays_per_prefix + salt)
        relays = stage_bucketed(
            salted.repartition(num_tasks, "relay"), "relay", num_tasks
        ).groupBy("relay")
        merged = relays.applyInArrow(
            lambda group: self._merge(group, self.hops[hop + 1]),
            f"{self.MESSAGES}, origins binary",
        )
        responses, _ = checkpoint_with_metrics(self.answers(merged, hop + 1))
        cogrouped = relays.cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda group, response: self._answer(group, response), self.ANSWERS
        )

    def repeated_keys(self, responses: pa.Table) -> np.ndarray:
        """Unpack the keys in a block's responses, aligned with their `totals` and `leads`."""
        keys, offsets = unpack_binary(responses["keys"], self._wire_type)
        if self._wire_type is np.uint64:
            return keys
        buckets = responses["bucket"].to_numpy().astype(np.uint64)
        return np.repeat(buckets << 32, np.diff(offsets)) | keys

    def _addressed(
        self,
        sender: pa.Scalar,
        bits: int,
        keys: np.ndarray,
        counts: np.ndarray,
        **extra_columns: np.ndarray | None,
    ) -> pa.Table:
        """Pack sorted keys into one message per distinct prefix of length `bits`."""
        buckets = keys >> (self._key_bits - bits)
        starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(starts, len(keys))
        nulls = pa.nulls(len(starts), pa.binary())
        columns = {
            "bucket": buckets[starts].astype(np.int64),
            "block": pa.repeat(sender, len(starts)),
            "keys": pack_binary(keys.astype(self._wire_type), offsets),
            "counts": pack_binary(counts.astype(np.uint32), offsets),
        }
        for name, values in extra_columns.items():
            columns[name] = nulls if values is None else pack_binary(values, offsets)
        return pa.table(columns)

    def _merge(self, messages: pa.Table, bits: int) -> pa.Table:
        """Aggregate a relay's messages for the next hop, using the relay id as the block id."""
        keys, offsets = unpack_binary(messages["keys"], self._wire_type)
        unique_keys, codes = np.unique(keys, return_inverse=True)
        counts = np.bincount(codes, unpack_binary(messages["counts"], np.uint32)[0])
        counts = np.minimum(counts, np.iinfo(np.uint32).max)
        doc_ids = block_ids = None
        if self.exact:
            doc_ids, block_ids = _first_occurrences(messages, offsets)
            first_indices = _first_occurrence_indices(codes, doc_ids, block_ids)
            doc_ids = doc_ids[first_indices]
            block_ids = block_ids[first_indices]
        sender = messages["relay"][0]
        return self._addressed(
            sender, bits, unique_keys, counts, owners=doc_ids, origins=block_ids
        )

    def _answer(
        self, messages: pa.Table, responses: pa.Table | None = None
    ) -> pa.Table:
        """Respond using local counts in a bucket, or the next hop's `responses` in a relay."""
        keys, offsets = unpack_binary(messages["keys"], self._wire_type)
        unique_keys, codes = factorize(keys)
        counts, _ = unpack_binary(messages["counts"], np.uint32)
        if responses is None:
            totals = np.bincount(codes, counts)
            has_first = np.ones(len(unique_keys), bool)
        else:
            duplicate_keys = self.repeated_keys(responses)
            totals = look_up(
                unique_keys,
                duplicate_keys,
                unpack_binary(responses["totals"], np.float32)[0],
                1,
            )
            has_first = look_up(
                unique_keys,
                duplicate_keys,
                unpack_binary(responses["leads"], bool)[0],
                0,
            )
        duplicate_indices = np.flatnonzero((totals > 1)[codes])
        codes = codes[duplicate_indices]
        is_first = np.zeros(len(duplicate_indices), bool)
        if self.exact:
            doc_ids, block_ids = _first_occurrences(messages, offsets)
            first_indices = _first_occurrence_indices(
                codes, doc_ids[duplicate_indices], block_ids[duplicate_indices]
            )
            is_first[first_indices] = has_first[codes[first_indices]]
        offsets = duplicate_indices.searchsorted(offsets)
        columns = {
            "bucket": messages["bucket"],
            "block": messages["block"],
            "keys": pack_binary(keys[duplicate_indices], offsets),
            "totals": pack_binary(totals[codes].astype(np.float32), offsets),
            "leads": pack_binary(is_first, offsets),
            "found": np.diff(lengths_to_offsets(counts[duplicate_indices])[offsets]),
        }
        return pa.table(columns).filter(np.diff(offsets) > 0)


def _first_occurrences(
    messages: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document and block ids where each sender first saw each key (exact mode only)."""
    doc_ids, _ = unpack_binary(messages["owners"], np.int64)
    if "origins" in messages.column_names:
        return doc_ids, unpack_binary(messages["origins"], np.int64)[0]
    return doc_ids, np.repeat(messages["block"].to_numpy(), np.diff(offsets))


def _first_occurrence_indices(
    codes: np.ndarray, owners: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest (document id, block id) for each code, ordered by code."""
    order = np.lexsort((origins, owners, codes))
    return order[run_start_mask(codes[order])]
