"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Pieces of equal length are interchangeable, so the
packing is planned on the histogram of lengths (see `cutting_stock`), and each piece is then
assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, when
from pyspark.sql.types import StructType

from kinscope.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from kinscope.llm.cutting_stock import Configuration, plan_sequences
from kinscope.llm.tables import column, stage_with_metrics
from kinscope.llm.tokens import encode_batches, broadcast_encoder
from kinscope.operators.joins import broadcast_if_small

CAPACITY = 1024

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = StructType().add("sequence_id", "long").add("offset", "long")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces that fit a sequence.

    Returns (doc_id, piece, start, length, ids). Every piece except a document's first has
    `capacity` tokens. `start` is the piece's token offset in the document, and `ids` holds
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    `eos_id`, and duplicate rows each yield their own pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, token_ids, offsets in encode_batches(batches, encoder):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(rows)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pack_binary(
                        token_ids.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    return docs.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and an `offset` within that sequence.

    `length` must be between 1 and `capacity`. Sequences are numbered from 0 and filled contiguously
    from offset 0. Existing `sequence_id` and `offset` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop(*_PLACEMENT_SCHEMA.names)
    piece_struct = struct(*map(column, pieces.columns)).alias("piece")
    df = pieces.select(piece_struct, col("length").cast("bigint")).sortWithinPartitions(
        "length"
    )
    # Equal-length pieces in a partition get consecutive ids, so ranking them only needs counts.
    id_exprs = (
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS number",
    )
    df, _ = stage_with_metrics(df.selectExpr("*", *id_exprs))
    runs = df.groupBy("length", "task").agg(
        expr("min(number) first"), expr("count(*) count")
    )
    runs, metrics = stage_with_metrics(runs)
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in runs.groupBy(valid_length).sum("count").collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length between 1 and {capacity}"
            )
        demand[length] = count
    slot_index = _SlotIndex(plan_sequences(demand), demand)

    preceding_count = "sum(count) OVER (PARTITION BY length ORDER BY task) - count"
    rank_offsets = runs.selectExpr(
        "length", "task", f"{preceding_count} - first AS shift"
    )
    df = df.join(broadcast_if_small(rank_offsets, metrics["rows"]), ["length", "task"])
    ranked = df.withColumn("rank", col("number") + col("shift"))

    @arrow_udf(_PLACEMENT_SCHEMA)
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return slot_index.find(lengths.to_numpy(), ranks.to_numpy())

    return ranked.withColumn("place", assign_slots("length", "rank")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed pieces from `split_into_pieces` in offset order.

    Returns (sequence_id, doc_ids, lengths, ids).
    """
    pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (packed.groupBy("sequence_id").agg(pieces)).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


class _SlotIndex:
    """The slots of a packing plan, indexed by piece length.

    A run is one slot of a configuration across all sequences that use that configuration.
    """

    def __init__(self, plan: Mapping[Configuration, int], demand: np.ndarray):
        runs, first_sequence_id = [], 0
        for lengths, count in sorted(plan.items(), reverse=True):
            offsets = lengths_to_offsets(np.array(lengths)).tolist()
            runs += [
                (length, first_sequence_id, offset, count)
                for length, offset in zip(lengths, offsets)
            ]
            first_sequence_id += count
        _, self.sequences, self.offsets, counts = (
            np.array(sorted(runs), int).reshape(-1, 4).T
        )
        self.before_run = lengths_to_offsets(counts)
        self.before_length = lengths_to_offsets(demand)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
        slots = self.before_length[lengths] + ranks
        runs = self.before_run.searchsorted(slots, "right") - 1
        sequence_ids = self.sequences[runs] + slots - self.before_run[runs]
        return pa.StructArray.from_arrays(
            [sequence_ids, self.offsets[runs]], _PLACEMENT_SCHEMA.names
        )
