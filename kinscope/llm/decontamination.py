"""Detect benchmark contamination in training documents with MinHash containment search.

A ten-shingle item has near-zero Jaccard similarity with a long document that fully contains it, so
no single signature length suits all documents. Documents are partitioned by size (Zhu et al., VLDB
2016), and each partition uses a one-permutation MinHash (Li et al., NIPS 2012) with enough bins for
the shortest item. Item signatures are computed once per partition. Candidate pairs whose signatures
match in enough bins are then verified against their full shingle sets.

Almost all bins in a corpus match no item. A size-bounded bitmap filters them out while document
signatures are computed, so they are not shuffled even if the benchmark is too large to broadcast.

Case and ASCII punctuation are ignored. Shingles are compared by 64-bit fingerprints.
"""

import string
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, expm1, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sqrt,
)

from kinscope.llm.arrays import (
    ArrowColumn,
    pack_binary,
    run_start_mask,
    slice_text_batches,
    unpack_binary,
)
from kinscope.llm.tables import (
    row_key,
    broadcast_with_class,
    stage_with_metrics,
    exclude_rows,
)
from kinscope.llm.words import shingle_sets
from kinscope.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.5
# Maximum false negative probability per pair. It is lower for pairs above the threshold.
MISS_RATE = 1e-4
# Maximum total size of the item texts for a broadcast join.
BROADCAST_ITEM_BYTES = 32 << 20
# Bitmap bits per item shingle, with the total capped at 2 ** MAX_BITMAP_BITS (32 MiB). A denser
# bitmap passes more false positives to the join but never drops a match.
BITS_PER_SHINGLE = 256
MAX_BITMAP_BITS = 28
# Number of low bits of a MinHash value that also encode its size partition.
_PARTITION_BITS = 6

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def find_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return (doc_id, row_key, item_ids, containment) for documents containing a benchmark item.

    A document contains an item (item_id, text) if it has at least a `threshold` fraction of the
    item's shingles; `containment` is the highest such fraction. A text shorter than a shingle is
    treated as a single shingle, so such an item only matches a document with exactly those words.
    Null texts and texts without words never match. Duplicate rows in either input are reported once.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold lies in (0, 1] and the miss rate in (0, 1)")
    ratio = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(
        col("doc_id").cast("bigint"), row_key(), col("text").cast("string")
    )

    @arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(_normalized_shingle_sets(texts, shingle_words)[1]))

    items = items.selectExpr("bigint(item_id)", "string(text)").distinct()
    items = items.withColumns(
        {"item": monotonically_increasing_id(), "size": count_shingles("text")}
    )
    items, item_metrics = stage_with_metrics(
        items,
        shortest="min(nullif(size, 0))",
        total="sum(size)",
        bytes="sum(octet_length(text))",
    )
    search = _ContainmentSearch(
        shingle_words, ratio, miss_rate, item_metrics["shortest"] or 1
    )

    candidates, candidate_metrics = stage_with_metrics(
        search.candidates(docs, items, item_metrics["total"])
    )
    item_texts = items.selectExpr("item", "struct(item_id, text) AS suspect")
    if item_metrics["bytes"] <= BROADCAST_ITEM_BYTES:
        item_texts = broadcast_if_small(item_texts, item_metrics["rows"])
    candidate_items = candidates.join(item_texts, "item").groupBy("row_key")
    candidate_items = candidate_items.agg(collect_list("suspect").alias("suspects"))
    candidate_keys = broadcast_if_small(
        candidates.select("row_key"), candidate_metrics["rows"]
    )
    candidate_docs = (
        docs.join(candidate_keys, "row_key", "left_semi")
        .distinct()
        .join(candidate_items, "row_key")
    )
    schema = "doc_id bigint, row_key bigint, item_ids array<bigint>, containment double"
    return candidate_docs.mapInArrow(lambda batches: search.verify(batches), schema)


def flag_contamination(
    docs: DataFrame, items: DataFrame, **settings: float
) -> DataFrame:
    """Return (doc_id, contaminated, item_ids, containment) per row. See `find_contaminated`."""
    contaminated = find_contaminated(docs, items, **settings).toDF(
        "leak_id", "key", "item_ids", "containment"
    )
    contaminated, _ = stage_with_metrics(contaminated)
    doc_keys = docs.select("doc_id", row_key())
    return doc_keys.join(
        contaminated, expr("doc_id <=> leak_id AND row_key = key"), "left"
    ).selectExpr(
        "doc_id",
        "key IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **settings: float
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns. See `find_contaminated`."""
    return exclude_rows(docs, find_contaminated(docs, items, **settings))


def _normalized_shingle_sets(
    texts: ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(pc.utf8_lower(texts), np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return shingle_sets(pack_binary(normalized, offsets), shingle_words)


def _build_bitmap(index: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with a bit set for each `minimum` in the index."""
    bits = min(max((num_shingles * BITS_PER_SHINGLE).bit_length(), 6), MAX_BITMAP_BITS)
    positions = index.selectExpr(
        f"shiftright(minimum, {_PARTITION_BITS}) & {2**bits - 1} AS place"
    )
    words = positions.groupBy(expr("place DIV 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(place % 64))) AS value")
    )
    words = words.toArrow()
    bitmap = np.zeros(2**bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["value"].to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = (hashes >> _PARTITION_BITS) & (64 * len(bitmap) - 1)
    return ((bitmap[positions >> 6] >> (positions & 63)) & 1).astype(bool)


class _ContainmentSearch:
    """MinHash search. Partition p holds sets of up to 2 ** p shingles in 2 ** (p + spare_bits) bins."""

    def __init__(
        self,
        shingle_words: int,
        ratio: Fraction,
        miss_rate: float,
        min_item_shingles: int,
    ):
        self.shingle_words = shingle_words
        self.ratio = ratio
        self.miss_rate = miss_rate
        self.spare_bits = -30
        while (1 - self.agreement) ** ceil(ratio * min_item_shingles) > miss_rate:
            self.spare_bits += 1

    @property
    def agreement(self) -> float:
        """A lower bound on the probability that a shared shingle is its bin's minimum in both sets.

        An item can be 1 / ratio times the size of a document containing it, and so can their union.
        """
        shingles_per_bin = 2.0**-self.spare_bits / self.ratio
        return -expm1(-shingles_per_bin) / shingles_per_bin

    def candidates(
        self, docs: DataFrame, items: DataFrame, num_item_shingles: int
    ) -> DataFrame:
        """Return (row_key, item) pairs with enough matching signature bins to suggest containment."""
        # A shingle takes at least two bytes of text.
        max_doc_bytes = docs.agg(F.max(octet_length("text"))).first()[0] or 0
        partitions = explode(sequence(lit(0), lit((max_doc_bytes // 2).bit_length())))
        # Chernoff bound on how far the number of matching bins can fall below its expected value.
        expected_matches = col("size") * float(self.ratio) * self.agreement
        min_matches = (
            expected_matches - sqrt(-2 * log(self.miss_rate) * expected_matches)
        ).alias("needed")
        partitioned_items = items.select(
            "item", min_matches, "text", partitions.alias("partition")
        )
        index, metrics = stage_with_metrics(self._signatures(partitioned_items))
        bitmap = broadcast_with_class(
            docs.sparkSession, _build_bitmap(index, num_item_shingles)
        )
        doc_texts = docs.selectExpr("row_key", "text", "int(NULL) AS partition")
        signatures = self._signatures(doc_texts, bitmap)
        matches = signatures.join(broadcast_if_small(index, metrics["rows"]), "minimum")
        match_counts = matches.groupBy("row_key", "item", "needed").count()
        return match_counts.filter("count >= needed").select("row_key", "item")

    def _signatures(
        self, rows: DataFrame, bitmap: Broadcast | None = None
    ) -> DataFrame:
        """Compute each text's MinHash signature as one row per non-empty bin.

        A null `partition` defaults to the text's own size partition. If `bitmap` is given, only
        bins whose minimum is set in the bitmap are returned.
        """
        passthrough = rows.drop("text", "partition")

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                shingles, offsets = _normalized_shingle_sets(
                    batch["text"], self.shingle_words
                )
                sizes = np.diff(offsets)
                default_partitions = np.frexp(np.maximum(sizes - 1, 0))[1]
                partitions = pc.coalesce(
                    batch["partition"], pa.array(default_partitions)
                ).to_numpy()
                shifts = (64 - np.clip(partitions + self.spare_bits, 1, 64)).astype(
                    np.uint64
                )
                # The leading bits identify the bin, so its minimum comes first in a sorted set.
                is_minimum = run_start_mask(shingles >> np.repeat(shifts, sizes))
                is_minimum[offsets[:-1][sizes > 0]] = True
                join_keys = shingles.view(np.int64) ^ np.repeat(partitions, sizes)
                if bitmap:
                    is_minimum &= _bitmap_contains(bitmap.value, join_keys)
                min_indices = np.flatnonzero(is_minimum)
                minhashes = pa.ListArray.from_arrays(
                    min_indices.searchsorted(offsets), join_keys[min_indices]
                )
                yield batch.drop_columns(["text", "partition"]).append_column(
                    "minima", minhashes
                )

        signatures = rows.mapInArrow(
            compute_signatures,
            passthrough.selectExpr("*", "array(0L, NULL) AS minima").schema,
        )
        return signatures.select(
            *passthrough.columns, explode("minima").alias("minimum")
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep documents whose exact containment of an item in `suspects` meets the threshold."""
        for batch in slice_text_batches(batches):
            doc_shingles, doc_offsets = _normalized_shingle_sets(
                batch["text"], self.shingle_words
            )
            candidate_items = batch["suspects"].flatten()
            item_shingles, item_offsets = _normalized_shingle_sets(
                candidate_items.field("text"), self.shingle_words
            )
            doc_indices = batch["suspects"].value_parent_indices()
            item_sizes = np.diff(item_offsets)
            doc_indices = doc_indices.to_numpy()
            overlaps = np.zeros_like(item_sizes)
            for pair, row in enumerate(doc_indices):
                doc_set = doc_shingles[doc_offsets[row] : doc_offsets[row + 1]]
                item_set = item_shingles[item_offsets[pair] : item_offsets[pair + 1]]
                overlaps[pair] = (
                    doc_set.searchsorted(item_set, "right")
                    - doc_set.searchsorted(item_set)
                ).sum()
            is_match = (
                self.ratio.denominator * overlaps >= self.ratio.numerator * item_sizes
            )
            max_containment = np.zeros(len(batch))
            np.maximum.at(
                max_containment,
                doc_indices[is_match],
                (overlaps / item_sizes)[is_match],
            )
            ids = pa.table(
                {"row": doc_indices, "id": candidate_items.field("item_id")}
            ).filter(is_match)
            ids = ids.sort_by([("row", "ascending"), ("id", "ascending")])[
                "id"
            ].combine_chunks()
            item_ids = pa.ListArray.from_arrays(
                doc_indices[is_match].searchsorted(range(len(batch) + 1)), ids
            )
            result = batch.select(["doc_id", "row_key"]).append_column(
                "item_ids", item_ids
            )
            yield result.append_column("containment", pa.array(max_containment)).filter(
                max_containment > 0
            )
