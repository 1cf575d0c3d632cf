"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Compute the document frequency of each shingle.
2. Generate token-combination signatures for each document (see `prefixes`). Documents with too many
   unique shingles get none, and identical sets are deduplicated to one representative.
3. Bucket the sets by signature. Each pass compares a few pivots per bucket with the members outside
   their connected component, then removes those pivots from the bucket. The pivot count grows with
   every pass. A bucket is finished once its remaining members all belong to one component.
4. Prune candidate pairs using sketches, which give a lower bound on the size of the symmetric
   difference (Sandes et al., Information Systems 2020). Only pairs that pass this filter are
   verified, so large numbers of template variants just below the threshold are cheap.

Every pair that could merge two components is therefore verified, but a group of n near duplicates
costs about n comparisons rather than a quadratic number. When the pairs themselves are needed,
`similarity_join` verifies every candidate that passes the signature filter. Shingles are compared
by 64-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    least,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from kinscope.llm.arrays import lengths_to_offsets, look_up, pack_binary, unpack_binary
from kinscope.llm.blocks import Blocks, Tally
from kinscope.llm.prefixes import signatures
from kinscope.llm.tables import (
    checkpoint_with_metrics,
    stage_with_metrics,
    choose_task_count,
)
from kinscope.llm.words import shingle_sets
from kinscope.operators.graph import component_labels
from kinscope.operators.joins import broadcast_if_small, join_many_to_one, union_all

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Pivots per bucket: one in the first pass, PIVOTS in the second, then PIVOT_GROWTH times as many.
PIVOTS = 256
PIVOT_GROWTH = 32
# Sketch length in 64-bit words. Each bit is the parity of the number of shingles hashed to it.
SKETCH_WORDS = 16
# Approximate members per salted bucket partition when comparing sketches with the pivots.
PART_MEMBERS = 1_024
# Approximate bucket members per verification tile.
TILE_MEMBERS = 64
_BYTES_PER_SHINGLE = 5

_SETS_SCHEMA = """block bigint, node bigint, doc_id bigint, size bigint, digest binary, shared binary,
           n_own bigint, sketch array<bigint>,
           signatures array<struct<signature: bigint, reach: bigint>>"""
_EDGE_COLUMNS = ["a", "b", "overlap", "either"]
# Sort order for selecting pivots within a bucket.
_PIVOT_SORT_KEY = "struct(size - reach AS lost, node)"


class SimilarityJoin(NamedTuple):
    """All similar pairs in a corpus, with identical sets grouped into equivalence classes."""

    # (class_a, class_b, overlap, similarity), one row per pair of similar classes.
    pairs: DataFrame
    # (doc_id, n_shingles, class_id, n_links) for each input row.
    members: DataFrame


class _SignatureIndex(NamedTuple):
    """Per-document shingle sets, their equivalence classes, and the signatures of each class."""

    ratio: Fraction
    sets: DataFrame
    row_count: int
    classes: DataFrame
    class_count: int
    entries: DataFrame

    def attach(self, rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join documents to a per-class or per-component lookup table, tolerating key skew."""
        return join_many_to_one(
            rows, lookup_df, key, "inner", self.row_count, self.class_count
        )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size) for each input row.

    Each document is represented by its distinct shingles after ASCII lowercasing; a text shorter
    than a shingle counts as one shingle. Two documents share an edge if their Jaccard similarity is
    at least `threshold`, and `component_id` is the smallest id in the connected component. Null or
    blank text has an empty set and no edges. Duplicate rows are treated like any other exact
    duplicates, and a component's id is null only if all its members' ids are null.
    """
    groups = _assign_components(Blocks.of(docs), threshold, shingle_words)
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with null ids sorted last and ties broken by input order.
    """
    blocks = Blocks.of(docs, carry=True)
    groups = _assign_components(blocks, threshold, shingle_words)

    def deduplicate_block(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        deduplicated = rows.filter(
            pc.invert(pc.is_in(rows["position"], duplicates["node"].combine_chunks()))
        )
        return deduplicated.drop_columns(["block", "position", "doc_id"])

    duplicates = groups.filter("node <> leader").select("block", "node")
    return blocks.as_input(
        blocks.apply_with(duplicates, deduplicate_block, "text string", carry=True)
    )


def similarity_join(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> SimilarityJoin:
    """Return every edge defined by `near_duplicate_groups`, with its exact overlap and similarity.

    A class is identified by its smallest id, which is null only if all its ids are null. `class_a`
    is the smaller id of a pair, nulls first. `n_links` counts the other rows similar to a row,
    including exact duplicates and repeated rows. Null or blank text forms a singleton class with
    no edges.

    Exact duplicates add no comparisons, but n distinct, mutually similar texts produce
    n (n - 1) / 2 pairs, which are verified in tiles of bounded size. Prefer `near_duplicate_groups`
    unless the individual pairs are needed.
    """
    index = _index(Blocks.of(docs), threshold, shingle_words)
    edges = _verify(
        _all_candidate_pairs(index.entries, index.ratio), index.sets, index.ratio
    )
    edges, metrics = stage_with_metrics(edges)
    indexed = index.sets.filter("digest IS NOT NULL")
    singletons = index.sets.filter("digest IS NULL")
    class_stats = indexed.groupBy("digest").agg(
        expr("struct(min(doc_id) id, count(*) copies) class")
    )
    classes, _ = stage_with_metrics(index.classes.join(class_stats, "digest"))
    for endpoint in ("a", "b"):
        class_lookup = classes.selectExpr(
            f"stand_in AS {endpoint}", f"class AS of_{endpoint}"
        )
        edges = join_many_to_one(
            edges, class_lookup, endpoint, "inner", metrics["rows"], index.class_count
        )
    pairs = edges.withColumn("ids", sort_array(array("of_a.id", "of_b.id"))).selectExpr(
        "ids[0] AS class_a",
        "ids[1] AS class_b",
        "overlap",
        "overlap / either AS similarity",
    )

    endpoints = edges.selectExpr(
        "stack(2, a, of_b.copies, b, of_a.copies) AS (stand_in, copies)"
    )
    neighbour_counts = endpoints.groupBy("stand_in").agg(
        F.sum("copies").alias("others")
    )
    classes = classes.join(neighbour_counts, "stand_in", "left").selectExpr(
        "digest",
        "class.id AS class_id",
        "class.copies - 1 + coalesce(others, 0) AS n_links",
    )
    singletons = singletons.selectExpr(
        "doc_id", "size", "doc_id AS class_id", "0L AS n_links"
    )
    members = (
        index.attach(indexed, classes, "digest")
        .select(singletons.columns)
        .union(singletons)
    )
    return SimilarityJoin(pairs, members.withColumnRenamed("size", "n_shingles"))


def _assign_components(
    blocks: Blocks, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's block, node, doc_id and size, with its component's id, size and leader."""
    index = _index(blocks, threshold, shingle_words)
    docs = index.sets.select("block", "node", "doc_id", "size", "digest")
    indexed = docs.filter("digest IS NOT NULL")
    singletons = docs.filter("digest IS NULL")
    labels = _find_connected_components(index.entries, index.sets, index.ratio)
    labels = labels.selectExpr("node AS stand_in", "component")

    classes = index.classes.join(labels, "stand_in", "left").selectExpr(
        "digest", "coalesce(component, stand_in) AS component"
    )
    indexed, _ = stage_with_metrics(index.attach(indexed, classes, "digest"))
    components = indexed.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        expr("min(struct(doc_id IS NULL, doc_id, node)).node AS leader"),
    )
    singletons = singletons.selectExpr(
        "*", "doc_id component_id", "1L component_size", "node leader"
    )
    return union_all([index.attach(indexed, components, "component"), singletons])


def _index(blocks: Blocks, threshold: float, shingle_words: int) -> _SignatureIndex:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1], and a shingle has at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets, set_metrics = _build_shingle_sets(blocks, ratio, shingle_words)
    by_digest = sets.filter("digest IS NOT NULL").groupBy("digest")
    classes, class_metrics = stage_with_metrics(
        by_digest.agg(F.min("node").alias("stand_in"))
    )
    representatives = broadcast_if_small(
        classes.selectExpr("stand_in AS node"), class_metrics["rows"]
    )
    entries = sets.join(representatives, "node", "left_semi").selectExpr(
        "node", "size", "inline(signatures)", "node AS component", "1L AS weight"
    )
    return _SignatureIndex(
        ratio, sets, set_metrics["rows"], classes, class_metrics["rows"], entries
    )


def _build_shingle_sets(
    blocks: Blocks, ratio: Fraction, shingle_words: int
) -> tuple[DataFrame, dict]:
    """Build one `_SETS_SCHEMA` row per document, with a null digest if it cannot have a match."""
    tally = Tally.sized_for(blocks.size // _BYTES_PER_SHINGLE)

    def extract_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(pc.ascii_lower(rows["text"]), shingle_words)

    def build_block_sets(rows: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        tokens, offsets = extract_shingles(rows)
        totals, _ = unpack_binary(shingle_counts["totals"], np.float32)
        frequencies = look_up(
            tally.keys(tokens), tally.repeated_keys(shingle_counts), totals, 1
        )
        return _build_sets_table(rows, tokens, frequencies, offsets, ratio)

    messages = blocks.apply(
        lambda rows: tally.messages(rows, extract_shingles(rows)[0]), Tally.MESSAGES
    )
    shingle_counts, _ = checkpoint_with_metrics(tally.answers(messages).drop("leads"))
    return stage_with_metrics(
        blocks.apply_with(shingle_counts, build_block_sets, _SETS_SCHEMA)
    )


def _build_sets_table(
    rows: pa.Table,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    ratio: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    is_shared = frequencies > 1
    shared_counts = np.diff(lengths_to_offsets(is_shared)[offsets])
    is_candidate = (sizes > 0) & (
        ratio.denominator * shared_counts >= ratio.numerator * sizes
    )
    digests, seen_digests = [None] * len(rows), set()
    keys = [tokens[:0]]
    overlap_bounds = [sizes[:0]]
    signature_counts = np.zeros_like(sizes)
    sketches = [None] * len(rows)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_digest(tokens[doc_slice])
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            shared_indices = offsets[row] + np.flatnonzero(is_shared[doc_slice])
            doc_keys, doc_bounds = signatures(
                tokens[shared_indices],
                frequencies[shared_indices],
                int(sizes[row]),
                ratio,
            )
            keys.append(doc_keys)
            overlap_bounds.append(doc_bounds)
            signature_counts[row], sketches[row] = len(doc_keys), _build_parity_sketch(
                tokens[shared_indices]
            )
    fields = [np.concatenate(keys).view(np.int64), np.concatenate(overlap_bounds)]
    entries = pa.StructArray.from_arrays(fields, ["signature", "reach"])
    shared_tokens = tokens[is_shared & np.repeat(signature_counts > 0, sizes)]
    return pa.table(
        {
            "block": rows["block"],
            "node": rows["position"],
            "doc_id": rows["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pack_binary(
                shared_tokens,
                lengths_to_offsets(shared_counts * (signature_counts > 0)),
            ),
            "n_own": sizes - shared_counts,
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "signatures": pa.ListArray.from_arrays(
                lengths_to_offsets(signature_counts), entries
            ),
        }
    )


def _build_parity_sketch(tokens: np.ndarray) -> np.ndarray:
    num_bits = 64 * SKETCH_WORDS
    return np.packbits(
        np.bincount((tokens % num_bits).view(int), minlength=num_bits) & 1
    ).view(np.int64)


def _find_connected_components(
    entries: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return (node, component, weight) for nodes with an edge; `weight` is the component size."""
    labels = entries.select("node", "component", "weight").limit(0)
    edge_dfs = []
    pivot_count = 1
    while True:
        buckets, bucket_metrics = stage_with_metrics(
            _find_active_buckets(entries, ratio), largest="max(members)"
        )
        if not bucket_metrics["rows"]:
            return labels
        join_on_signature = partial(
            join_many_to_one,
            key="signature",
            max_rows_per_key=bucket_metrics["largest"],
            max_keys=bucket_metrics["rows"],
        )
        entries = join_on_signature(entries, buckets).filter(
            _meets_threshold_sql("reach", "size + smallest", ratio)
        )
        entries, entry_metrics = stage_with_metrics(_deduplicate_buckets(entries))
        pivots, _ = stage_with_metrics(_choose_pivots(entries, pivot_count))

        edge_dfs.append(
            stage_with_metrics(
                _verify(
                    _pivot_candidate_pairs(entries, pivots, sets, ratio), sets, ratio
                )
            )[0]
        )
        labels, label_count = _label_components(union_all(edge_dfs))

        last_pivots = pivots.filter(f"rank = {pivot_count}").selectExpr(
            "signature", f"{_PIVOT_SORT_KEY} AS last"
        )
        remaining = join_on_signature(entries, last_pivots).filter(
            f"component <=> heaviest OR {_PIVOT_SORT_KEY} > last"
        )
        remaining = remaining.select("node", "size", "signature", "reach")
        entries = join_many_to_one(
            remaining, labels, "node", "left", entry_metrics["rows"], label_count
        )
        entries = entries.fillna({"weight": 1})
        entries = entries.withColumn("component", coalesce("component", "node"))
        pivot_count = PIVOTS * PIVOT_GROWTH ** (len(edge_dfs) - 1)


def _meets_threshold_sql(overlap: str, size_sum: str, ratio: Fraction) -> str:
    """Build a SQL predicate that tests whether an overlap meets the Jaccard threshold."""
    numerator, denominator = ratio.as_integer_ratio()
    return f"{numerator + denominator} * {overlap} >= {numerator} * ({size_sum})"


def _find_active_buckets(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the buckets that could still merge two components.

    `heaviest` is a bucket's largest component, and `roster` is a fingerprint of its members.
    """
    buckets = entries.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        expr(f"count(*) DIV {TILE_MEMBERS} + 1 AS tiles"),
        expr("max_by(component, weight) FILTER (WHERE weight > 1) AS heaviest"),
        expr("bit_xor(xxhash64(node)) AS roster"),
        expr("min(component) <> max(component) AS is_mixed"),
        expr(
            f"{_meets_threshold_sql('max(reach)', '2 * min(size)', ratio)} AS is_within_reach"
        ),
    )
    return buckets.filter("is_mixed AND is_within_reach").drop(
        "is_mixed", "is_within_reach"
    )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, such as those produced by a shared passage."""
    rekeyed = entries.withColumn("signature", xxhash64("roster", "heaviest")).drop(
        "roster"
    )
    return rekeyed.groupBy(rekeyed.drop("reach").columns).agg(
        F.max("reach").alias("reach")
    )


def _choose_pivots(entries: DataFrame, count: int) -> DataFrame:
    """Select up to `count` pivots per bucket from outside its largest component.

    Members with the smallest `size - reach` rank first, as they are closest to all the others.
    """
    pivot_window = Window.partitionBy("signature").orderBy(expr("size - reach"), "node")
    eligible = entries.filter("NOT component <=> heaviest")
    ranked = eligible.withColumn("rank", row_number().over(pivot_window))
    return ranked.filter(f"rank <= {count}")


def _pivot_candidate_pairs(
    entries: DataFrame, pivots: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return (tile, pivot, node) per candidate pair, co-locating a group's pairs in few tiles."""
    sketches = (
        sets.filter("sketch IS NOT NULL")
        .select("node", "n_own", "sketch")
        .hint("merge")
    )
    members, pivots = (df.join(sketches, "node") for df in (entries, pivots))
    max_salt = f"members DIV {PART_MEMBERS}"
    members = members.withColumn("part", expr(f"pmod(xxhash64(node), {max_salt} + 1)"))
    pivots = pivots.selectExpr(
        "signature",
        f"explode(sequence(0L, {max_salt})) AS part",
        *(f"{name} AS p_{name}" for name in pivots.columns),
    )
    # Compare two pivots of the same bucket only once, with the earlier one as the pivot.
    is_after_pivot = """component <=> heaviest OR size - reach > p_size - p_reach
                  OR size - reach = p_size - p_reach AND node > p_node"""
    overlap_filter = _meets_threshold_sql(
        "least(reach, p_reach)", "size + p_size", ratio
    )
    xor_bit_counts = "zip_with(sketch, p_sketch, (a, b) -> bit_count(a ^ b))"
    hamming_distance = f"aggregate({xor_bit_counts}, 0, (total, bits) -> total + bits)"
    max_overlap = f"shiftright(size - n_own + p_size - p_n_own - {hamming_distance}, 1)"
    sketch_filter = _meets_threshold_sql(max_overlap, "size + p_size", ratio)
    tile_offset = f"pmod(xxhash64(node), tiles) + tiles * ((p_rank - 1) DIV {PIVOTS})"
    pairs = (
        members.join(pivots.hint("merge"), ["signature", "part"])
        .filter(
            f"component <> p_component AND ({is_after_pivot}) AND {overlap_filter} AND {sketch_filter}"
        )
        .selectExpr(
            f"signature + ({tile_offset}) * if(signature < 0, 1, -1) AS tile",
            "p_node AS pivot",
            "node",
        )
    )
    return pairs.groupBy("pivot", "node").agg(F.min("tile").alias("tile"))


def _all_candidate_pairs(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Return (tile, pivot, node) for every candidate pair. A tile pairs two bucket partitions."""
    buckets, metrics = stage_with_metrics(
        _find_active_buckets(entries, ratio), largest="max(members)"
    )
    join_bounds = metrics["largest"], metrics["rows"]
    entries = join_many_to_one(entries, buckets, "signature", "inner", *join_bounds)
    entries = entries.filter(
        _meets_threshold_sql("reach", "size + smallest", ratio)
    ).selectExpr(
        "signature", "node", "size", "reach", "pmod(xxhash64(node), tiles) AS part"
    )
    entries, _ = stage_with_metrics(entries)
    bucket_partitions = entries.groupBy(
        "signature", col("part").alias("other_part")
    ).agg(collect_list(struct("node", "size", "reach")).alias("others"))
    replicated_entries = entries.withColumn(
        "other_part", expr("explode(sequence(0L, part))")
    )
    overlap_filter = _meets_threshold_sql(
        "least(reach, p.reach)", "size + p.size", ratio
    )
    pairs = replicated_entries.join(
        bucket_partitions, ["signature", "other_part"]
    ).selectExpr(
        "xxhash64(signature, part, other_part) AS tile",
        f"explode(filter(others, p -> (other_part < part OR p.node < node) AND {overlap_filter}).node) a",
        "node AS b",
    )
    endpoints = least("a", "b").alias("pivot"), greatest("a", "b").alias("node")
    return pairs.groupBy(*endpoints).agg(F.min("tile").alias("tile"))


def _verify(candidates: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the similar pairs (a, b) with intersection (`overlap`) and union (`either`) sizes.

    Each set is shuffled once per tile rather than once per candidate pair.
    """
    members = candidates.groupBy("tile", "node").agg(
        collect_list("pivot").alias("pivots")
    )
    members, metrics = stage_with_metrics(members, pairs="sum(size(pivots))")
    pivots = members.selectExpr("tile", "explode(pivots) AS node").distinct()
    tile_nodes = union_all([members, pivots])
    required_nodes = broadcast_if_small(
        tile_nodes.select("node"), metrics["rows"] + metrics["pairs"]
    )
    required_sets = sets.select("node", "size", "shared").join(
        required_nodes, "node", "left_semi"
    )
    num_partitions = choose_task_count(sets.sparkSession, metrics["pairs"], 20_000)
    tiles = tile_nodes.join(required_sets, "node").repartition(num_partitions, "tile")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, pivot_cache = None, {}
        for batch in batches:
            tokens, offsets = unpack_binary(batch["shared"], np.uint64)
            columns = (
                batch[name].to_pylist() for name in ("tile", "node", "size", "pivots")
            )
            edges = []
            for tile, node, size, pivots, (start, end) in zip(
                *columns, pairwise(offsets)
            ):
                if tile != current_tile:
                    current_tile, pivot_cache = tile, {}
                if pivots is None:
                    pivot_cache[node] = size, tokens[start:end].copy()
                for pivot in pivots or ():
                    pivot_size, pivot_tokens = pivot_cache[pivot]
                    overlap = _intersection_size(tokens[start:end], pivot_tokens)
                    union_size = size + pivot_size - overlap
                    if ratio.denominator * overlap >= ratio.numerator * union_size:
                        edges.append((pivot, node, overlap, union_size))
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T),
                _EDGE_COLUMNS,
            )

    pivots_first = tiles.sortWithinPartitions("tile", isnotnull("pivots"))
    return pivots_first.mapInArrow(
        verify_partition, ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
    )


def _intersection_size(tokens: np.ndarray, other_tokens: np.ndarray) -> int:
    return np.count_nonzero(
        other_tokens.take(other_tokens.searchsorted(tokens), mode="clip") == tokens
    )


def _label_components(edges: DataFrame) -> tuple[DataFrame, int]:
    labels, metrics = stage_with_metrics(
        component_labels(edges.select("a", "b")).toDF("node", "component")
    )
    component_sizes = labels.groupBy("component").agg(F.count("*").alias("weight"))
    label_count = metrics["rows"]
    return (
        join_many_to_one(
            labels, component_sizes, "component", "inner", label_count, label_count
        ),
        label_count,
    )
