"""K-means segments of embeddings that come out the same on every run and every cluster.

MLlib's k-means makes one attempt, from a start that depends on how rows are partitioned. Here
several k-means++ starts are drawn from all rows and refined side by side, in the same passes.
Centres are an array by start, segment and slot, in which a centre still to be drawn is NaN.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from kinscope.functions.matching import normalize_embeddings
from kinscope.functions.matrices import sum_by_label, normalize_rows
from kinscope.operators.shards import ShardedVectors
from kinscope.rules import EMBEDDING_WIDTH
from kinscope.session import create_small_dataframe
from kinscope.sources.workspace import checkpointed, checkpoint_and_count

NUM_SEGMENTS = 8
NUM_INITS = 8
MAX_PASSES = 300
# A start has settled when no more than this share of accounts would change segment.
CONVERGENCE_THRESHOLD = 0.01
# Distances that differ by less than this may owe the difference to rounding.
EPSILON = 1e-12

ASSIGNMENT_SCHEMA = "account_id bigint, segment int, distance double"


def segment_accounts(
    embeddings: DataFrame, segments: int = NUM_SEGMENTS, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """(account_id, segment, distance to the segment's mean) for searchable embeddings.

    Vectors count at unit length. Segments are numbered by their smallest account. Raises
    RuntimeError if no start settles within MAX_PASSES.
    """
    copies = [F.min("account_id").alias("account_id"), count("*").alias("copies")]
    weighted = (
        "concat(CAST(embedding AS array<double>), array(double(copies))) AS vector"
    )
    vectors = (
        embeddings.groupBy("embedding").agg(*copies).selectExpr("account_id", weighted)
    )
    vectors, distinct = checkpoint_and_count(vectors)
    if not distinct:
        return create_small_dataframe(embeddings.sparkSession, [], ASSIGNMENT_SCHEMA)

    shards = ShardedVectors(vectors, "account_id", width + 1, distinct)
    seeds = _init_missing_centroids(
        shards, np.full((NUM_INITS, segments, width), np.nan), seed=0
    )
    centres, means = _run_lloyd_iterations(
        shards, seeds[:, ~_is_missing(seeds).any(axis=0)]
    )

    assigned = _assign_segments(embeddings, centres, means).select(
        "account_id", "segment", "distance"
    )
    assigned = checkpointed(assigned)
    founders = dict(assigned.groupBy("segment").min("account_id").collect())
    order = lit(sorted(founders, key=founders.get))
    return assigned.withColumn(
        "segment", array_position(order, col("segment")).cast("int") - 1
    )


def _assign_segments(
    embeddings: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the `segment` of each row's nearest centre, and its `distance` to that one's mean."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = normalize_embeddings(batch, centres.shape[1])
            labels = _nearest_centroids(rows, centres)
            labelled = batch.append_column("segment", pa.array(labels))
            yield labelled.append_column(
                "distance", pa.array(_distances(rows, means[labels]))
            )

    schema = f"{embeddings.schema.toDDL()}, segment int, distance double"
    return embeddings.mapInArrow(assign, schema)


def _init_missing_centroids(
    shards: ShardedVectors, centres: np.ndarray, seed: int
) -> np.ndarray:
    """Draw each start's missing centres, one per pass, until no vector is left to draw."""

    def sooner(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        ours = ours.reshape(len(centres), -1)
        theirs = theirs.reshape(len(centres), -1)
        return np.where(ours[:, :1] <= theirs[:, :1], ours, theirs).ravel()

    centres = centres.copy()
    while (missing := _is_missing(centres)).any():
        race = partial(_sample_centroid_candidates, centres, [seed, int(missing.sum())])
        winners = shards.total(race, sooner).reshape(len(centres), -1)
        drawn = missing.any(axis=1) & np.isfinite(winners[:, 0])
        if not drawn.any():
            break
        centres[drawn, missing.argmax(axis=1)[drawn]] = winners[drawn, 1:]
    return centres


def _sample_centroid_candidates(
    centres: np.ndarray, seed: list[int], shard: int, matrix: np.ndarray
) -> np.ndarray:
    """Per start, the time and the vector of the shard's first arrival.

    A vector arrives at the rate of its accounts times its squared distance to the centres so far,
    so the first of all shards is a k-means++ draw.
    """
    rows = normalize_rows(matrix[:, :-1])
    draw = np.random.default_rng([*seed, shard])
    firsts = []
    for start in centres:
        chosen = start[~_is_missing(start)]
        rates = matrix[:, -1]
        if len(chosen):
            rates = (
                rates * _distances(rows, chosen[_nearest_centroids(rows, chosen)]) ** 2
            )
        never = np.full(len(rows), np.inf)
        times = np.divide(
            draw.exponential(size=len(rows)), rates, never, where=rates > 0
        )
        firsts.append(np.append(times.min(), rows[times.argmin()]))
    return np.concatenate(firsts)


def _run_lloyd_iterations(
    shards: ShardedVectors, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's passes: the centres of the tightest start, and the means of their segments."""

    def sweep(now: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = shards.total(partial(_segment_sums, now, before)).reshape(len(now), -1)
        return totals[:, 0], totals[:, 1:].reshape(*now.shape[:2], -1)

    settled, (_, sums) = [], sweep(centres, centres)
    for number in range(1, MAX_PASSES + 1):
        sizes = sums[..., -1]
        means = sums[..., :-1] / np.where(sizes > 0, sizes, np.nan)[..., None]
        following = _init_missing_centroids(shards, means, seed=number)
        following = np.where(np.isnan(following), centres, following)
        moved, sums = sweep(following, centres)
        is_done = sizes.all(axis=1) & (
            moved <= CONVERGENCE_THRESHOLD * sizes.sum(axis=1)
        )
        # The squared distances of unit vectors to their mean add up to this.
        costs = (sizes * (1 - np.square(means).sum(axis=2))).sum(axis=1)
        settled += zip(costs[is_done], centres[is_done], means[is_done])
        centres = following[~is_done]
        sums = sums[~is_done]
        if is_done.all():
            break
    if not settled:
        raise RuntimeError(f"the segments did not settle in {MAX_PASSES} passes")
    return min(settled, key=lambda start: start[0])[1:]


def _segment_sums(
    now: np.ndarray, before: np.ndarray, _: int, matrix: np.ndarray
) -> np.ndarray:
    """Per start, the weight that changes segment, then each segment's vector sum and weight."""
    rows = normalize_rows(matrix[:, :-1])
    weights = matrix[:, -1]
    totals = []
    weighted = np.asfortranarray(np.column_stack([rows * weights[:, None], weights]))
    for centres, earlier in zip(now, before):
        labels, old = _nearest_centroids(rows, centres), _nearest_centroids(
            rows, earlier
        )
        movers = np.flatnonzero(labels != old)
        stay, move = (
            _distances(rows[movers], centres[to[movers]]) for to in (old, labels)
        )
        moved = weights[movers] @ (stay - move > EPSILON)
        totals.append(np.append(moved, sum_by_label(weighted, labels, len(centres))))
    return np.concatenate(totals)


def _nearest_centroids(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    closeness = centres @ rows.T - np.square(centres).sum(axis=1, keepdims=True) / 2
    labels = closeness.argmax(axis=0).astype(np.int32)
    # Between centres that all but coincide, only the differences themselves can decide.
    unsure = (closeness > closeness.max(axis=0) - EPSILON).sum(axis=0) > 1
    labels[unsure] = np.argmin(
        [_distances(rows[unsure], centre) for centre in centres], axis=0
    )
    return labels


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = rows - others
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _is_missing(centres: np.ndarray) -> np.ndarray:
    return np.isnan(centres[..., 0])
