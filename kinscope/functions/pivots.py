"""The geometry of cells: each unit vector belongs to the cell of its nearest pivot."""

from collections.abc import Iterator
from math import ceil

import numpy as np

from kinscope.functions.matching import (
    TIE_MARGIN,
    best_matches,
    leading,
    single_precision_error,
)
from kinscope.functions.matrices import sum_by_label, unit_rows

PIVOT_PASSES = 3
# Within a task, members are grouped once more, into leaves of about this many.
LEAF_ROWS = 256
# So many queries at a time are sent on to other leaves, which bounds the list of their visits.
ROUTED_QUERIES = 16_384
# Stands for the cosine of a place in a list that is still empty.
VACANT = -2.0
# Scores are computed for about this many pairs at a time.
CHUNK_PAIRS = 524_288
# Bounds are widened by this much, which is more than rounding errors and tied scores amount to.
SLACK = 1e-7


def score_chunks(
    rows: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of `rows`, each with its dot products against all of `others`."""
    step = max(CHUNK_PAIRS // max(len(others), 1), 32)
    for start in range(0, len(rows), step):
        yield slice(start, start + step), rows[start : start + step] @ others.T


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, count: int = 1) -> np.ndarray:
    """The numbers of each row's `count` nearest pivots, in no particular order."""
    nearest = np.empty((len(rows), count), np.int32)
    for chunk, scores in score_chunks(rows, pivots):
        if count == 1:
            nearest[chunk, 0] = scores.argmax(axis=1)
        else:
            nearest[chunk] = scores.argpartition(-count, axis=1)[:, -count:]
    return nearest


def fit_pivots(rows: np.ndarray, count: int, min_members: int) -> np.ndarray:
    """Up to `count` pivots for the rows that one task holds, by spherical k-means.

    Pivots start on random rows, so dense regions get more of them. A pivot with too few rows is
    dropped, which only adds to the other cells.
    """
    pivots = np.random.default_rng(0).choice(rows, count, replace=False)
    for _ in range(PIVOT_PASSES):
        sums = sum_by_label(rows, nearest_pivots(rows, pivots)[:, 0], len(pivots))
        pivots = unit_rows(np.where(sums.any(axis=1, keepdims=True), sums, pivots))
    members = np.bincount(nearest_pivots(rows, pivots)[:, 0], minlength=len(pivots))
    return pivots[members >= min(min_members, members.max())]


def reachable_cells(
    queries: np.ndarray,
    floors: np.ndarray,
    homes: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The cells beside their `homes` where queries might find a cosine at or above their floor.

    Returns how many each query has, and the cells of all queries one after another. A cell is
    ruled out if the cone of such vectors around the query misses the cone around the cell's
    pivot that holds its members, or stays on the near side of the plane between the two pivots.
    """
    angles = np.arccos((floors - SLACK).clip(-1, 1))[:, None]
    reach = np.where(angles < np.pi / 2, np.sin(angles), 2)
    used, home_numbers = np.unique(homes, return_inverse=True)
    apart = np.array([np.linalg.norm(pivots - pivots[home], axis=1) for home in used])
    counts, cells = [], []
    for chunk, scores in score_chunks(queries, pivots):
        own = np.arange(len(scores)), homes[chunk]
        allowed = reach[chunk] * apart[home_numbers[chunk]] + SLACK**2
        crosses_plane = scores[own][:, None] - scores <= allowed
        crosses_plane[own] = False
        query, cell = crosses_plane.nonzero()
        gap = np.arccos(scores[query, cell].clip(-1, 1)) - radii[cell]
        meets_cone = gap <= angles[chunk][query, 0] + SLACK
        counts.append(np.bincount(query[meets_cone], minlength=len(scores)))
        cells.append(cell[meets_cone].astype(np.int32))
    return np.concatenate(counts), np.concatenate(cells)


def might_reach(
    queries: np.ndarray, floors: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Which queries may have a member at or above their floor, judged in single precision.

    The margin covers the worst error of that arithmetic, so no such query is missed.
    """
    peaks = np.empty(len(queries))
    rough = (np.asarray(side, np.float32) for side in (queries, members))
    for chunk, scores in score_chunks(*rough):
        peaks[chunk] = scores.max(axis=1, initial=-np.inf)
    return peaks >= floors - single_precision_error(members.shape[1])


def best_by_leaves(
    queries: np.ndarray, floors: np.ndarray, members: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """`best_matches` for at least one query and member, as far down as each query's floor.

    A query is scored against its nearest leaf first. That raises its floor, which then rules out
    other leaves as it rules out cells.
    """
    pivots = fit_pivots(members, ceil(len(members) / LEAF_ROWS), count)
    leaves = nearest_pivots(members, pivots)[:, 0]
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, leaves, angles_between(members, pivots[leaves]))
    contents = _by_label(np.arange(len(members)), leaves, len(pivots))
    places = np.zeros((len(queries), count), int)
    cosines = np.full((len(queries), count), VACANT)
    floors, rough = floors.copy(), queries.astype(np.float32)

    def visit(askers: np.ndarray, targets: np.ndarray) -> None:
        for asking, leaf in zip(_by_label(askers, targets, len(pivots)), contents):
            asking = asking[
                might_reach(rough[asking], floors[asking] - TIE_MARGIN, members[leaf])
            ]
            if len(asking):
                new_places, new_cosines = best_matches(
                    queries[asking], members[leaf], count
                )
                both = np.hstack([places[asking], leaf[new_places]])
                scores = np.hstack([cosines[asking], new_cosines])
                scores = np.take_along_axis(scores, both.argsort(kind="stable"), axis=1)
                places[asking], cosines[asking] = leading(np.sort(both), scores, count)
                floors[asking] = np.maximum(floors[asking], cosines[asking, -1])

    homes = nearest_pivots(queries, pivots)[:, 0]
    visit(np.arange(len(queries)), homes)
    for some in np.array_split(
        homes.argsort(kind="stable"), ceil(len(queries) / ROUTED_QUERIES)
    ):
        visits, others = reachable_cells(
            queries[some], floors[some], homes[some], pivots, radii
        )
        visit(np.repeat(some, visits), others)
    return places, cosines


def angles_between(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The angle between each unit row and its counterpart."""
    return np.arccos(np.einsum("ij,ij->i", rows, others).clip(-1, 1))


def _by_label(
    values: np.ndarray, labels: np.ndarray, label_count: int
) -> list[np.ndarray]:
    order = labels.astype(np.min_scalar_type(label_count)).argsort(kind="stable")
    return np.split(
        values[order], np.bincount(labels, minlength=label_count).cumsum()[:-1]
    )
