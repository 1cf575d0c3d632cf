"""Matching one batch of queries against one block of candidates inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinscope.functions.matrices import to_matrix, unit_rows
from kinscope.rules import TIE_DIGITS

# A query asks for the list `list_id`, on behalf of the account `query_id`, which it leaves out.
MATCHES = "list_id bigint, query_id bigint, rank int, account_id bigint, cosine double"
# Cosines further apart than this never tie.
TIE_MARGIN = 2 * 10.0**-TIE_DIGITS

# One matrix product covers this many queries and candidates, which keeps it in the CPU cache.
PRODUCT_QUERIES = 128
PRODUCT_CANDIDATES = 8_192
# Scores are screened by the maximum of each run of this many candidates.
RUN_LENGTH = 16
# Single precision shortlists this many candidates more than are wanted.
SPARE_PLACES = 2

Rows = pa.RecordBatch | pa.Table


class Matches(NamedTuple):
    """One row of candidates per query, best first; `listed` marks those that made its list."""

    accounts: np.ndarray
    cosines: np.ndarray
    listed: np.ndarray

    def as_rows(self, queries: Rows) -> pa.RecordBatch:
        """The listed candidates in the layout of MATCHES."""
        asker = self.listed.nonzero()[0]
        return pa.record_batch(
            {
                "list_id": queries["list_id"].to_numpy()[asker],
                "query_id": queries["query_id"].to_numpy()[asker],
                "rank": self.listed.cumsum(axis=1, dtype=np.int32)[self.listed],
                "account_id": self.accounts[self.listed],
                "cosine": self.cosines[self.listed],
            }
        )


def directions(rows: Rows, width: int) -> np.ndarray:
    """The rows' embeddings at unit length, in double precision."""
    return unit_rows(to_matrix(rows["embedding"], width))


def candidate_block(candidates: Rows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and directions in ascending order of id, which is the order that breaks ties."""
    ids = candidates["account_id"].to_numpy()
    order = ids.argsort()
    return ids[order], directions(candidates, width)[order]


def match(queries: Rows, block: tuple[np.ndarray, np.ndarray], k: int) -> Matches:
    """Each query's `k` best candidates of the block, other than its own account."""
    ids, vectors = block
    places, cosines = best_matches(
        directions(queries, vectors.shape[1]), vectors, k + 1
    )
    return others_only(queries, ids[places], cosines, k)


def others_only(
    queries: Rows, accounts: np.ndarray, cosines: np.ndarray, k: int
) -> Matches:
    """List the first `k` of each query's ranked accounts that are not its own."""
    others = accounts != queries["query_id"].to_numpy()[:, None]
    return Matches(accounts, cosines, others & (others.cumsum(axis=1) <= k))


def single_precision_error(width: int) -> float:
    """More than the cosine of two unit vectors can be off when computed in single precision."""
    return (width + 4) * float(np.finfo(np.float32).eps)


def best_matches(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of each unit query's `count` best unit candidates; the earlier wins ties.

    Single precision, at twice the speed, draws up a shortlist that is then scored in double. A
    query whose shortlist is not clearly better than the rest is done over in double throughout.
    """
    rough = queries.astype(np.float32), candidates.astype(np.float32)
    shortlist, estimates = _best_by_product(*rough, count + SPARE_PLACES)
    shortlist.sort(axis=1)
    exact = np.empty(shortlist.shape)
    for column, chosen in zip(exact.T, shortlist.T):
        column[:] = np.einsum("ij,ij->i", queries, candidates[chosen])
    places, cosines = leading(shortlist, exact, count)
    if shortlist.shape[1] < len(candidates):
        doubtful = cosines[:, -1] <= estimates[:, -1] + single_precision_error(
            queries.shape[1]
        )
        places[doubtful], cosines[doubtful] = _best_by_product(
            queries[doubtful], candidates, count
        )
    return places, cosines


def _best_by_product(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    count = min(count, len(candidates))
    places = np.empty((len(queries), count), np.int64)
    scores = np.empty((len(queries), count))
    offsets = range(0, len(candidates), PRODUCT_CANDIDATES)
    for start in range(0, len(queries) if offsets else 0, PRODUCT_QUERIES):
        rows = slice(start, start + PRODUCT_QUERIES)
        runs = [
            _best_runs(queries[rows], candidates, offset, count) for offset in offsets
        ]
        places[rows], scores[rows] = leading(*map(np.hstack, zip(*runs)), count)
    return places, scores


def _best_runs(
    queries: np.ndarray, candidates: np.ndarray, offset: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores in the `count` best runs of one product, which hold its best candidates."""
    part = candidates[offset : offset + PRODUCT_CANDIDATES]
    scores = np.empty(
        (len(part) + -len(part) % RUN_LENGTH, len(queries)), queries.dtype
    )
    scores[len(part) :] = -np.inf
    np.matmul(part, queries.T, out=scores[: len(part)])
    peaks = scores.reshape(-1, RUN_LENGTH, len(queries)).max(axis=1).T
    runs = np.sort(_leading_columns(peaks, count), axis=1)
    places = (runs[:, :, None] * RUN_LENGTH + np.arange(RUN_LENGTH)).reshape(
        len(queries), -1
    )
    return places + offset, scores.take(
        places * len(queries) + np.arange(len(queries))[:, None]
    )


def leading(
    places: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's `count` best places and their scores; the leftmost of tied ones leads."""
    best = _leading_columns(scores, count)
    return np.take_along_axis(places, best, axis=1), np.take_along_axis(
        scores, best, axis=1
    )


def _leading_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """Each row's `count` highest columns, highest first; the leftmost of tied ones leads."""
    keys = np.multiply(scores, 10.0**TIE_DIGITS, order="C")
    np.rint(keys, out=keys)
    rows = np.arange(len(keys))
    leaders = np.empty((len(keys), min(count, keys.shape[1])), np.int64)
    for column in leaders.T:
        column[:] = keys.argmax(axis=1)
        keys[rows, column] = -np.inf
    return leaders
