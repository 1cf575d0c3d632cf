"""Prefix filtering with token-combination signatures (Wang et al., SIGMOD 2016).

A set's tokens are sorted by ascending frequency. A rare token is a signature by itself. Frequent
tokens would generate too many candidate pairs, so they are partitioned into groups, and every
k-combination within a group is a signature. A set that shares none of a group's signatures has at
most k - 1 of its tokens; the rest count as missing. The prefix is extended until that count exceeds
what a similar set may be missing, so two similar sets always share a signature.
"""

from fractions import Fraction
from math import ceil

import numpy as np

from kinscope.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from kinscope.llm.words import combine

# Document frequency limits: tokens are used singly up to 16, in pairs up to 4,096, then in triples.
CLASS_LIMITS = (16, 4096)


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return how many tokens of a set of this size can be missing from a similar set."""
    return size - ceil(threshold * size)


def signatures(
    shared: np.ndarray, frequencies: np.ndarray, size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and an overlap upper bound for each.

    `shared` holds those of the set's `size` tokens that also occur in another set, in ascending
    order. A signature's bound applies to any set that shares no earlier signature with this one.
    """
    order = frequencies.argsort(kind="stable")
    tokens = shared[order]
    arities = np.searchsorted(CLASS_LIMITS, frequencies[order]) + 1
    slack = max_missing_tokens(size, threshold) - (size - len(tokens))
    # Larger sets use more groups; otherwise their combinations would grow superlinearly. Two sets
    # are matched in the size band of the smaller one.
    bands = range(ceil(threshold * size).bit_length(), size.bit_length() + 1)
    chunks = []
    needs_singletons = (arities[: slack + 1] == 1).all()
    for band in () if needs_singletons else bands:
        group_count = max(1, max_missing_tokens(1 << (band - 1), threshold))
        # The rare tokens form group 0.
        groups = np.where(
            arities > 1, arities * group_count + (tokens % group_count).view(int), 0
        )
        missing_counts = lengths_to_offsets(_rank_within_groups(groups) >= arities - 1)
        prefix = slice(min(missing_counts.searchsorted(slack, "right"), len(tokens)))
        keys, last_indices = _combination_fingerprints(
            tokens[prefix], groups[prefix], arities[prefix]
        )
        chunks.append((keys, missing_counts[last_indices]))
        # A set may be too small to ever exceed the slack. Two such sets match on single tokens.
        needs_singletons |= missing_counts[-1] <= slack
    if needs_singletons:
        chunks.append((tokens[: slack + 1], np.arange(slack + 1)))
    keys, missing_counts = map(np.concatenate, zip(*chunks))
    order = np.lexsort((missing_counts, keys))
    unique_indices = order[run_start_mask(keys[order])]
    return keys[unique_indices], len(tokens) - missing_counts[unique_indices]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each token's zero-based position within its group."""
    order = groups.argsort(kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - groups[order].searchsorted(groups[order])
    return ranks


def _combination_fingerprints(
    tokens: np.ndarray, groups: np.ndarray, arities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and last-token index of every combination within a group."""
    order = groups.argsort(kind="stable")
    tokens, arities = tokens[order], arities[order]
    group_starts = groups[order].searchsorted(groups[order])
    keys = tokens
    first_indices = np.arange(len(order))
    last_indices = order
    completed = []
    for arity in range(1, arities.max() + 1):
        is_complete = arities[first_indices] == arity
        completed.append((keys[is_complete], last_indices[is_complete]))
        n_extensions = np.where(
            is_complete, 0, first_indices - group_starts[first_indices]
        )
        first_indices = concat_ranges(group_starts[first_indices], n_extensions)
        last_indices = np.repeat(last_indices, n_extensions)
        keys = combine(np.repeat(keys, n_extensions), tokens[first_indices])
    keys, last_indices = map(np.concatenate, zip(*completed))
    return keys, last_indices
