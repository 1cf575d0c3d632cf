from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinscope.llm.cutting_stock import plan_sequences, iter_relaxations
from kinscope.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_sentence,
    table,
    get_vocabulary_path,
)


def brute_force_min_sequences(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)}
    candidates |= {
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    }
    return min(
        brute_force_min_sequences(rest, capacity, c)
        for c in candidates
        if max(c) <= capacity
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_plan_meets_demand_exactly_and_is_near_optimal(lengths):
    demand = np.bincount(np.array(lengths, int), minlength=13)
    plan = plan_sequences(demand)
    optimum = brute_force_min_sequences(lengths, 12)
    assert Counter(
        n for sizes, count in plan.items() for n in sizes * count
    ) == Counter(lengths)
    assert all(sum(sizes) <= 12 for sizes in plan)
    assert (
        next(iter_relaxations(demand)).lower_bound
        <= optimum
        <= sum(plan.values())
        <= optimum + 1
    )


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    demand = np.zeros(1025, np.int64)
    demand[[516, 264, 260, 248]] = np.array([6, 6, 6, 12]) * 10**9
    assert sum(plan_sequences(demand).values()) <= 9.01 * 10**9


def test_wide_length_distribution_packs_with_minimal_waste():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 200_000).astype(int) % 1024 + 1
    )
    plan = plan_sequences(np.bincount(lengths, minlength=1025))
    assert sum(plan.values()) <= 1.001 * lengths.sum() / 1024


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [(n, make_sentence(n, n % 35)) for n in range(200)] + EDGE_CASE_DOCUMENTS
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), vocab_path, 2, 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(vocab_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual, sequence_lengths = [], defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    assert normalize_rows(actual) == normalize_rows(expected)
    assert max(sequence_lengths.values()) == 64 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, []), get_vocabulary_path("byte_bpe_50k.json"), 2
    )
    assert pack_pieces(pieces_df).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, [(5,), (None,), (1025,)], "length bigint"))
