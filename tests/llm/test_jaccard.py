import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.llm import jaccard, prefixes
from kinscope.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_words,
    make_sentence,
    split_words,
)


def get_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_near_duplicates(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        yield doc_id, len(shingles), min(
            (i for i in member_ids if i is not None), default=None
        ), len(member_ids)


def make_near_duplicate(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", "three"])
    return " ".join(words)


@pytest.fixture
def crowded_rows(monkeypatch):
    """Return near-duplicate clusters, a transitive chain and edge cases, with limits low enough to split buckets."""
    monkeypatch.setattr(prefixes, "CLASS_LIMITS", (3, 20))
    monkeypatch.setattr(jaccard, "PIVOTS", 12)
    monkeypatch.setattr(jaccard, "TILE_MEMBERS", 7)
    rng = random.Random(2)
    chain_words = make_words(50, 400)
    texts = [
        make_near_duplicate(make_words(n % 3, 40 + n % 3 * 30), rng, rng.randint(0, 3))
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # One pair exactly at the similarity threshold, and one just below it.
    texts += [
        make_sentence(60, 14),
        make_sentence(60, 12),
        make_sentence(61, 104),
        make_sentence(61, 83),
    ]
    texts += ["Two words", "two  WORDS", "two", "words two", "É", "é"]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_DOCUMENTS]


def test_groups_match_brute_force(spark, tiny_blocks, crowded_rows):
    actual = near_duplicate_groups(make_documents_df(spark, crowded_rows)).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_near_duplicates(crowded_rows)
    )


def test_similarity_join_finds_all_matching_pairs(spark, crowded_rows):
    crowded_rows += [
        (2000 + n, f"{make_sentence(70, 60)} number{n % 30}") for n in range(40)
    ]
    ids_by_shingles = {}
    expected_members = []
    expected_pairs = []
    for doc_id, text in crowded_rows:
        ids_by_shingles.setdefault(get_shingles(text), []).append(doc_id)
    expected_members += [
        (doc_id, 0, doc_id, 0) for doc_id in ids_by_shingles.pop(frozenset())
    ]
    canonical_ids = {
        shingles: min(set(ids) - {None}, default=None)
        for shingles, ids in ids_by_shingles.items()
    }
    match_counts = {shingles: len(ids) - 1 for shingles, ids in ids_by_shingles.items()}
    for a, b in combinations(ids_by_shingles, 2):
        overlap = len(a & b)
        if 100 * overlap >= 80 * (union_size := len(a) + len(b) - overlap):
            expected_pairs.append(
                (
                    *sorted((canonical_ids[a], canonical_ids[b])),
                    overlap,
                    overlap / union_size,
                )
            )
            match_counts[a], match_counts[b] = match_counts[a] + len(
                ids_by_shingles[b]
            ), match_counts[b] + len(ids_by_shingles[a])
    expected_members += [
        (n, len(shingles), canonical_ids[shingles], match_counts[shingles])
        for shingles, ids in ids_by_shingles.items()
        for n in ids
    ]

    result = similarity_join(make_documents_df(spark, crowded_rows))
    assert len(expected_pairs) > 200
    assert normalize_rows(result.pairs.collect()) == normalize_rows(expected_pairs)
    assert normalize_rows(result.members.collect()) == normalize_rows(expected_members)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rows = [(n, f"{make_sentence(1, 60)} number{n}") for n in range(7, 1007)]
    rows += [(None, rows[0][1]), (3, "alone"), (3, "alone"), (4, None), (4, None)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert normalize_rows(deduplicated_df.collect()) == normalize_rows(
        make_documents_df(spark, [rows[0], *rows[-3:]]).collect()
    )
    assert sum(candidate_counts) < 2000


def test_variants_just_below_threshold_need_few_passes_and_comparisons(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        assert len(candidate_counts) <= 3 and sum(candidate_counts) < 1_000
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    monkeypatch.setattr(jaccard, "PIVOTS", 16)
    monkeypatch.setattr(jaccard, "PART_MEMBERS", 50, raising=False)
    monkeypatch.setattr(prefixes, "CLASS_LIMITS", (1, 100))
    rng = random.Random(3)
    rows = [
        (n, make_near_duplicate(make_words(4, 150), rng, 6 if n % 20 else 1))
        for n in range(400)
    ]
    assert normalize_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ) == normalize_rows(brute_force_near_duplicates(rows))


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(make_documents_df(spark, []))] == [
        [],
        [],
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from([(1, 2), (4, 5), (9, 10)]),
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    seed, overlap, threshold
):
    rng = np.random.default_rng(seed)
    min_similarity = Fraction(*threshold)
    union_size = int(overlap / min_similarity)
    tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
    frequencies = rng.choice([2, 100, 10_000], union_size, p=rng.dirichlet([0.3] * 3))
    # Worst case: the rarest tokens differ, which minimizes the shared tokens in each prefix.
    differing_indices = frequencies.argsort(kind="stable")[: union_size - overlap]
    missing_from_first = rng.random(len(differing_indices)) < rng.random()
    bounds_per_set = []
    for missing_indices in (
        differing_indices[missing_from_first],
        differing_indices[~missing_from_first],
    ):
        token_indices = np.delete(np.arange(union_size), missing_indices)
        keys, overlap_bounds = prefixes.signatures(
            tokens[token_indices],
            frequencies[token_indices],
            len(token_indices),
            min_similarity,
        )
        bounds_per_set.append(dict(zip(keys, overlap_bounds)))
    first, second = bounds_per_set
    assert (
        max(min(first[key], second[key]) for key in first.keys() & second.keys())
        >= overlap
    )


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    frequencies = np.r_[np.full(10, 2), np.full(490, 100)]
    keys, _ = prefixes.signatures(tokens, frequencies, 500, Fraction(4, 5))
    assert set(keys) & set(tokens) == set(tokens[:10])
    assert len(keys) > 100
