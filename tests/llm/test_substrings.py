import random

import pytest

from kinscope.llm import blocks, substrings
from kinscope.llm.substrings import (
    deduplicate_substrings,
    find_longest_repeats,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_words,
    make_sentence,
    split_words,
)

pytestmark = pytest.mark.usefixtures("tiny_blocks")


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


@pytest.mark.parametrize("window", [20, 13])
def test_span_removal_matches_brute_force(spark, window):
    rng = random.Random(1)
    source_words = make_words(0, 600)

    def concat_random_spans():
        starts = (rng.randrange(600) for _ in range(rng.randint(1, 4)))
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(3, 45)]
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in words
        ).rstrip()

    rows = [(doc_id, concat_random_spans()) for doc_id in rng.sample(range(500), 120)]
    rows += [
        (600, "la " * 70),
        (601, f"{make_sentence(601, 25)} {make_sentence(601, 25)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = [
        (
            doc_id,
            split_words(text),
            *counts,
            [start + n for start, length in spans for n in range(length)],
        )
        for doc_id, text, *counts, spans in remove_duplicate_spans(
            make_documents_df(spark, rows), window
        ).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_deduplication_preserves_whitespace_and_other_columns(spark):
    passage = make_sentence(1, 20)
    short_prefix = make_sentence(1, 19)
    rows = [
        (3, f"Before\n\n{passage}\nafter  it."),
        (1, f" {passage}\t"),
        (2, passage),
        (4, f"{short_prefix} differs"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_substrings(docs_df)
    expected = [(3, "Before\n\nafter  it."), rows[1], *rows[3:]]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert normalize_rows(deduplicated_df.collect()) == normalize_rows(
        make_documents_df(spark, expected).collect()
    )


def test_bucket_size_is_bounded_when_small_vocabulary_yields_many_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BUCKET_KEYS", 4_000)
    docs_df = make_documents_df(
        spark, [(1, " ".join(random.Random(0).choices("ab", k=30_000)))]
    )
    *_, (last_level, _) = substrings._iter_doubling_levels(
        blocks.Blocks.of(docs_df), [10, 20], exact_from=20
    )
    # There are only 1,024 distinct half-windows, but nearly every full window is a new candidate.
    assert 2**last_level.tally.bucket_bits * 4_000 >= 30_000


def test_doubling_continues_until_no_window_repeats(spark):
    rows = [
        (1, make_sentence(1, 45)),
        (2, make_sentence(1, 41)),
        (3, make_sentence(1, 12)),
        (4, "a b"),
        (5, None),
    ]
    repeats_df = find_longest_repeats(make_documents_df(spark, rows))
    assert dict(repeats_df.collect()) == {1: 40, 2: 40, 3: 10, 4: 0, 5: 0}


@pytest.mark.parametrize("rows", [[], [(1, make_sentence(1, 50))]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    deduplicated_df = remove_duplicate_spans(make_documents_df(spark, rows))
    assert normalize_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalize_rows(rows)
