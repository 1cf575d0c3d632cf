import random
import re

import pytest

from kinscope.llm import decontamination
from kinscope.llm.decontamination import drop_contaminated, flag_contamination
from kinscope.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_words,
    make_sentence,
    table,
    split_words,
)


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def get_shingles(text):
    words = split_words(re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        containment = {
            item_id: len(doc_shingles & get_shingles(item)) / len(get_shingles(item))
            for item_id, item in items
            if item
        }
        matches = {
            item_id: score for item_id, score in containment.items() if score >= 0.5
        }
        yield doc_id, bool(matches), sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize(
    "bits", [decontamination.MAX_BITMAP_BITS, 9], ids=["sparse", "crowded"]
)
def test_search_matches_brute_force_across_document_sizes(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bits)
    rng = random.Random(5)
    items = [(n, make_sentence(5000 + n, 14 + 3 * n)) for n in range(25)]
    rows = list(EDGE_CASE_DOCUMENTS)
    for n in range(200):
        excerpt = rng.choice(items)[1].split()
        excerpt = excerpt[: round(len(excerpt) * rng.choice([0.3, 0.55, 0.7, 1]))]
        filler = make_words(n, int(1.045**n) - 1)
        rows.append(
            (n, " ".join([*filler[:9], ",\n".join(excerpt).title(), *filler[9:]]))
        )
    rows.append((300, f"{items[1][1]} {items[2][1]}"))
    items += [items[0], (90, None), (91, "")]
    actual = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_contamination(rows, items)
    )
    assert 50 < sum(row.contaminated for row in actual) < 160


def test_drops_only_contaminated_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    item = make_sentence(1, 20)
    clean_rows = [
        (1, make_sentence(2, 50)),
        (2, "What is two plus two?"),
        *EDGE_CASE_DOCUMENTS,
    ]
    contaminated_rows = [
        (1, f"{make_sentence(3, 50)} {item}"),
        (None, item),
        *[(3, item)] * 2,
        (4, "Two plus"),
    ]
    benchmark_df = make_benchmark_df(spark, [(None, item), (1, "two plus")])
    decontaminated_df = drop_contaminated(
        make_documents_df(spark, [*clean_rows, *contaminated_rows]), benchmark_df
    )
    assert normalize_rows(decontaminated_df.collect()) == normalize_rows(
        make_documents_df(spark, clean_rows).collect()
    )


def test_prunes_most_clean_document_bins_before_join(spark, monkeypatch):
    signature_counts = []
    original_signatures = decontamination._ContainmentSearch._signatures

    def signatures_spy(*args):
        signatures = original_signatures(*args)
        signature_counts.append(signatures.count())
        return signatures

    monkeypatch.setattr(
        decontamination._ContainmentSearch, "_signatures", signatures_spy
    )
    docs_df = make_documents_df(spark, [(n, make_sentence(n, 1000)) for n in range(20)])
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, make_sentence(99, 40))])
        ).count()
        == 20
    )
    assert signature_counts[-1] < 200


def test_empty_tables(spark):
    rows = [(1, make_sentence(1, 20))]
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
