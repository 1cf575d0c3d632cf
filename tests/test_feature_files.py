"""Tests for reading and writing CSV feature files and upserting incoming records."""

import random
from itertools import product

import pytest

from kinscope.plans import embeddings
from kinscope.sources.feature_files import get_quarantine_table, read_csv, write_csv
from tests.awkward_rows import MALFORMED_LINES
from tests.support import make_df, collect_sorted_rows


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    # Synthetic strings: every short combination of characters that a CSV dialect could mishandle.
    chars = 'a ,"\\\n\r\t\0#\ufeff\u2028\U0001d11e'
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(chars, repeat=length)
    ]
    texts += ["null", "NaN", "id,text,number", "\nid,text,number\n", "x" * 100_000]
    rng = random.Random(1)
    rows = [
        (2**63 - 1 - n, text, rng.uniform(-1, 1) * 10 ** (n % 600 - 300))
        for n, text in enumerate(texts)
    ]
    path = str(tmp_path / "files")
    write_csv(
        make_df(spark, "id bigint, text string, number double", rows).repartition(3),
        path,
    )
    loaded_df = read_csv(
        spark, path, {"id": "bigint", "text": "string", "number": "double"}
    )
    assert collect_sorted_rows(loaded_df) == sorted(rows)


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,junk\n"])
def test_header_mismatch_or_malformed_row_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


@pytest.mark.parametrize("merge", [embeddings.embedding_upsert])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, merge):
    def run_upsert():
        merged_rows = collect_sorted_rows(merge(spark, awkward_dir, str(tmp_path)))
        return merged_rows, collect_sorted_rows(
            get_quarantine_table(spark, str(tmp_path)).load()
        )

    first_result = run_upsert()
    assert len(first_result[1]) >= len(MALFORMED_LINES) and run_upsert() == first_result
