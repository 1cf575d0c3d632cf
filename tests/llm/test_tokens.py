import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from kinscope.llm import token_files, tokens
from kinscope.llm.token_files import read_token_files, write_token_files
from kinscope.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_documents_df,
    make_sentence,
    get_vocabulary_path,
)

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x85",
        "\0",
    ),
    *(
        "a",
        "The",
        "it",
        "s",
        "'s",
        "'",
        "ll",
        ".",
        ",",
        "!!",
        "_",
        "12",
        "é",
        "e\u0301",
        "\u0338",
    ),
    *("=", "İ", "Σ", "漢字", "😀", "<|endoftext|>", "<|", "</w>", "Ġ"),
]


@cache
def encoder_of(name):
    return Encoder(Path(get_vocabulary_path(name)).read_text(), 7)


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    reference_encodings = encoder.tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [[*encoding.ids, 7] for encoding in reference_encodings]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder_of(name).opens_word.any()
    assert_same_ids(encoder_of(name), texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 10)
    for seed in (1, 2, 1):
        assert_same_ids(encoder_of("byte_bpe_50k.json"), [make_sentence(seed, 200)])


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(get_vocabulary_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(tokenizer_config), 7), ["One,\ntwo three.", " four", ""]
    )


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 100_000)
    rows = [
        (n * 7919 % 1000, make_sentence(n, n % 40)) for n in range(300)
    ] + EDGE_CASE_DOCUMENTS
    path = str(tmp_path / "tokens")
    vocab_path = get_vocabulary_path("word_bpe_49k.json")
    write_token_files(make_documents_df(spark, rows), path, vocab_path, 1)
    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(vocab_path)
    expected = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for n, t in rows
    ]
    assert normalize_rows((row.doc_id, row.ids) for row in actual) == normalize_rows(
        expected
    )
    assert [row.start for row in actual] == [
        0,
        *(row.start + len(row.ids) for row in actual[:-1]),
    ]
    sorted_doc_ids = sorted((n for n, _ in rows), key=lambda n: (n is None, n or 0))
    files = sorted(Path(path).glob("*.orc"))
    assert [row.doc_id for row in actual] == sorted_doc_ids
    assert [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids
    assert len(files) > 3


def test_point_lookup_skips_row_groups_using_index_and_bloom_filter(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs_df = spark.range(0, 24_000, 2).selectExpr(
        "id doc_id", "repeat(md5(string(id)), 2) text"
    )
    write_token_files(
        docs_df, path, get_vocabulary_path("word_bpe_49k.json"), 1, stripe_bytes=1 << 16
    )
    assert sum(orc.ORCFile(file).nstripes for file in Path(path).glob("*.orc")) > 3

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(path).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5_000) <= token_files.ROWS_PER_INDEX_ENTRY
    assert count_scanned_rows(5_001) == 0


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, []), path, get_vocabulary_path("word_bpe_49k.json"), 1
    )
    assert read_token_files(spark, path).collect() == []
