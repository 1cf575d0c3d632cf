import html
import re
import zlib
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinscope.llm import jobs, jobs_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    normalize_rows,
    make_pages_df,
    make_sentence,
    table,
    get_vocabulary_path,
)


def query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def compute_checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP),
        (jobs.ngram_jaccard_join, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.quality_rules, jobs_sql.BASE_QUALITY_MEASURES),
        (jobs.url_filters, jobs_sql.URL_RULE_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, medium_dir, job, sql):
    columns, rows = query(medium_dir, sql)
    assert normalize_rows(
        job(spark, medium_dir).select(columns).collect()
    ) == normalize_rows(rows)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = dict(query(medium_dir, "SELECT doc_id, lang FROM documents")[1])
    held_out = jobs.language_id(spark, medium_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_extracted_text_matches_article_element(spark, medium_dir):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(text).split()) for text in blocks if text.strip()
        )

    _, rows = query(medium_dir, "SELECT page_id, html FROM pages")
    actual_df = jobs.html_extraction(spark, medium_dir).select("page_id", "text")
    assert dict(actual_df.collect()) == {
        page_id: get_article_text(page) for page_id, page in rows
    }


def test_warc_round_trip_reports_each_payload(spark, tmp_path):
    rows = [(1, "a", "<p>é"), (2, "b", "<p>é"), (3, "c", None)]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    payload_digest, empty_digest = (
        b32encode(sha1(text.encode()).digest()).decode() for text in ("<p>é", "")
    )
    assert sorted(jobs.warc_round_trip(spark, str(tmp_path)).collect()) == [
        (1, 5, payload_digest, "revisit", 2, "ok"),
        (2, 5, payload_digest, "response", None, "ok"),
        (3, 0, empty_digest, "response", None, "ok"),
    ]


def test_token_files_report_each_document(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    _, rows = query(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), compute_checksum(token_ids))
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert sorted(jobs.token_id_files(spark, small_dir).collect()) == expected


def write_corpus(spark, folder, rows, items):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    table(spark, rows, schema).write.parquet(f"{folder}/documents.parquet")
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    def make_clean_text(seed, num_phrases=25):
        return (
            " the ".join(make_sentence(100 * seed + i, 3) for i in range(num_phrases))
            + "."
        )

    shared_passage = make_clean_text(20, 15)
    benchmark_item = make_clean_text(21, 6)
    retained_docs = {
        1: make_clean_text(1),
        2: f"{make_clean_text(2)}\n{shared_passage}",
        None: make_clean_text(7),
    }
    # Document 6 contains synthetic low-quality text.
    rows = [
        *retained_docs.items(),
        (1, retained_docs[1]),
        (3, f"{retained_docs[1]} More."),
        (4, f"{make_clean_text(4)}\n{shared_passage}"),
    ]
    rows += [
        (5, f"{make_clean_text(5)} {benchmark_item}"),
        (6, make_clean_text(6).upper().replace(" ", "!! ")),
    ]
    rows += EDGE_CASE_DOCUMENTS[:3]
    packed = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(0, benchmark_item)])
    ).collect()

    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    actual = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1]))
        for row in packed
    ]
    assert normalize_rows(actual) == normalize_rows(
        [*retained_docs.items(), (4, f"{make_clean_text(4)}\n")]
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
