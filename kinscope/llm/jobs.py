"""Jobs that run each corpus operator with production settings on a directory of tables."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from kinscope.llm.decontamination import flag_contamination
from kinscope.llm.html_text import extract_main_text
from kinscope.llm.jaccard import near_duplicate_groups
from kinscope.llm.language import train_identifier
from kinscope.llm.packing import split_into_pieces, pack_pieces
from kinscope.llm.quality import score_quality
from kinscope.llm.substrings import remove_duplicate_spans
from kinscope.llm.tables import read_corpus_table
from kinscope.llm.token_files import read_token_files, write_token_files
from kinscope.llm.tokens import resolve_tokenizer_path
from kinscope.llm.urls import UrlRule, classify_urls, url_path
from kinscope.llm.warc import read_records, resolve_revisits, write_archives
from kinscope.llm.words import WHITESPACE_CHARS
from kinscope.operators.joins import join_many_to_one
from kinscope.sources.workspace import resolve_work_folder

# Vocabulary files and their end-of-document token ids.
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORAGE_VOCABULARY = "word_bpe_49k.json"
STORAGE_END_ID = 1

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return each document's word counts and a hash of what remains."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    whitespace_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (`held_out`) from training.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    return (train_identifier(docs.filter(fold != 0)).identify(docs)).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        col("closest").alias("lang_pred"),
        *("score", "cross_entropy", "rejected"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, rule votes and quality filter decision."""
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability", "votes"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and position in a 1024-token sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files under `work_dir`, then read them back and summarize each page."""
    archive_dir = f"{resolve_work_folder(spark, work_dir)}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = read_records(spark, archive_dir).selectExpr(
        *(
            "record_id",
            "record_type",
            "refers_to",
            "page_id",
            "payload_digest",
            "status",
        ),
        "bigint(length(payload)) AS payload_bytes",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "status",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, and identify the match."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark_items)


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to host reputation.

    The last segment of a page's URL path is its document id. A page counts as good if that
    document is labelled as high quality and non-toxic.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:\.html?|/)?\z", 1).try_cast(
        "bigint"
    )
    is_good = bool_and((col("quality") == 1) & (col("toxic") == 0)).alias("is_good")
    url_doc_ids = pages.select("url", doc_id.alias("doc_id"))
    labelled_urls = join_many_to_one(
        url_doc_ids, labels.groupBy("doc_id").agg(is_good), "doc_id"
    )
    return classify_urls(pages, labelled_urls, URL_RULES).drop("url")


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token id files under `work_dir`, then read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = f"{resolve_work_folder(spark, work_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path(STORAGE_VOCABULARY, tokenizer_dir)
    write_token_files(docs, output_dir, tokenizer_path, STORAGE_END_ID)
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_dir).mapInArrow(
        _with_checksums, output_schema
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(batch["ids"].offsets.to_pylist())
        checksums = pa.array(
            [zlib.crc32(token_ids[start:end]) for start, end in bounds], pa.int64()
        )
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", checksums)
