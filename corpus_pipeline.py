"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Empty input produces empty output, and null ids, languages
and sources pass through. The first stage drops null and empty texts and the second drops duplicate
rows; if a later stage receives such rows, its underlying operator defines how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from kinscope.llm.decontamination import drop_contaminated
from kinscope.llm.jaccard import drop_near_duplicates
from kinscope.llm.jobs import PACKING_END_ID, PACKING_VOCABULARY
from kinscope.llm.packing import split_into_pieces, pack_pieces
from kinscope.llm.quality import drop_low_quality
from kinscope.llm.substrings import deduplicate_substrings
from kinscope.llm.tables import read_corpus_table, stage_with_metrics
from kinscope.llm.tokens import resolve_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or likely to be junk."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occur earlier in the corpus and recompute `n_chars`."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", char_length("text").cast("bigint")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack_pieces(pieces).select(
        *("doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = stage_with_metrics(stage(spark, docs, sf_dir))
    return docs
