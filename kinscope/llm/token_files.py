"""Read and write a tokenized corpus as ORC files.

The files hold (doc_id, shard, shard_start, n_tokens, ids) sorted by ascending `doc_id`, both within
each file and across files in name order. ORC stores the token ids with integer run-length encoding,
in stripes that are read in parallel. Row indexes and a Bloom filter on `doc_id` let a lookup skip
the files, stripes and row groups that cannot contain the document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from kinscope.llm.arrays import lengths_to_offsets
from kinscope.llm.tables import corpus_size_bytes, choose_task_count
from kinscope.llm.tokens import encode_batches, broadcast_encoder
from kinscope.operators.joins import broadcast_if_small
from kinscope.session import create_small_dataframe

SHARD_TEXT_BYTES = 160 << 20
STRIPE_BYTES = 16 << 20
# Use the smallest row index stride that ORC allows, because document rows are large.
ROWS_PER_INDEX_ENTRY = 1000

_TOKEN_FILE_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, to `path`, which must not exist.

    Null or empty text produces only `end_id`. Rows with a null `doc_id` sort last. Rows with a
    duplicate `doc_id` are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, ids, offsets in encode_batches(batches, encoder):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    df = docs.selectExpr("bigint(doc_id)", "string(text)")
    num_shards = choose_task_count(spark, corpus_size_bytes(df), SHARD_TEXT_BYTES)
    # The last two sort keys let a skewed doc_id, or many duplicate rows, be split across shards.
    df = df.selectExpr(
        "*", "xxhash64(text) AS content", "spark_partition_id() AS origin"
    )
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    sorted_df = df.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_df.select("doc_id", "text").mapInArrow(
        encode_partition, _TOKEN_FILE_SCHEMA
    ).write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), where `start` is the document's global token offset.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    tokens_df = spark.read.schema(_TOKEN_FILE_SCHEMA).orc(path)
    # Cheap to collect: scans two small columns and returns one row per file.
    shard_totals = sorted(tokens_df.groupBy("shard").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        np.array([total for _, total in shard_totals], np.int64)
    ).tolist()
    rows = (
        {"shard": shard, "before": offset}
        for (shard, _), offset in zip(shard_totals, offsets)
    )
    offsets_df = broadcast_if_small(
        create_small_dataframe(spark, rows, "shard int, before bigint"),
        len(shard_totals),
    )
    return tokens_df.join(offsets_df, "shard").selectExpr(
        "doc_id", "before + shard_start AS start", "n_tokens", "ids"
    )
