"""Helpers for reading corpus tables and staging intermediate tables in the shared work folder."""

import pickle
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, xxhash64

from kinscope.operators.joins import broadcast_if_small
from kinscope.sources.tables import get_table_path
from kinscope.sources.workspace import checkpointed, resolve_work_folder

# Spark's limit on the number of buckets per table.
MAX_TABLE_BUCKETS = 100_000
# Per-row overhead added to the text size, so that byte limits also apply to rows without text.
ROW_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the `documents`, `pages`, `labels` or `benchmark` table."""
    return spark.read.parquet(get_table_path(data_dir, table))


def stage_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame in the shared work folder and return the staged copy with its metrics.

    The metrics are `rows` and the given SQL aggregates, observed during the write. Nulls become 0.
    """
    spark = df.sparkSession
    folder = resolve_work_folder(df.sparkSession)

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(folder, compression="zstd")
        return spark.read.schema(df.schema).parquet(folder)

    return _materialize_with_metrics(df, metric_exprs, write_and_reload)


def checkpoint_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the same metrics as `stage_with_metrics`.

    A checkpoint does not support column pruning, but Spark cleans it up after use.
    """
    return _materialize_with_metrics(df, metric_exprs, checkpointed)


def _materialize_with_metrics(
    df: DataFrame,
    metric_exprs: Mapping[str, str],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    aggs = (
        expr(sql).alias(name)
        for name, sql in {"rows": "count(*)", **metric_exprs}.items()
    )
    materialized_df = materialize(df.observe(observation, *aggs))
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage a DataFrame bucketed by `key`, so that grouping by `key` avoids a shuffle."""
    spark = df.sparkSession
    name = f"kinscope_{uuid4().hex}"
    writer = df.write.bucketBy(min(num_buckets, MAX_TABLE_BUCKETS), key)
    writer.saveAsTable(
        name, "parquet", path=resolve_work_folder(spark), compression="zstd"
    )
    bucketed_df = spark.table(name)
    # The DataFrame is already resolved, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def corpus_size_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus ROW_BYTES per row."""
    row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    return docs.agg(F.sum(row_size)).first()[0] or 0


def choose_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that keeps each task within `max_per_task`.

    Uses up to 32 times as many tasks if cores would otherwise be idle.
    """
    min_tasks = -(-total_size // max_per_task)
    return max(
        1,
        min_tasks,
        min(32 * total_size // max_per_task, spark.sparkContext.defaultParallelism),
    )


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value along with its class, which executors cannot import."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def row_key() -> Column:
    """Return a hash key that distinguishes rows with the same `doc_id` but different text."""
    return xxhash64("doc_id", "text").alias("row_key")


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on (doc_id, row_key), keeping all document columns."""
    key_cols = _unused_column_names(docs, 2)
    keys_df, metrics = stage_with_metrics(
        excluded_df.select("doc_id", "row_key").toDF(*key_cols)
    )
    condition = col("doc_id").eqNullSafe(col(key_cols[0])) & (
        row_key() == col(key_cols[1])
    )
    return docs.join(
        broadcast_if_small(keys_df, metrics["rows"]), condition, "left_anti"
    )


def _unused_column_names(df: DataFrame, count: int) -> Sequence[str]:
    prefix = "_" * max(map(len, df.columns))
    return [f"{prefix}{i}" for i in range(count)]
