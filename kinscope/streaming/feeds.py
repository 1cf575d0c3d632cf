"""File stream sources for the input tables, and shared helpers for running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kinscope.sources.files import (
    get_file_signatures,
    find_files,
    is_file,
    read_bytes,
    rename,
    write_bytes,
)
from kinscope.sources.saved import AppendOnlyTable, VersionedFolder
from kinscope.sources.tables import StoredTable, locate_table
from kinscope.sources.workspace import is_local

# Target number of micro-batches for a backlog; more are used if they would exceed the file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 4_096
ROWS_PER_REPLAY_FILE = 250_000

# Streaming state grows with the accounts and ids seen, so store it on disk rather than on the
# heap. Explicit session settings take precedence over these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_CLUSTER_STATE_PARTITIONS = 200


class StreamingTable(NamedTuple):
    """A running streaming query and its sink table."""

    query: StreamingQuery
    table: VersionedFolder

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then load its sink table."""
        self.query.awaitTermination()
        return self.table.load()


class _Replay(AppendOnlyTable):
    """A staging table that splits one large file into enough files for several micro-batches."""

    def catch_up(self, source: StoredTable, also: Sequence[str]) -> str:
        """Append the source file's new rows and return the folder to stream from.

        Only committed files are moved there, so an interruption never duplicates rows.
        """
        inbox_dir = f"{self.folder}/inbox"
        self._move_files_to(inbox_dir)
        if is_file(self.spark, source.path) and not self.holds(
            fingerprint := source.stamp()
        ):
            df = source.read(also)
            self.append(
                df.exceptAll(self._read([inbox_dir])) if self.exists() else df,
                fingerprint,
            )
            self._move_files_to(inbox_dir)
        return inbox_dir

    def _move_files_to(self, inbox_dir: str) -> None:
        for version in self.versions():
            for file in find_files(self.spark, self._path(version), "part-*"):
                rename(self.spark, file, f"{inbox_dir}/{file.rpartition('/')[2]}")

    def _write(self, df: DataFrame, path: str) -> None:
        row_count = df.count()
        file_count = BACKLOG_BATCHES * max(
            ceil(row_count / BACKLOG_BATCHES / ROWS_PER_REPLAY_FILE), 1
        )
        self._writer(df).option(
            "maxRecordsPerFile", ceil(row_count / file_count)
        ).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read an input table as a stream, cast to its declared schema.

    A folder is streamed in place, and files added later are picked up. A single-file backlog is
    first split into several files in the work folder; rows added to that file are picked up on
    the next start.
    """
    source = locate_table(spark, data_dir, table)
    replay = _Replay(spark, f"{work_dir}/replay/{table}")
    if is_file(spark, source.path):
        return _read_file_stream(spark, replay.catch_up(source, also))
    # A query's sources cannot change on restart, so the first start decides whether to replay.
    marker_path = f"{replay.folder}/replayed_file"
    if not find_files(spark, replay.folder, "replayed_file"):
        files = list(get_file_signatures(spark, source.path))
        write_bytes(spark, marker_path, files[0].encode() if len(files) == 1 else b"")
    files = _read_file_stream(spark, source.path)
    if not (backlog_path := read_bytes(spark, marker_path).decode()):
        return source.conform(files, also)
    # Spark reports file names URI-encoded.
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    incremental_df = files.filter(file_name != backlog_path.rpartition("/")[2])
    replay_df = _read_file_stream(
        spark, replay.catch_up(source._replace(path=backlog_path), also)
    )
    return replay_df.union(source.conform(incremental_df, also))


def _read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    static_df = spark.read.parquet(folder)
    files_per_batch = max(round(len(static_df.inputFiles()) / BACKLOG_BATCHES), 1)
    reader = spark.readStream.schema(static_df.schema)
    return reader.option(
        "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
    ).parquet(folder)


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id, no matter how late its duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate, so each Arrow batch is deduplicated
    first. This prevents a heavily duplicated row from skewing the shuffle toward one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])


def start(
    stream_df: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `handle_batch(batch_df, label)` on each micro-batch of new or updated rows.

    Offsets and state are checkpointed in `folder`. On restart, an unfinished batch is retried with
    the same label. With a trigger `interval` such as '1 minute' the query keeps running; without
    one it processes the available data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: handle_batch(batch_df, f"batch{batch_id}")
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config on start, so the config can be restored immediately.
    with _use_stream_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    # State partitions are fixed at the first start and never coalesced, so use one per core in
    # local mode and leave room to scale out on a cluster.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, MIN_CLUSTER_STATE_PARTITIONS)
    )
    defaults = {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
