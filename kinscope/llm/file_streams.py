"""Stream binary files of any size from any file system that Spark can read.

Spark's binary source loads each file into a single value limited to 2 GB. The text source instead
splits the bytes on line feeds without decoding them. Hadoop's passthrough codec prevents it from
decompressing or splitting a file, so one task receives all of a file's lines in order and can
reconstruct the bytes by restoring the line feeds.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinscope.llm.arrays import run_start_mask, unpack_binary
from kinscope.operators.joins import union_all


def read_raw_lines(
    spark: SparkSession, path: str, extensions: Sequence[str]
) -> DataFrame:
    """Read the files at `path` with the given extensions as raw lines for `file_streams`.

    Do not shuffle or filter the result: rows must reach the task exactly as they were read.
    """

    def read_files(extension: str) -> DataFrame:
        options = {
            "pathGlobFilter": f"*{extension}",
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": extension,
            # The equivalent config key in the shaded Hadoop client bundled with Spark.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
        }
        return (spark.read.options(**options).text(path, lineSep="\n")).selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_size AS size",
            "concat(binary(value), X'0A') AS line",
        )

    return union_all(map(read_files, extensions))


def file_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
    """Yield a byte stream for each non-empty file in a task, in chunks of at most one batch."""
    for _, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        yield map(itemgetter(1), chunks)


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    current_file_id, remaining_bytes = None, 0
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        file_sizes = batch["size"].to_numpy()
        data, offsets = unpack_binary(batch["line"], np.uint8)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(file_ids)), len(batch)]
        ):
            if file_ids[start] != current_file_id:
                current_file_id = file_ids[start]
                remaining_bytes = file_sizes[start]
            # Truncate to the file size, since the original may not have a trailing line feed.
            chunk = data[offsets[start] : offsets[end]][:remaining_bytes]
            remaining_bytes -= len(chunk)
            yield current_file_id, chunk.tobytes()
