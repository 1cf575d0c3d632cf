"""Small-file I/O and folder listings on any Hadoop-compatible file system configured in Spark."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob, or [] if the folder is missing."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _locate(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def get_file_signatures(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file at or under `path` to a signature of its size and modification time."""
    fs, hadoop_path = _locate(spark, path)
    signatures = {}
    for status in fs.listStatus(hadoop_path):
        entry = status.getPath()
        if entry.getName().startswith(("_", ".")):
            continue
        if status.isFile():
            signatures[entry.toString()] = (
                f"{status.getLen()}@{status.getModificationTime()}"
            )
        else:
            signatures |= get_file_signatures(spark, entry.toString())
    return dict(sorted(signatures.items()))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise FileExistsError if the destination exists or the rename fails."""
    (fs, src), (_, dst) = _locate(spark, path), _locate(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(new_path)


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
