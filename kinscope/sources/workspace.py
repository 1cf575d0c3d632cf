"""Checkpoints and intermediate results in shared storage, where they survive executor loss."""

import gc
import hashlib
import re
import tempfile
from collections.abc import Callable
from threading import get_ident
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

# Checkpoint folders created inside `run_with_checkpoint_cleanup`, keyed by thread id.
_scoped_checkpoints: dict[int, list[str]] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where it is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kinscope-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if given, or else a new unique path in the shared folder."""
    return work_dir or f"{get_shared_folder(spark)}/kinscope-{uuid4().hex}"


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of plain Python values, suitable as a folder name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it when a job scans all of it several times."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (checkpoint_dirs := _scoped_checkpoints.get(get_ident())) is not None:
        checkpoint_dirs.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def run_with_checkpoint_cleanup[T](spark: SparkSession, func: Callable[[], T]) -> T:
    """Run `func`, then clean up the checkpoint and shuffle files it created.

    `func` must return plain Python values, as DataFrames backed by its checkpoints become invalid.
    """
    if get_ident() in _scoped_checkpoints:
        return func()
    _scoped_checkpoints[get_ident()] = []
    try:
        return func()
    finally:
        for folder in _scoped_checkpoints.pop(get_ident()):
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        # Spark deletes shuffle files only after the shuffle is garbage collected.
        gc.collect()
        spark._jvm.System.gc()


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in a single pass."""
    metrics = Observation()
    return (
        checkpointed(frame.observe(metrics, expr("count(*) AS rows"))),
        metrics.get["rows"],
    )


def scratch_table(
    frame: DataFrame, counting: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame as Parquet in the shared folder; return the table and its row count.

    Unlike a checkpoint, the table has accurate size statistics for join planning and supports
    column pruning. Rows are counted during the write, optionally only those matching `counting`.
    """
    spark = frame.sparkSession
    folder = resolve_work_folder(spark)
    metrics = Observation()
    row_count = count("*") if counting is None else count_if(counting)
    frame.observe(metrics, row_count.alias("rows")).write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder), metrics.get["rows"]
