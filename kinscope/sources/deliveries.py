"""File-based change tracking to separate new source rows from those already processed."""

import json
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kinscope.functions.recency import timestamp_ntz_literal
from kinscope.schemas import SOURCE_COLUMNS, TABLES
from kinscope.session import run_concurrently
from kinscope.sources.files import (
    get_file_signatures,
    find_files,
    read_bytes,
    write_bytes,
)
from kinscope.sources.tables import locate_table


class Delivery(NamedTuple):
    """A point-in-time snapshot of the source data: each table's files and their signatures.

    If `cutoff` is set, rows created at or after it are excluded.
    """

    files: dict[str, dict[str, str]]
    cutoff: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Snapshot the source files currently in a data folder."""
        paths = {
            table: locate_table(spark, data_dir, table).path for table in SOURCE_COLUMNS
        }
        return cls(
            {table: get_file_signatures(spark, path) for table, path in paths.items()}
        )

    def extends(self, previous: "Delivery") -> bool:
        """Return whether every file in a previous snapshot is still present and unchanged."""
        return all(
            files.items() <= self.files[t].items()
            for t, files in previous.files.items()
        )

    def rows(
        self, spark: SparkSession, data_dir: str, since: "Delivery | None" = None
    ) -> dict[str, DataFrame]:
        """Read each table, excluding the rows in `since`, a snapshot that this one extends."""

        def read_increment(table: str) -> DataFrame:
            seen_files = since.files[table] if since else {}
            source = locate_table(spark, data_dir, table)
            df = source.read(
                ["created_at"], sorted(self.files[table].keys() - seen_files.keys())
            )
            if since and since.cutoff:
                late_df = source.read(["created_at"], list(seen_files)).filter(
                    since._late(table)
                )
                df = df.union(late_df)
            return df.filter(~self._late(table))

        dfs = run_concurrently(
            spark, (partial(read_increment, table) for table in self.files)
        )
        return dict(zip(self.files, dfs))

    def _late(self, table: str) -> Column:
        if self.cutoff is None or "created_at" not in TABLES[table]:
            return lit(False)
        is_late = col("created_at") >= timestamp_ntz_literal(
            datetime.fromisoformat(self.cutoff)
        )
        return coalesce(is_late, lit(False))


def record_batch(
    spark: SparkSession, folder: str, snapshot: Delivery
) -> tuple[int, Delivery | None]:
    """Log a snapshot unless it is already the latest; return its batch number and predecessor."""
    log_files = find_files(spark, folder, "*.json")
    recent = [
        None,
        None,
        *(Delivery(*json.loads(read_bytes(spark, f))) for f in log_files[-2:]),
    ]
    if recent[-1] == snapshot:
        return len(log_files), recent[-2]
    write_bytes(
        spark, f"{folder}/{len(log_files) + 1:06d}.json", json.dumps(snapshot).encode()
    )
    return len(log_files) + 1, recent[-1]
