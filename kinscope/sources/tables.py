"""Readers for input tables, stored as a `NAME.parquet` file or folder, or as a database extract."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kinscope.rules import VERIFIED
from kinscope.schemas import SOURCE_COLUMNS, TABLES
from kinscope.session import run_concurrently
from kinscope.sources.files import get_file_signatures
from kinscope.sources.saved import SnapshotTable
from kinscope.sources.workspace import compute_fingerprint


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path in a data folder."""
    return f"{data_dir}/{table}.parquet"


def get_landing_table(spark: SparkSession, data_dir: str, table: str) -> SnapshotTable:
    """Return the landing table that source database extracts are written to."""
    return SnapshotTable(spark, f"{data_dir}/extract/{table}")


class StoredTable(NamedTuple):
    """The Parquet files of an input table."""

    spark: SparkSession
    name: str
    path: str
    is_extract: bool

    def read(
        self, also: Sequence[str] = (), files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given files, cast to its declared schema."""
        df = self.conform(self.spark.read.parquet(*(files or [self.path])), also)
        return df if files or files is None else df.filter("false")

    def conform(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Cast rows from these files to the declared schema.

        An accounts extract with no `verified` column is assumed to contain only verified accounts.
        """
        if self.is_extract and self.name == "accounts" and "verified" not in df.columns:
            df = df.selectExpr("*", f"'{VERIFIED}' AS verified")
        return conform(df, self.name, also)

    def stamp(self) -> str:
        """Return a fingerprint that changes whenever a file is added, removed or rewritten."""
        return compute_fingerprint(get_file_signatures(self.spark, self.path))


def locate_table(spark: SparkSession, data_dir: str, table: str) -> StoredTable:
    """Resolve a table to its latest committed extract, falling back to `NAME.parquet`."""
    if (landing_table := get_landing_table(spark, data_dir, table)).exists():
        return StoredTable(
            spark, table, f"{landing_table.folder}/{landing_table.stamp()}", True
        )
    return StoredTable(spark, table, get_table_path(data_dir, table), False)


def conform(df: DataFrame, table: str, also: Sequence[str] = ()) -> DataFrame:
    """Project a DataFrame onto a table's declared schema, failing if a required column is missing.

    Source tables require only the columns that the feature build reads and those named in `also`,
    so an extract without row ids and creation times is still a valid input.
    """
    required_columns = {*SOURCE_COLUMNS.get(table, TABLES[table]), *also}
    schema = {
        name: dtype for name, dtype in TABLES[table].items() if name in required_columns
    }
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [name for name in schema if name not in actual_columns]:
        raise ValueError(
            f"table {table} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, also: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, cast to its declared schema.

    The files' own schema is validated, because passing the declared schema to the reader would
    silently fill a missing column with nulls.
    """
    return locate_table(spark, data_dir, table).read(also)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, also: Sequence[str] = ()
) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the requested order."""
    readers = (partial(read_table, spark, data_dir, table, also) for table in tables)
    return run_concurrently(spark, readers)


def read_sources(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Read the seven source tables into a dict keyed by table name."""
    return dict(
        zip(SOURCE_COLUMNS, read_tables(spark, data_dir, *SOURCE_COLUMNS, also=also))
    )
