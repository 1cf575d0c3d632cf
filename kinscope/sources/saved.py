"""Versioned tables persisted between runs as plain Spark output folders.

Every write goes to a new numbered subfolder, a *version*, and is committed only once Spark writes
its `_SUCCESS` marker. Nothing is overwritten or deleted, so an interrupted write is never read,
readers see either the old table or the new one, and DataFrames over earlier versions stay valid.
Each table assumes a single writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from math import inf
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from kinscope.sources.files import find_files, get_folder_size

MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-[0-9a-f]{8}-(?P<kind>whole|part|merged)(?:-(?P<label>.+))?"
)
LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")
# An upsert table is fully rewritten only once its deltas reach this fraction of the base's bytes.
COMPACTION_THRESHOLD = 0.25

type Kind = Literal["whole", "part", "merged"]


class Version(NamedTuple):
    """A committed write: a snapshot ("whole"), a delta ("part") or compacted deltas ("merged")."""

    number: int
    name: str
    kind: Kind
    label: str

    @property
    def whole(self) -> bool:
        return self.kind == "whole"


class VersionedFolder:
    """A folder of versions. Subclasses define how the versions combine into a table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._written_schema: StructType | None = None

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = find_files(self.spark, self.folder, "*/_SUCCESS")
        matches = filter(
            None,
            (VERSION_NAME_PATTERN.fullmatch(path.split("/")[-2]) for path in markers),
        )
        return sorted(
            Version(int(match["number"]), match[0], match["kind"], match["label"] or "")
            for match in matches
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def load(self) -> DataFrame:
        """Load the current table. Raise FileNotFoundError if no version has been committed."""
        return self.rows_of(self._live())

    def rows_of(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows stored in the given versions."""
        return self._read([self._path(version) for version in versions])

    def superseded(self) -> list[str]:
        """List the obsolete folders that a retention job can delete."""
        versions = self.versions()
        live_versions = self._live()
        return [
            self._path(version) for version in versions if version not in live_versions
        ]

    def _live(self, through: float = inf) -> list[Version]:
        versions = [version for version in self.versions() if version.number <= through]
        if not versions:
            raise FileNotFoundError(f"nothing is saved in {self.folder}")
        base_index = max(
            (i for i, version in enumerate(versions) if version.whole), default=0
        )
        base, *deltas = versions[base_index:]
        compacted_index = max(
            (i for i, v in enumerate(deltas) if v.kind == "merged"), default=0
        )
        return [base, *deltas[compacted_index:]]

    def _path(self, version: Version) -> str:
        return f"{self.folder}/{version.name}"

    def _next_version(self, kind: Kind, label: str = "") -> Version:
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits and _ . -, unlike {label!r}"
            )
        number = max((version.number for version in self.versions()), default=0) + 1
        name_parts = (f"{number:06d}", uuid4().hex[:8], kind, label)
        return Version(number, "-".join(filter(None, name_parts)), kind, label)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._written_schema = df.schema
        return df.write.option(MARK_SUCCESS_KEY, "true")

    def _write(self, df: DataFrame, path: str) -> None:
        self._writer(df).parquet(path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if self._written_schema:
            reader = reader.schema(self._written_schema)
        return reader.parquet(*paths)


class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on every write."""

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new snapshot and return a DataFrame over the written files."""
        path = self._path(self._next_version("whole"))
        self._write(df, path)
        return self._read([path])

    def load_or_build(
        self, build: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Load the table, first building and saving it if it is missing or `refresh` is set."""
        return self.save(build()) if refresh or not self.exists() else self.load()

    def stamp(self) -> str:
        """Return the current version's name, for use as a cache key for derived results."""
        return self._live()[-1].name


def materialize_table(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Load the Parquet table saved in `folder`, building and saving it first if needed."""
    return SnapshotTable(spark, folder).load_or_build(build, refresh)


class AppendOnlyTable(VersionedFolder):
    """A table with idempotent appends: each labelled batch is written only once."""

    def load(self, through: float = inf) -> DataFrame:
        """Load the table as of version `through`, or the latest version by default."""
        return self.rows_of(self._live(through))

    def append(self, df: DataFrame, label: str, overwrite: bool = False) -> None:
        """Append `df`, or replace the table if `overwrite` is set. Skip committed labels."""
        if not self.holds(label):
            version = self._next_version("whole" if overwrite else "part", label)
            self._write(df, self._path(version))


class DatePartitionedTable(VersionedFolder):
    """A date-partitioned table with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, folder: str, date_column: str) -> None:
        super().__init__(spark, folder)
        self.date_column = date_column

    def replace_dates(self, df: DataFrame) -> None:
        """Replace only the date partitions present in `df`."""
        writer = self._writer(df.withColumn("date", col(self.date_column)))
        writer.partitionBy("date").parquet(self._path(self._next_version("part")))

    def date_folders(self) -> list[str]:
        """List the latest partition folder for each date, in date order."""
        latest_paths = {}
        for version in self._live():
            for path in find_files(self.spark, self._path(version), "date=*"):
                latest_paths[path.rsplit("/", 1)[1]] = path
        return [latest_paths[partition] for partition in sorted(latest_paths)]

    def superseded(self) -> list[str]:
        partitions = (
            find_files(self.spark, self._path(v), "date=*") for v in self.versions()
        )
        return sorted(
            {path for paths in partitions for path in paths} - set(self.date_folders())
        )

    def load(self) -> DataFrame:
        return self._read(self.date_folders()).drop("date")


class UpsertTable(VersionedFolder):
    """A merge-on-read table with one row per key, where upserts are written as deltas.

    Reads return each key's latest row, or the one with the highest `newest_by` value if that
    column is set. Upserts periodically compact the deltas so that a reader never merges more than
    `compact_every` of them. The base snapshot is rewritten only once the deltas reach
    COMPACTION_THRESHOLD times its size, so small upserts stay cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: str | None = None,
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.newest_by = newest_by
        self.compact_every = compact_every

    def load(self, through: float = inf) -> DataFrame:
        """Load the table as of version `through`, or the latest version by default."""
        base, *deltas = self._live(through)
        df = (
            self._patched(base, self.rows_of(deltas))
            if deltas
            else self.rows_of([base])
        )
        return df.drop("_version", "_deleted")

    def load_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the table, initializing it from `build()` if it does not exist."""
        if not self.exists():
            self.upsert(build())
        return self.load()

    def keys_written_since(
        self, version_number: int, through: float = inf
    ) -> DataFrame:
        """Return the distinct keys written after version `version_number`."""
        changes_df = self.rows_of(self._live(through)).filter(
            f"_version > {version_number}"
        )
        return changes_df.select(self.keys).distinct()

    def take_delivery(
        self, batch_name: str, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert a batch unless it is already the latest version. Older batches are reapplied."""
        versions = self.versions()
        if not versions or versions[-1].label.rpartition(".")[0] != batch_name:
            self.upsert(df, f"{batch_name}.{len(versions)}", deleted)

    def upsert(
        self, df: DataFrame, label: str = "", deleted: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have at most one row per key, and delete the keys in `deleted`.

        An upsert whose label is already committed is skipped, making batch retries idempotent.
        """
        versions = self.versions()
        if label and any(version.label == label for version in versions):
            return
        version = self._next_version(self._next_kind() if versions else "whole", label)
        changes_df = df.withColumn("_deleted", lit(False))
        if deleted is not None and versions:
            tombstones_df = deleted.select(self.keys).withColumn("_deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version.number))
        if version.kind != "part" and versions:
            base, *deltas = self._live()
            changes_df = (
                self.rows_of(deltas).unionByName(changes_df) if deltas else changes_df
            )
            changes_df = (
                self._patched(base, changes_df)
                if version.whole
                else self._latest(changes_df)
            )
        self._write(changes_df, self._path(version))

    def _next_kind(self) -> Kind:
        if len(versions := self._live()) < self.compact_every:
            return "part"
        base_size, *delta_sizes = (
            get_folder_size(self.spark, self._path(v)) for v in versions
        )
        return (
            "whole"
            if sum(delta_sizes) >= COMPACTION_THRESHOLD * base_size
            else "merged"
        )

    def _patched(self, base: Version, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the base snapshot, sorting only the rows of changed keys.

        Spark broadcasts the changed keys if the delta files are small.
        """
        base_df = self.rows_of([base])
        keys_df = changes_df.select(self.keys).toDF(*(f"_{key}" for key in self.keys))
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys]
        if self.newest_by:
            changes_df = changes_df.unionByName(
                base_df.join(keys_df, join_condition, "left_semi")
            )
        latest_df = self._latest(changes_df).filter("NOT _deleted")
        return base_df.join(keys_df, join_condition, "left_anti").unionByName(latest_df)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        sort_order = [desc(name) for name in (self.newest_by, "_version") if name]
        row_number = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(sort_order)
        )
        return changes_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
