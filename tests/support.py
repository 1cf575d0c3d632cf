"""Shared test helpers: DuckDB comparisons, test table builders and brute-force references."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinscope.schemas import TABLES
from kinscope.session import create_small_dataframe

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).fieldNames()
    return create_small_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the table's declared schema, padding short rows with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write one Parquet file per table and return the directory path."""
    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a table's declared columns as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(TABLES[table])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def copy_with_extra_rows(
    data_dir: str, extra_rows: Mapping[str, list[tuple]], output_dir: Path
) -> str:
    """Copy a data directory, appending extra rows to the given tables, and return the new path."""
    return write_tables(
        output_dir, {t: read_rows(data_dir, t) + extra_rows.get(t, []) for t in TABLES}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def fail(*_args, **_options):
    """Raise RuntimeError to stub a step that must not run or to simulate an interruption."""
    raise RuntimeError("stopped by the test")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory, with spilling disabled."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, replacing NaN with 'NaN' so it compares equal."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        ["NaN" if x != x else x for x in column.to_pylist()] for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row: tuple) -> list:
        return [(type(row[i]).__name__, row[i]) for i in sort_indices]

    return sorted(zip(*columns), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types or all(
        getattr(a, "value_type", a) == getattr(b, "value_type", b)
        for a, b in zip(actual.schema.types, expected.schema.types)
    )
    assert_same_rows(actual, expected)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_top_k(
    candidates: Mapping[int, Sequence[float]],
    queries: Mapping[int, Sequence[float]],
    k: int = 5,
) -> list[tuple[int, int, int]]:
    """Return each query's top k as (query_id, rank, account_id) by exhaustive cosine search."""
    ids = np.array(list(candidates))
    vectors = normalize_vectors(np.array(list(candidates.values()), float))
    neighbors = []
    for query_id in sorted(queries):
        similarities = (
            vectors @ normalize_vectors(np.array(queries[query_id], float))
        ).round(9)
        ranked_ids = ids[np.lexsort((ids, -similarities))]
        top_ids = ranked_ids[ranked_ids != query_id][:k].tolist()
        neighbors += [
            (query_id, rank, account_id)
            for rank, account_id in enumerate(top_ids, start=1)
        ]
    return neighbors
