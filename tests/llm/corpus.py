"""Small synthetic corpora and reference implementations of operator logic."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinscope.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "position",
        "node",
        "size",
        "words",
        "lines",
        "windows",
        "votes",
        "kept",
        "row_key",
    ),
    *(
        "n_words",
        "length",
        "ids",
        "host",
        "path",
        "rule",
        "content",
        "payload",
        "key",
        "label",
    ),
    *("carried_0", "count", "item", "a.b"),
)


def make_words(seed: int, count: int) -> list[str]:
    """Generate a random word sequence unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghéß", k=rng.randint(5, 12))) for _ in range(count)
    ]


def make_sentence(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


# Covers null ids; null, empty and very long texts; a duplicate row; and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, make_sentence(9004, 40)),
    (None, None),
    (9005, make_sentence(9005, 30)),
    (9005, make_sentence(9005, 30)),
    (9005, make_sentence(9006, 30)),
    (9007, make_sentence(9007, 60_000)),
    (9008, "x" * 100_000),
    (-9009, "nul\0 no\u00a0break\u2003wide 😀 İstanbul"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a three-partition DataFrame in row order, adding columns that test for name collisions."""
    column_names = [field.split()[0] for field in schema.split(",")]
    partition_size = len(rows) // 3 + 1
    first, second, last = (
        create_small_dataframe(
            spark,
            (
                dict(zip(column_names, row))
                for row in rows[start : start + partition_size]
            ),
            schema,
        )
        for start in (0, partition_size, 2 * partition_size)
    )
    df = first.coalesce(1).union(second.coalesce(1)).union(last.coalesce(1))
    extra_columns = (
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_names
    )
    return df.select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def make_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "page_id bigint, url string, html string")


def get_vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def normalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)
