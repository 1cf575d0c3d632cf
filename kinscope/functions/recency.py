"""Expressions for login timestamps and recency, all independent of time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, typeof, when

from kinscope.rules import RECENCY_EDGES

# 'YYYY-MM-DD HH:MM:SS'. Year 0000 is rejected; databases use it as a sentinel for "never".
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"source times have no zone, so {timestamp} must not have one either"
        )
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def coerce_timestamp(value: Column) -> Column:
    """Cast a timestamp or 'YYYY-MM-DD HH:MM:SS' string to TIMESTAMP_NTZ; otherwise return null."""
    text = value.cast("string")
    well_formed = typeof(value).startswith("timestamp") | text.rlike(TIMESTAMP_PATTERN)
    return when(well_formed, text.try_cast("timestamp_ntz"))


def days_since(timestamp: Column, as_of: Column) -> Column:
    """Count 24-hour days from `timestamp` to `as_of`, floored: a second after `as_of` gives -1."""
    return floor((as_of - timestamp).cast("decimal(18, 6)") / SECONDS_PER_DAY).cast(
        "bigint"
    )


def recency_bucket(days: Column, edges: Sequence[int] = RECENCY_EDGES) -> Column:
    """Return the index of the last edge <= `days`; null if `days` is null or below the first."""
    cases = [when(days >= edge, bucket) for bucket, edge in enumerate(edges)]
    return coalesce(*reversed(cases))
