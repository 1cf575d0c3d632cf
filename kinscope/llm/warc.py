"""Write web pages to WARC archives and read them back, reassembling segmented records."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from hashlib import md5
from itertools import batched
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinscope.llm import warc_format
from kinscope.llm.file_streams import file_streams, read_raw_lines
from kinscope.llm.tables import stage_with_metrics
from kinscope.operators.joins import join_many_to_one
from kinscope.sources.files import find_files, rename

SEGMENT_BYTES = 16 << 10
# Maximum total block size per archive, since each archive is read by a single task.
ARCHIVE_BYTES = 128 << 20
EXTENSIONS = (".warc", ".gz")
_MAX_SEGMENT_BYTES = 8 << 20
_MAX_CONCURRENT_RENAMES = 16
_RECORDS_PER_BATCH = 512
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_CHARS = re.compile(r"[\x00-\x20\x7f]")

_METADATA_SCHEMA = """record_id string, record_type string, url string, date string, page_id bigint,
                  refers_to string, stated_digest string, content_type string"""
_SEGMENT_SCHEMA = (
    f"origin string, number bigint, total bigint, block binary, {_METADATA_SCHEMA}"
)
_RECORD_SCHEMA = (
    f"{_METADATA_SCHEMA}, payload binary, payload_digest string, status string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write one record per page to `*.warc.gz` files under `path`, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record and
    the others become revisit records. Null ids sort lowest, and the URL hash breaks ties. Duplicate
    rows produce duplicate records. A null id or URL omits that header, and spaces and control
    characters in URLs are percent-encoded. Blocks larger than `segment_bytes` are split across
    continuation records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"a segment has between 1 and {_MAX_SEGMENT_BYTES} bytes")
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = pages.selectExpr(
        "struct(bigint(page_id) AS page_id, xxhash64(url) AS url_hash) AS capture",
        "string(url)",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    payload_groups = payload_groups.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    originals, metrics = stage_with_metrics(
        payload_groups.where("copies > 1"), largest="max(copies)"
    )
    df = join_many_to_one(
        df, originals, "content", "left", metrics["largest"], metrics["rows"]
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batched(_iter_rows(batches), _RECORDS_PER_BATCH):
            members = [
                member
                for page in batch
                for member in _page_to_gzip_members(page, date, segment_bytes)
            ]
            # A gzip member under 16 MiB ends in a zero byte, which the text writer restores as the
            # line separator. This lets Spark commit archives on any file system and across retries.
            lines = pa.array(
                [member.removesuffix(b"\0") for member in members], pa.binary()
            )
            yield pa.record_batch({"line": lines})

    lines_df = df.mapInArrow(serialize_partition, "line binary").selectExpr(
        "string(line)"
    )
    lines_df.write.option("maxRecordsPerFile", ARCHIVE_BYTES // segment_bytes).text(
        path, "none", "\0"
    )

    def rename_part_file(file: str) -> None:
        rename(spark, file, f"{file.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, find_files(spark, path, "part-*.txt")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.warc` and `*.gz` archives at `path`, returning one row per logical record.

    The columns are record_id, record_type, url, date, page_id, refers_to (a record id),
    stated_digest, content_type, payload, payload_digest and status. Segments may be out of order
    or spread across archives. Revisit records have no payload; see `resolve_revisits`.

    `status` is 'ok' or the reason the payload is missing: 'truncated', 'missing_segment',
    'length_mismatch', 'bad_framing' or 'digest_mismatch'. Archives are streamed and may be of any
    size, but each record must fit in a task's memory.
    """
    archives = read_raw_lines(spark, path, EXTENSIONS)

    def parse_unsegmented_records(archive: Iterator[bytes]) -> Iterator[dict]:
        for fields, block in warc_format.parse_archive(archive):
            if not _segment_origin_id(fields):
                yield _decode_record(
                    _extract_metadata(fields),
                    block,
                    "truncated" if block is None else None,
                )

    def parse_segments(archive: Iterator[bytes]) -> Iterator[dict]:
        for fields, block in warc_format.parse_archive(archive):
            if origin_id := _segment_origin_id(fields):
                number = _parse_int64(fields["warc-segment-number"])
                total_length = _parse_int64(fields.get("warc-segment-total-length"))
                segment = {
                    "origin": origin_id,
                    "number": number,
                    "total": total_length,
                    "block": block,
                }
                yield _extract_metadata(fields) | segment

    def decode_segment_group(group: Mapping) -> Iterator[dict]:
        yield _decode_record(
            group["first"], b"".join(filter(None, group["blocks"])), group["fault"]
        )

    # Parsing the archives twice is cheaper than shuffling the unsegmented records.
    groups = _reassemble_segments(
        _flat_map(archives, file_streams, parse_segments, _SEGMENT_SCHEMA)
    )
    reassembled_df = _flat_map(groups, _iter_rows, decode_segment_group, _RECORD_SCHEMA)
    return _flat_map(
        archives, file_streams, parse_unsegmented_records, _RECORD_SCHEMA
    ).union(reassembled_df)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with `columns` from the referenced record; null for non-revisits."""
    records, metrics = stage_with_metrics(
        records, revisits="count_if(record_type = 'revisit')"
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), struct(*columns)
    )
    originals = originals.toDF("refers_to", "original").dropDuplicates(["refers_to"])
    resolved_df = join_many_to_one(
        revisits, originals, "refers_to", "left", metrics["revisits"]
    )
    return non_revisits.unionByName(resolved_df, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return the first segment's metadata, the ordered blocks and any error for each record."""
    metadata = struct(*StructType.fromDDL(_METADATA_SCHEMA).names).alias("described")
    deduplicated_df = segments.groupBy("origin", "number").agg(
        F.max(struct("block", "total", metadata)).alias("segment"),
        count("*").alias("copies"),
    )
    sorted_parts = expr(
        "sort_array(collect_list(struct(number, segment.*, copies))) AS parts"
    )
    error = """CASE WHEN exists(parts, part -> part.block IS NULL) THEN 'truncated'
                    WHEN parts.number <> sequence(1L, size(parts))
                         OR element_at(parts, -1).total IS NULL THEN 'missing_segment'
                    WHEN aggregate(parts.block, 0L, (bytes, block) -> bytes + length(block))
                         <> element_at(parts, -1).total THEN 'length_mismatch' END AS fault"""
    return (deduplicated_df.groupBy("origin").agg(sorted_parts)).selectExpr(
        "parts[0].described AS first",
        "parts.block AS blocks",
        error,
        "explode(sequence(1L, parts[0].copies)) AS copy",
    )


def _page_to_gzip_members(
    page: Mapping, date: str, segment_bytes: int
) -> Iterator[bytes]:
    def make_record_id(capture: Mapping) -> str:
        id_hash = md5(
            page["content"] + f"{capture['page_id']} {capture['url_hash']}".encode()
        )
        return f"<{UUID(bytes=id_hash.digest(), version=3).urn}>"

    is_revisit = page["original"] not in (None, page["capture"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["capture"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_format.build_http_response(None if is_revisit else page["payload"])
    return warc_format.compress_record_segments(fields, block, segment_bytes)


def _segment_origin_id(fields: Mapping[str, str]) -> str | None:
    """Return a segment's origin record id, or None if the record is not segmented."""
    if "warc-segment-number" in fields:
        return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
    return None


def _extract_metadata(fields: Mapping[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "content_type": fields.get("content-type"),
    }


def _decode_record(metadata: dict, block: bytes | None, error: str | None) -> dict:
    """Return the metadata with a status, plus the block's payload if it passes validation."""
    if error or metadata["record_type"] == "revisit":
        return metadata | {"status": error or "ok"}
    is_http = (metadata["content_type"] or "").lower().startswith("application/http")
    if (
        payload := warc_format.extract_http_payload(block) if is_http else block
    ) is None:
        return metadata | {"status": "bad_framing"}
    digest = warc_format.payload_digest(payload)
    algorithm, _, expected_digest = (
        (metadata["stated_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return metadata | {"status": "digest_mismatch"}
    return metadata | {"payload": payload, "payload_digest": digest, "status": "ok"}


def _parse_int64(text: str | None) -> int | None:
    is_number = text and len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _flat_map[T](
    df: DataFrame,
    iter_items: Callable[[Iterator[pa.RecordBatch]], Iterator[T]],
    to_rows: Callable[[T], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Flat-map `to_rows` over each partition's items, emitting small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for item in iter_items(batches) for row in to_rows(item))
        for batch in batched(rows, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), arrow_schema)

    return df.mapInArrow(map_partition, schema)
