import gzip
import random
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, repeat

import pytest

from kinscope.llm.warc import read_records, resolve_revisits, write_archives
from kinscope.llm.warc_format import extract_http_payload, parse_archive
from tests.llm.corpus import normalize_rows, make_pages_df, make_sentence

CAPTURED_AT = datetime(2024, 6, 10, tzinfo=UTC)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_pages_round_trip_through_archives(spark, tmp_path):
    warc_like_text = "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0é😀"
    responses = [
        (n, f"http://a.example/{n}", make_sentence(n, 9 * n)) for n in range(1, 30)
    ]
    responses += [
        (40, None, warc_like_text),
        (41, "u", make_sentence(0, 40_000)),
        (42, "u", ""),
    ]
    responses += [(None, "u", "x")]
    responses += [responses[0], responses[20]]
    revisits = {
        (-1, "v", warc_like_text): 40,
        (None, "w", warc_like_text): 40,
        (-2, "x", None): 42,
    }
    path = str(tmp_path / "archives")
    write_archives(
        make_pages_df(spark, [*responses, *revisits]),
        path,
        CAPTURED_AT,
        segment_bytes=700,
    )

    records = resolve_revisits(
        read_records(spark, path), ["page_id", "payload"]
    ).collect()
    assert {row.status for row in records} == {"ok"}
    actual = [
        (
            r.page_id,
            r.url,
            bytes((r.original or r).payload),
            r.original and r.original.page_id,
        )
        for r in records
    ]
    expected = [
        (*row[:2], (row[2] or "").encode(), revisits.get(row))
        for row in [*responses, *revisits]
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    for row in records:
        if row.record_type == "response":
            assert row.payload_digest == b32encode(sha1(row.payload).digest()).decode()
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert content.count(b"WARC-Type: continuation") > 500


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    path = str(tmp_path / "archives")
    rows = [(1, "a b\r\nPage-ID: 9", "same"), (2, "u", "same")]
    write_archives(make_pages_df(spark, rows), path, CAPTURED_AT, min_revisit_bytes=5)
    actual = read_records(spark, path).select("page_id", "url", "record_type").collect()
    assert sorted(actual) == [
        (1, "a%20b%0D%0APage-ID:%209", "response"),
        (2, "u", "response"),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "archives"), CAPTURED_AT)
    assert read_records(spark, str(tmp_path / "archives")).collect() == []


def make_warc_record(
    record_id, block, segment_number=None, total_length=None, extra=""
):
    id_field = (
        "WARC-Segment-Origin-ID"
        if segment_number and segment_number > 1
        else "WARC-Record-ID"
    )
    header = f"WARC/1.0\r\n{id_field}: {record_id}\r\nContent-Type: application/http\r\n{extra}"
    header += f"WARC-Segment-Number: {segment_number}\r\n" if segment_number else ""
    header += f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_reassembles_segments_across_archives_and_reports_corruption(spark, tmp_path):
    # These archives are synthetic and deliberately corrupted.
    message = CHUNKED_RESPONSE_HEADER + b"5\r\nhello\r\n0\r\n\r\n"
    a = message[:20]
    b = message[20:52]
    c = message[52:]
    size = len(message)
    late_records = [
        make_warc_record("whole", c, 3, size),
        make_warc_record("gap", c, 3, size),
        make_warc_record("short", b + c, 2, 99),
    ]
    late_records += [
        make_warc_record("unended", b, 2),
        make_warc_record("headless", c, 2, size),
        make_warc_record("whole", b, 2),
    ]
    early_records = [
        make_warc_record(record_id, a, 1)
        for record_id in ("whole", "gap", "short", "unended")
    ]
    early_records += [
        make_warc_record("whole", b, 2),
        make_warc_record("framing", message[:-9]),
    ]
    early_records += [
        make_warc_record(
            "forged", message, extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
        )
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(late_records) + make_warc_record("cut", message)[:-10]
    )
    corrupt_member = gzip.compress(b"lost")[:10] + b"\xff" * 20
    (tmp_path / "b.warc.gz").write_bytes(
        corrupt_member + b"".join(map(gzip.compress, early_records))
    )

    records_df = read_records(spark, str(tmp_path)).selectExpr(
        "record_id", "status", "string(payload)"
    )
    assert normalize_rows(records_df.collect()) == normalize_rows(
        [
            ("whole", "ok", "hello"),
            ("gap", "missing_segment", None),
            ("unended", "missing_segment", None),
            (None, "missing_segment", None),
            ("short", "length_mismatch", None),
            ("framing", "bad_framing", None),
            ("forged", "digest_mismatch", None),
            ("cut", "truncated", None),
            (None, "truncated", None),
        ]
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 16_383, 10**6])
def test_parsing_is_independent_of_chunk_size(chunk_bytes):
    blocks = [random.Random(size).randbytes(size) for size in (0, 5, 40_000, 300)]
    records = [make_warc_record("name", block) for block in blocks]
    members = list(map(gzip.compress, records))
    # Synthetic corruption: a truncated gzip member and a long run of garbage bytes.
    corrupt_parts = [
        members[0],
        members[2][:900],
        members[2],
        b"junk" * 9_000,
        members[3],
    ]
    for parts, expected in (
        (records, blocks),
        (members, blocks),
        ([gzip.compress(b"".join(records))], blocks),
        (corrupt_parts, [blocks[0], None, blocks[2], None, blocks[3]]),
        ([], []),
    ):
        content = b"".join(parts)
        chunks = (
            content[offset : offset + chunk_bytes]
            for offset in range(0, len(content), chunk_bytes)
        )
        assert [block for _, block in parse_archive(chunks)] == expected


@pytest.mark.parametrize(
    ("lead", "pack", "records"),
    [(b"", bytes, 500), (b"", gzip.compress, 500), (b"junk\r\n\r\n", bytes, 1)],
)
def test_parser_memory_is_bounded_for_large_archives(lead, pack, records):
    chunks = chain(
        [lead],
        repeat(
            pack(make_warc_record("name", random.Random(1).randbytes(100_000))), 500
        ),
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in parse_archive(chunks)) == records
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"2;a=b\r\nab\r\nA\r\n0\r\n\r\n12345\r\n0\r\nT: y\r\n\r\n",
            b"ab0\r\n\r\n12345",
        ),
        (CHUNKED_RESPONSE_HEADER + b"0\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADER + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"-2\r\nab\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"2\r\nab\r\n", None),
        (b"HTTP/1.1 200 OK\r\n\r\n2\r\nab", b"2\r\nab"),
    ],
)
def test_payload_extraction_handles_transfer_encoding(message, payload):
    assert extract_http_payload(message) == payload
