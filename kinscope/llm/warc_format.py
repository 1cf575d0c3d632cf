"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from itertools import count
from uuid import NAMESPACE_URL, uuid5

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 4096
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PIECE_BYTES = 1 << 14
# A corrupt gzip member can overrun later members, so retain this many bytes to rescan for them.
_LOOK_BACK_BYTES = 1 << 20
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return b32encode(sha1(payload).digest()).decode()


def build_http_response(payload: bytes | None) -> bytes:
    """Build an HTML response with chunked transfer encoding; headers only if `payload` is None."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    headers += b"Transfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return headers
    chunks = [
        payload[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(payload), CHUNK_BYTES)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    headers, separator, body = message.partition(BLANK_LINE)
    if not separator:
        return None
    if (
        not _parse_fields(headers)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_line.end() : offset - 2])
    return None


def compress_record_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record as a gzip member, plus continuations if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _build_gzip_member(fields, block)
        return
    yield _build_gzip_member(
        {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    origin_id = fields["WARC-Record-ID"]
    for number, offset in zip(
        count(2), range(segment_bytes, len(block), segment_bytes)
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield _build_gzip_member(continuation, block[offset : offset + segment_bytes])


def parse_archive(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (header fields, block) for each record in a plain or gzipped archive.

    Field names are lowercased. One record is buffered at a time, and chunk boundaries do not affect
    the result. A truncated or corrupt record has None as its block, and parsing resumes at the next
    gzip member.
    """
    stream = _ChunkBuffer(chunks)
    buffer = bytearray()
    is_corrupt = False
    is_gzipped = stream.peek(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC
    for chunk in (
        _iter_decompressed_chunks(stream) if is_gzipped else _iter_plain_chunks(stream)
    ):
        if chunk and not is_corrupt:
            buffer += chunk
        while not is_corrupt and (header_end := buffer.find(BLANK_LINE)) >= 0:
            fields = _parse_fields(buffer[:header_end])
            start = header_end + len(BLANK_LINE)
            length = fields.get("content-length", "")
            if is_corrupt := not (buffer.startswith(b"WARC/") and length.isdecimal()):
                break
            end = start + int(length[:20])
            if (terminator := buffer[end : end + len(BLANK_LINE)]) != BLANK_LINE:
                is_corrupt = len(terminator) == len(BLANK_LINE)
                break
            yield fields, bytes(buffer[start:end])
            del buffer[: end + len(BLANK_LINE)]
        if chunk is None and buffer:
            yield _parse_fields(buffer.partition(BLANK_LINE)[0]), None
            buffer, is_corrupt = bytearray(), False


class _ChunkBuffer:
    """A peekable byte stream that reads chunks on demand and buffers them until dropped."""

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks = filter(None, chunks)
        self.held = bytearray()

    def peek(self, offset: int, size: int) -> bytearray:
        while len(self.held) < offset + size and (chunk := next(self.chunks, None)):
            self.held += chunk
        return self.held[offset : offset + size]

    def drop(self, size: int) -> None:
        del self.held[:size]

    def skip_to(self, marker: bytes) -> None:
        while (window := self.peek(0, _PIECE_BYTES)) and not window.startswith(marker):
            self.drop(
                window.find(marker) if marker in window else _PIECE_BYTES - len(marker)
            )


def _iter_plain_chunks(stream: _ChunkBuffer) -> Iterator[bytearray | None]:
    while chunk := stream.peek(0, _PIECE_BYTES):
        yield chunk
        stream.drop(len(chunk))
    yield None


def _iter_decompressed_chunks(stream: _ChunkBuffer) -> Iterator[bytes | None]:
    """Yield decompressed chunks of consecutive gzip members, with None after each member."""
    while stream.peek(0, 1):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = 0
        try:
            while not decompressor.eof and (chunk := stream.peek(offset, _PIECE_BYTES)):
                yield decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
                stream.drop(max(offset - _LOOK_BACK_BYTES, 0))
                offset = min(offset, _LOOK_BACK_BYTES)
            stream.drop(offset)
        except zlib.error:
            stream.drop(1)
            stream.skip_to(_GZIP_MAGIC)
        if not decompressor.eof:
            # Emit a dummy byte so that a corrupt member is reported even if it produced no data.
            yield b"\0"
        yield None


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    headers = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(headers.encode() + block + BLANK_LINE, 1, _GZIP_WBITS)


def _parse_fields(headers: bytes | bytearray) -> dict[str, str]:
    lines = (
        headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    pairs = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
