"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 1 << 20
READ_CHUNK_BYTES = 1 << 14

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_NOT_ALLOWED_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Serialize a page as a WARC response or revisit record.

    If `original` is set, the record is a revisit that refers to `original["page_id"]` and omits the payload.
    """
    digest = payload_digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _NOT_ALLOWED_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original["page_id"], digest),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
    )


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_FORMAT)


def _record_size(start: bytes) -> int | None:
    """Return a record's total size from its leading bytes, or None if they don't begin with a complete header."""
    header_end = start.find(HEADER_TERMINATOR) if start.startswith(WARC_MAGIC) else -1
    length_match = _CONTENT_LENGTH.search(start, 0, header_end + 2)
    return length_match and header_end + int(length_match[1]) + 2 * len(
        HEADER_TERMINATOR
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its payload without any HTTP header."""
    header, _, block = record[: -len(HEADER_TERMINATOR)].partition(HEADER_TERMINATOR)
    lines = (
        header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")[1:]
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(HEADER_TERMINATOR)[2] if is_http else block


class ArchiveRange:
    """Reader for records that start within a byte range of an open archive. Records may extend far past the range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._is_gzip = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._buffer = file.read_at(end - start + READ_CHUNK_BYTES, start)

    def _read(self, offset: int, n_bytes: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + n_bytes <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + n_bytes]
        return self._file.read_at(n_bytes, offset) if offset < self._size else b""

    def _inflate(self, offset: int, keep: float) -> tuple[bytes, int] | None:
        """Decompress the gzip member at `offset` and return the record bytes and the member's end offset.

        Stops buffering output once at least `keep` bytes are retained. Returns None unless the member
        contains exactly one record.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        n_bytes = 0
        while not decompressor.eof:
            compressed = self._read(offset, READ_CHUNK_BYTES)
            if not compressed:
                return None
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if n_bytes < keep:
                chunks.append(chunk)
            offset = offset + len(compressed)
            n_bytes = n_bytes + len(chunk)
        record = b"".join(chunks)
        return (
            (record, offset - len(decompressor.unused_data))
            if _record_size(record) == n_bytes
            else None
        )

    def _plain_end(self, offset: int) -> int | None:
        prefix = self._read(offset, READ_CHUNK_BYTES)
        size = _record_size(
            prefix
            if HEADER_TERMINATOR in prefix
            else self._read(offset, MAX_HEADER_BYTES)
        )
        is_terminated = (
            size
            and self._read(
                offset + size - len(HEADER_TERMINATOR), len(HEADER_TERMINATOR)
            )
            == HEADER_TERMINATOR
        )
        return offset + size if is_terminated else None

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each well-formed candidate record in the range."""
        magic = GZIP_MAGIC if self._is_gzip else WARC_MAGIC
        for match in re.finditer(
            re.escape(magic), self._buffer[: self._end - self._start + len(magic) - 1]
        ):
            offset = self._start + match.start()
            if self._is_gzip:
                _, successor = self._inflate(offset, keep=MAX_HEADER_BYTES) or (
                    None,
                    None,
                )
            else:
                successor = self._plain_end(offset)
            if successor:
                yield offset, successor

    def record(self, offset: int) -> tuple[bytes, int] | None:
        """Return the record at `offset` and the next offset, or None if no complete record starts there."""
        if self._is_gzip:
            return self._inflate(offset, keep=float("inf"))
        end = self._plain_end(offset)
        return end and (self._read(offset, end - offset), end)
