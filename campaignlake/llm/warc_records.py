"""WARC (ISO 28500) record serialisation, and recovery of valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
_IS_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r]*)?\r\n")
_VERSION_BYTES = len(VERSION_LINES[0])
_READ_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class ArchiveEntry(NamedTuple):
    """A byte range of a file: a record with ``fields`` (lower-case names) and a payload, or a gap with a ``problem``."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    payload: bytes | None = None


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete, valid record."""


def format_sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise header fields and a content block as a record, adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    return b"".join([VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, compression_level: int) -> bytes:
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def recover_records(
    file: BinaryIO, max_bytes: int, allow_gzip: bool = True
) -> Iterator[ArchiveEntry]:
    """Yield the valid records in a seekable file and the gaps between them, covering every byte.

    A valid record passes its gzip checksum (if compressed), has the required fields, and matches its
    declared length and digests. After a failure, scanning resumes at the next byte to find a gzip member
    or version line that starts a valid record; a corrupt record's length is never trusted. A record or
    decompressed member larger than ``max_bytes`` is also a gap. Records in the same member share its offset.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    while offset < file_size:
        file.seek(offset)
        is_gzip = allow_gzip and file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        file.seek(offset)
        try:
            entries = (
                recover_records(_inflate(file, max_bytes), max_bytes, False)
                if is_gzip
                else [_parse_record(file, file_size, max_bytes)]
            )
        except CorruptRecordError as error:
            gap = gap or ArchiveEntry(offset, 0, str(error))
            offset = _find_next_candidate_offset(file, offset + 1, file_size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        start, offset, gap = offset, file.tell(), None
        for entry in entries:
            yield entry._replace(offset=start, length=offset - start)
    if gap:
        yield gap._replace(length=file_size - gap.offset)


def _find_next_candidate_offset(file: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _READ_BYTES):
        file.seek(start)
        if match := _RECORD_START_PATTERN.search(
            file.read(_READ_BYTES + _VERSION_BYTES)
        ):
            return start + match.start()
    return file_size


def _inflate(file: BinaryIO, max_bytes: int) -> BinaryIO:
    """Decompress the gzip member at the current position and advance to the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if content.tell() > max_bytes:
            raise CorruptRecordError("oversized gzip member")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content


def _parse_record(file: BinaryIO, file_size: int, max_bytes: int) -> ArchiveEntry:
    """Parse and validate the uncompressed record at the current position and advance to the end of the record."""
    start = file.tell()
    fields = _parse_header(file, max_bytes)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("unreadable length")
    length = int(fields["content-length"])
    if file.tell() + length + len(BLANK_LINE) > file_size:
        raise CorruptRecordError("truncated record")
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if not _matches_digest(block, fields.get("warc-block-digest")):
        raise CorruptRecordError("wrong block digest")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, _, body = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    payload = _decode_chunked_body(body) if _IS_CHUNKED.search(http_headers) else body
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if fields["warc-type"] != "revisit" and fields.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        # The standard hashes the de-chunked payload, but many crawlers hash the raw body.
        if not any(
            _matches_digest(content, fields.get("warc-payload-digest"))
            for content in (payload, body)
        ):
            raise CorruptRecordError("wrong payload digest")
    return ArchiveEntry(start, file.tell() - start, None, fields, payload)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if it is malformed or incomplete."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        end = header.end() + size
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    return body


def _parse_header(file: BinaryIO, max_line_bytes: int) -> dict[str, str]:
    if file.read(_VERSION_BYTES) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := file.readline(max_line_bytes).decode(errors="replace")) != "\r\n":
        is_continuation = name and line.startswith((" ", "\t"))
        if not line.endswith("\r\n") or not is_continuation and ":" not in line:
            raise CorruptRecordError("malformed header")
        if is_continuation:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r\n")
    if missing := [name for name in REQUIRED_FIELDS if name not in fields]:
        raise CorruptRecordError(f"no {missing[0]} field")
    return fields


def _matches_digest(content: bytes, labelled_digest: str | None) -> bool:
    """Check content against a base32 or hex digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
