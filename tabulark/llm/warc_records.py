"""Read and write WARC 1.1 records as streams of chunks, without buffering whole records in memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 2**22

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative payload length and SHA-1.

    The first chunk also carries `head`, the raw header bytes that precede the payload.
    """

    chunk_no: int
    is_last: bool
    bytes_so_far: int
    sha1_so_far: str
    head: bytes | None
    data: bytes


def sha1_hex(digest_field: str | None) -> str | None:
    """Convert a base32 or hex SHA-1 digest field to lowercase hex. Return None if it is missing or not SHA-1."""
    algorithm, _, value = (digest_field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def build_response_headers(
    fields: Mapping[str, object], payload_bytes: int, sha1: str
) -> bytes:
    """Build a page's WARC and HTTP headers, omitting null fields. A revisit's WARC length excludes the payload."""
    http_headers = _HTTP_HEADER_TEMPLATE % payload_bytes
    content_fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if fields["WARC-Type"] == "revisit" else payload_bytes),
    }
    lines = (
        f"{name}: {value}\r\n"
        for name, value in {**fields, **content_fields}.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_headers


def write_records(stream: BinaryIO, chunks: Iterable[Chunk]) -> int:
    """Write consecutive chunks as one gzip member per record, and return the number of records.

    The running digest must match the one on the last chunk, so a record with missing data is never completed.
    """
    n_records = expected_chunk_no = 0
    for chunk in chunks:
        if chunk.chunk_no != expected_chunk_no:
            raise ValueError(f"a record lacks its chunk {expected_chunk_no}")
        if expected_chunk_no == 0:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            hasher = hashlib.sha1()
            stream.write(compressor.compress(chunk.head))
        hasher.update(chunk.data)
        stream.write(compressor.compress(chunk.data))
        expected_chunk_no += 1
        if chunk.is_last:
            if hasher.hexdigest() != chunk.sha1_so_far:
                raise ValueError(
                    f"a payload does not match its digest {chunk.sha1_so_far}"
                )
            stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
            n_records, expected_chunk_no = n_records + 1, 0
    if expected_chunk_no:
        raise ValueError(f"a record lacks its chunk {expected_chunk_no}")
    return n_records


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the next blank line, consuming at most `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    for line in (raw.decode(errors="replace").rstrip("\r\n") for raw in lines):
        if line[:1] in (" ", "\t"):
            fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
        elif line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def read_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield one or more (fields, chunk) pairs per record of an uncompressed stream. Payloads exclude HTTP headers."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        header_lines = [line, *_read_header_lines(stream, MAX_HEADER_BYTES)]
        fields = _fields(header_lines[1:])
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"no valid WARC record starts with {line[:40]!r}")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            header_lines.append(
                b"".join(_read_header_lines(stream, min(length, MAX_HEADER_BYTES)))
            )
            length -= len(header_lines[-1])
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
            end = min(start + chunk_bytes, length)
            if len(data := stream.read(end - start)) < end - start:
                raise ValueError(
                    f"the archive ends within record {fields.get('warc-record-id')}"
                )
            hasher.update(data)
            headers = None if chunk_no else b"".join(header_lines)
            yield fields, Chunk(
                chunk_no, end == length, end, hasher.hexdigest(), headers, data
            )
