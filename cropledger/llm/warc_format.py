"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n")


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header_text.encode() + block + 2 * CRLF


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (with lowercase names) and block of each record in a plain or gzipped file.

    Blocks are read by length rather than scanned for delimiters, so they may contain any bytes.
    """
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record lacks its version line")
        headers = _parse_fields(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(
            block := _read_up_to(stream, int(length))
        ) < int(length):
            raise ValueError("a record is cut off or has no length")
        yield headers, block


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the de-chunked body of an HTTP message, or None if its chunked encoding is malformed.

    Chunk extensions and trailers are skipped. Content encodings such as gzip are not decoded.
    """
    stream = io.BytesIO(message)
    stream.readline()
    if (
        not _parse_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            break
    return None


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``Name: value`` headers up to an empty line, unfolding indented continuation lines."""
    headers, name = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
