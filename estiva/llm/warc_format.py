"""Parse and serialize individual WARC records (ISO 28500) and decode their HTTP responses."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

# Limit on decompressed size. Larger payloads raise an error instead of crashing the executor.
MAX_PAYLOAD_BYTES = 2**28

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, accepting bare LF line endings and folded header lines."""
        header, *body = _HEAD_END.split(data, maxsplit=1)
        first_line, *lines = _FOLD.sub(" ", header.decode(errors="replace")).split("\n")
        pairs = (line.split(":", 1) for line in lines if ":" in line)
        fields = [(name.strip(), value.strip()) for name, value in pairs]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header, or ``default``. ``name`` must be lowercase."""
        for field_name, value in self.fields:
            if field_name.lower() == name:
                return value
        return default

    def headers(self) -> dict[str, str | list[str]]:
        """Return all headers in their original case. Repeated headers map to a list of values."""
        by_name: dict[str, list[str]] = {}
        for name, value in self.fields:
            by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in by_name.items()
        }


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body.

    Raises ``ValueError`` if the record is invalid or truncated.
    """
    record = Message.parse(data)
    length = _block_length(record)
    if len(record.body) < length:
        raise ValueError("the record is shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive. Raises ``ValueError`` on an invalid header."""
    while line := stream.readline():
        header = []
        while line.strip():
            header.append(line)
            line = stream.readline()
        if header:
            length = _block_length(Message.parse(b"".join(header)))
            block = stream.read(length)
            yield b"".join(
                [*header, line, block, RECORD_END if len(block) == length else b""]
            )


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields that are None or empty."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}" for name, value in fields if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + RECORD_END


def labelled_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hex digest.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    label, _, value = (expected or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests


def decode_payload(response: Message) -> str:
    """Decode an HTTP response body to text, handling chunked encoding and compression.

    The charset is taken from the byte order mark, the Content-Type header or the start of the
    page, in that order, and defaults to UTF-8.
    """
    data = response.body
    if "chunked" in response.get("transfer-encoding", "").lower():
        data = _decode_chunked(data)
    content_encoding = response.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        data = _decompress(data)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"the content coding {content_encoding} is not supported")
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    declared = _CHARSET.findall(
        response.get("content-type", "").encode() + b" " + data[:1024]
    )
    for charset in [*bom_charsets, *(name.decode() for name in declared)]:
        try:
            # Browsers treat ASCII and ISO-8859-1 as their superset, Windows-1252.
            use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            return data.decode("cp1252" if use_cp1252 else charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return data.decode(errors="replace")


def _block_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise ValueError("this is no WARC record")
    if not re.fullmatch("0*[0-9]{1,9}", length := record.get("content-length", "")):
        raise ValueError("the record has no usable Content-Length")
    return int(length)


def _decode_chunked(data: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the data unchanged if it isn't validly chunked.

    Crawlers often store the decoded body but keep the original Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while (size_line := _CHUNK_SIZE.match(data, offset)) is not None:
        offset = size_line.end() + int(size_line[1], 16)
        if offset == size_line.end():
            return b"".join(chunks)
        chunks.append(data[size_line.end() : offset])
    return data


def _decompress(data: bytes) -> bytes:
    gzip_or_zlib = zlib.MAX_WBITS | 32
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (gzip_or_zlib, raw_deflate):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                data, MAX_PAYLOAD_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_PAYLOAD_BYTES:
            raise ValueError(
                f"the payload inflates to more than {MAX_PAYLOAD_BYTES} bytes"
            )
        return decompressed
    raise ValueError("the compressed payload is damaged")
