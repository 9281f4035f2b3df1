"""Parsing and serialization of web archive records: ARC versions 1 and 2, and WARC 1.1."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header line patterns by ARC version. URLs and content types may contain spaces, so the date anchors the match.
_COMMON_HEADER_FIELDS = (
    rb"(?P<url>.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*) "
)
_VERSION_2_FIELDS = rb"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<stated_offset>\d+) (?P<file>\S+) "
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_FIELDS + rb"(?P<length>\d+)\r?\n"),
    2: re.compile(_COMMON_HEADER_FIELDS + _VERSION_2_FIELDS + rb"(?P<length>\d+)\r?\n"),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_READ_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, so subsequent records cannot be located."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes; ``head`` is the HTTP status line and headers, or empty."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    head: bytes
    payload: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")

    def record_id(self, file_name: str) -> str:
        """Return a deterministic record ID that is stable across conversions."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{file_name} {self.offset} {self.date} {self.url}"
        ).urn


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records using their declared lengths. A version block sets the format of subsequent headers."""
    version, offset = None, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        # The version block's header line has the same leading and trailing fields in both versions.
        is_version_block = line.startswith(b"filedesc:")
        pattern = _HEADER_PATTERNS.get(1 if is_version_block else version)
        if not (fields := pattern and pattern.fullmatch(line)):
            raise CorruptArchiveError(
                f"No header line of ARC version {version or '1 or 2'} at byte {start}."
            )
        content = _read_exactly(stream, int(fields["length"]))
        offset += len(content)
        if is_version_block:
            version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
        url, address, content_type = (
            _percent_encode(fields[name]) for name in ("url", "address", "content_type")
        )
        date = _to_iso_date(fields["date"])
        yield ArcRecord(
            start,
            url.replace(" ", "%20"),
            address,
            date,
            content_type,
            *split_http(content),
        )


def format_warc(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty ``fields`` and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        fields = header_fields(b"".join(header_lines))
        if not (
            line.startswith(b"WARC/") and fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"No WARC header at {line[:60]!r}.")
        yield fields, _read_exactly(stream, int(fields["content-length"]))


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split a response into its head (with the closing blank line) and payload. Non-HTTP content has an empty head."""
    head_match = _HTTP_HEAD.match(content)
    return (
        (head_match[0], content[head_match.end() :]) if head_match else (b"", content)
    )


def header_fields(header_block: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lowercase name. Duplicates keep the last value."""
    fields = (
        line.partition(":")
        for line in header_block.decode("utf-8", "replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt declared length fails at EOF instead of exhausting memory."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"A record declares {length} bytes, but the file ends after {length - remaining}."
        )
    return b"".join(chunks)


def _to_iso_date(digits: bytes) -> str:
    """Convert an ARC timestamp (UTC) to ISO 8601. Early crawlers omitted seconds or added milliseconds."""
    padded = digits.ljust(14, b"0")
    try:
        return f"{datetime(int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))).isoformat()}Z"
    except ValueError as error:
        raise CorruptArchiveError(f"{digits.decode()} is no date.") from error


def _percent_encode(field: bytes) -> str:
    """Percent-encode bytes outside printable ASCII, since ARC does not specify a character encoding."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()
