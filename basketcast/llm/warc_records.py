"""Serialise and parse WARC 1.1 records (ISO 28500) as independently readable gzip members."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: Mapping[str, object]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Serialise the record as a gzip member, omitting fields that are ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = "\r\n".join([_VERSION, *lines]).encode()
        return zlib.compress(
            b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE]), level, _GZIP_WBITS
        )

    @classmethod
    def parse(cls, member: bytes) -> Record:
        """Parse a record from a gzip member."""
        header, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        if version != _VERSION or rest[length:] != _BLANK_LINE:
            raise ValueError("The bytes are not one whole WARC 1.1 record")
        return cls(fields, rest[:length])

    @property
    def payload(self) -> bytes:
        """The body of the HTTP response in the content block."""
        return self.block.partition(_BLANK_LINE)[2]

    def number(self, name: str) -> int | None:
        """Return a header field as an integer, or ``None`` if it is missing."""
        return int(self.fields[name]) if name in self.fields else None


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an archived page."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def make_record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``."""
    digest = hashlib.sha256(repr(key_parts).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def make_target_uri(url: str | None, page_id: int | None) -> str:
    """Percent-encode a URL for use in a header, or return a placeholder URN if it is missing."""
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"
