"""Parse and serialise WARC records (ISO 28500) on plain byte streams."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


class Record(NamedTuple):
    """A WARC record: its raw `header`, its parsed `fields` keyed by lower-case name, and its content `block`."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record as it is stored in an archive."""
        return b"".join((self.header, self.block, _BLANK_LINE))

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP header fields and the payload. For a non-HTTP record, the whole block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        http_header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_header_fields(http_header), payload


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, setting its Content-Length."""
    return Record(
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)}), {}, block
    ).to_bytes()


def labelled_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in the conventional digest field format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_as_hex(digest_field: str) -> str | None:
    """Return the SHA-1 in a digest field as lower-case hex, or None if the field does not contain one."""
    algorithm, _, value = digest_field.lower().partition(":")
    try:
        digest = (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive. Content-Length alone determines where a record ends."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record should start at {line[:40]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            header += (line := stream.readline(_MAX_HEADER_BYTES))
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's header does not end")
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        yield Record(
            bytes(header),
            fields,
            b"".join(_read_exactly(stream, int(fields["content-length"]))),
        )


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read `length` bytes in chunks, so that a corrupt length causes an error instead of a huge allocation."""
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        length -= len(chunk)
        yield chunk


def _parse_header_fields(header: bytes | bytearray) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}
