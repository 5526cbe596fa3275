"""Parse and serialize Web ARChive records, WARC 1.0 and 1.1 (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

Fields = list[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_MAX_HEAD_BYTES = 1 << 24


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as `name: value` lines, omitting those whose value is `None`."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> Fields:
    """Unfold and parse `name: value` lines, lower-casing the names. Other lines are skipped."""
    text = _LINE_FOLD.sub(" ", lines.decode(errors="replace"))
    return [(name.lower(), value.rstrip(" \t")) for name, value in _FIELD.findall(text)]


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete record from its header fields and content block."""
    header = format_fields([*fields, ("Content-Length", len(block))])
    return b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields and content block. Raise `ValueError` if malformed."""
    while version := stream.readline(_MAX_HEAD_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        header = bytearray()
        while (line := stream.readline(_MAX_HEAD_BYTES)) not in (b"\r\n", b"\n"):
            header += line
            if not line or len(header) > _MAX_HEAD_BYTES:
                raise ValueError("a record's header doesn't end")
        fields = parse_fields(header)
        length = dict(fields).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record is cut off or has no length")
        yield fields, block


def split_http(message: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP request or response into its start line, header fields and body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    first_line, _, lines = header.partition(b"\n")
    return (
        first_line.decode(errors="replace").rstrip(),
        parse_fields(lines),
        b"".join(body),
    )
