"""WARC records as bytes: building them, and reading archives that may be damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]+\.[0-9]+\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length[ \t]*:[ \t]*([0-9]{1,18})[ \t]*\r?$")

# Compressed bytes read at a time; more than a member's rest is read again for the next one.
_INPUT = 1 << 14


def base32_sha1(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _header_text(value: str) -> str:
    """A value that cannot end its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def build_record(headers: dict[str, str | None], body: bytes, length: int) -> bytes:
    """A record of an HTTP answer, without the blank lines that end it. A revisit has no ``body``, but the ``length`` of the one it had."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    given = {**headers, "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(body))}
    lines = [f"{k}: {_header_text(v)}".encode() for k, v in given.items() if v is not None]
    return b"\r\n".join([VERSION, *lines, b"", http]) + body


@dataclass
class Entry:
    """A record, or a gap of bytes that hold none. ``within`` is the record's place in its uncompressed member."""

    offset: int
    length: int
    within: int = 0
    gap: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int | None = None


class Damaged(ValueError):
    """What stands here is not a whole record; ``kept`` holds records found in it all the same."""

    def __init__(self, reason: str, kept: list[Entry] | None = None):
        super().__init__(reason)
        self.kept = kept or []


def _head(data, at: int) -> tuple[dict[str, str], int]:
    version = _VERSION_LINE.match(data, at)
    if not version:
        raise Damaged("no version line")
    end = _HEAD_END.search(data, version.end() - 2)
    if not end:
        raise Damaged("unfinished header")
    text = bytes(data[version.end() : max(version.end(), end.start())]).decode("utf-8", "replace")
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", text).splitlines():
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, end.end()


def _record(data, at: int) -> tuple[Entry, int]:
    """The record that begins at ``at`` and where the next one may begin; its length, end and digests must be right."""
    headers, start = _head(data, at)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise Damaged("no content length")
    end = start + int(headers["content-length"])
    if end > len(data) or bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block, payload, size = data[start:end], data[start:end], end - start
    if headers.get("content-type", "").lower().startswith("application/http"):
        http = _HEAD_END.search(block)
        payload = block[http.end() :] if http else block[:0]
        size = len(payload)
    revisit = headers.get("warc-type", "").lower() == "revisit"
    if revisit:
        stated = _CONTENT_LENGTH.search(block)
        size = int(stated[1]) if stated else None
    for name, part in (("warc-block-digest", block), ("warc-payload-digest", None if revisit else payload)):
        kind, _, digest = headers.get(name, "").partition(":")
        if part is not None and kind.lower() == "sha1" and base32_sha1(hashlib.sha1(part).digest()) != digest.upper():
            raise Damaged("wrong digest")
    return Entry(at, end + 4 - at, 0, None, headers, bytes(payload), size), end + 4


def _member(data, at: int) -> tuple[bytes, int | None]:
    """What a gzip member holds and where it ends; no end if it is damaged."""
    inflate, parts, here = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof and here < len(data):
            parts.append(inflate.decompress(data[here : here + _INPUT]))
            here += _INPUT
    except zlib.error:
        return b"".join(parts), None
    return b"".join(parts), min(here, len(data)) - len(inflate.unused_data) if inflate.eof else None


def _at(data, at: int) -> tuple[list[Entry], int]:
    if bytes(data[at : at + 3]) != b"\x1f\x8b\x08":
        entry, end = _record(data, at)
        return [entry], end
    content, end = _member(data, at)
    inner = list(read_records(content, members=False))
    found = [e for e in inner if e.gap is None]
    if end is None:
        found = [Entry(at, len(data) - at, e.offset, None, e.headers, e.payload, e.payload_bytes) for e in found]
        raise Damaged("damaged member", found)
    if content and not found:
        raise Damaged(f"member without records: {inner[0].gap if inner else 'blank'}")
    return [Entry(at, end - at, e.offset, e.gap and f"in member: {e.gap}", e.headers, e.payload, e.payload_bytes) for e in inner], end


def read_records(data, members: bool = True) -> Iterator[Entry]:
    """Every whole record of an archive, and every gap between them, in order.

    Where a record or gzip member fails its checks, the next one that passes them is
    searched for, and the bytes up to it are a gap. Records before the damage in a member that
    holds several are kept.
    """
    at = 0
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        try:
            found, end = _at(data, at) if members else (lambda r: ([r[0]], r[1]))(_record(data, at))
            yield from found
            at = end
            continue
        except Damaged as damage:
            reason, kept = str(damage), damage.kept
        following = len(data)
        for candidate in (_CANDIDATE if members else _VERSION_LINE).finditer(data, at + 1):
            try:
                _at(data, candidate.start()) if members else _record(data, candidate.start())
            except Damaged as damage:
                if not damage.kept:
                    continue
            following = candidate.start()
            break
        yield from (Entry(at, following - at, e.within, None, e.headers, e.payload, e.payload_bytes) for e in kept)
        yield Entry(at, following - at, 0, reason)
        at = following
