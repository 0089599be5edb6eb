"""Binary format of a Zstandard-compressed WARC archive (``.warc.zst``).

An archive may start with a skippable frame containing an optionally compressed dictionary. Each record is stored
in its own frame, so it can be decoded independently given its offset and the dictionary.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Little-endian magic numbers for compressed frames, the 16 skippable frame types, and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

MAX_RECORD_BYTES = 256 * 2**20
MAX_DICTIONARY_BYTES = 32 * 2**20

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_FRAME_START = struct.pack("<I", FRAME_MAGIC)
_BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,19}")
_READ_BYTES = 2**20
# Four compressed bytes can expand to 128 KiB, so decompress in small chunks to avoid overshooting the size limit.
_FEED_BYTES = 2**10


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decoded or does not contain a valid record."""


@dataclass
class Record:
    """The record at ``offset``, with lowercase header names. If corrupt, it has an ``error`` and partial data."""

    offset: int
    compressed_bytes: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading dictionary frame, or return empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize ``block`` as a WARC record, adding its length and digest. Headers set to ``None`` are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


class _StreamCursor:
    """A forward-only stream cursor that keeps only a lookahead buffer in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._buffer = b""
        self._used = 0
        self.position = 0

    def peek(self, size: int) -> bytes:
        while len(self._buffer) - self._used < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._buffer, self._used = self._buffer[self._used :] + chunk, 0
        return self._buffer[self._used : self._used + size]

    def skip(self, size: int) -> None:
        while size:
            chunk_size = len(self.peek(min(size, _READ_BYTES)))
            if not chunk_size:
                raise CorruptRecordError("the archive ends inside a frame")
            self._used, self.position, size = (
                self._used + chunk_size,
                self.position + chunk_size,
                size - chunk_size,
            )

    def skip_to(self, marker: bytes) -> None:
        """Advance to the next ``marker``, or to the end of the stream if there is none."""
        while (index := (lookahead := self.peek(_READ_BYTES)).find(marker)) < 0 and len(
            lookahead
        ) == _READ_BYTES:
            self.skip(len(lookahead) - len(marker) + 1)
        self.skip(index if index >= 0 else len(lookahead))

    def skippable_frame(self) -> tuple[int, int] | None:
        """Return the magic number and total size of the skippable frame at the current position, if any."""
        header = self.peek(_SKIPPABLE_HEADER_BYTES)
        if len(header) < _SKIPPABLE_HEADER_BYTES:
            return None
        magic, size = struct.unpack(_SKIPPABLE_HEADER, header)
        return (magic, len(header) + size) if magic in SKIPPABLE_MAGICS else None


def _decode_frame(
    cursor: _StreamCursor, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame. Chunks end before any frame magic, so a corrupt frame does not consume the next one."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        lookahead = cursor.peek(_FEED_BYTES + len(_FRAME_START))
        if not lookahead:
            raise CorruptRecordError("the archive ends inside a frame")
        next_frame = lookahead.find(_FRAME_START, 1)
        chunk = lookahead[: next_frame if next_frame > 0 else _FEED_BYTES]
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptRecordError(f"the frame holds more than {max_bytes} bytes")
        cursor.skip(len(chunk) - len(decoder.unused_data))
    return bytes(content)


def _load_dictionary(cursor: _StreamCursor) -> zstandard.ZstdDecompressor:
    magic, size = cursor.skippable_frame() or (None, 0)
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    if size > MAX_DICTIONARY_BYTES:
        raise CorruptRecordError(
            f"the frame holds more than {MAX_DICTIONARY_BYTES} bytes"
        )
    cursor.skip(_SKIPPABLE_HEADER_BYTES)
    dictionary = cursor.peek(size - cursor.position)
    if dictionary.startswith(_FRAME_START):
        dictionary = _decode_frame(
            cursor, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
        )
    cursor.skip(max(size - cursor.position, 0))
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining the values of repeated headers."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise CorruptRecordError(f"unknown version {version[:20]!r}")
    headers = {}
    for line in lines:
        name, colon, value = (part.strip(" \t") for part in line.partition(":"))
        if not name or not colon:
            raise CorruptRecordError(f"malformed header {line[:40]!r}")
        name = name.lower()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _validate_headers(headers: Mapping[str, str]) -> None:
    required = list(REQUIRED_HEADERS)
    if headers.get("warc-type") in TYPES_WITH_TARGET:
        required.append("warc-target-uri")
    if headers.get("warc-type") == "revisit":
        required.append("warc-profile")
    if missing := [name for name in required if not headers.get(name)]:
        raise CorruptRecordError(f"missing {', '.join(missing)}")
    for name, pattern in (
        ("warc-date", _DATE_PATTERN),
        ("content-length", _LENGTH_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise CorruptRecordError(f"malformed {name} {headers[name][:40]!r}")


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a base16 or base32 digest header. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError(f"{name} does not match")


def _extract_verified_payload(headers: Mapping[str, str], body: bytes) -> bytes:
    """Validate a record and return its payload: the HTTP body for HTTP messages, otherwise the whole block."""
    _validate_headers(headers)
    length = int(headers["content-length"])
    if len(body) != length + len(_BLANK_LINE) or not body.endswith(_BLANK_LINE):
        raise CorruptRecordError(
            f"content-length is {length}, but {len(body)} bytes follow, line ends included"
        )
    payload = block = body[:length]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", block)
        payload = block[header_end.end() :] if header_end else b""
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def read_records(
    stream: BinaryIO, largest_record: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield the records of an archive. After a corrupt record, reading resumes at the next frame."""
    cursor = _StreamCursor(stream)
    try:
        decompressor = _load_dictionary(cursor)
    except (CorruptRecordError, zstandard.ZstdError) as exc:
        yield Record(0, error=f"unreadable dictionary: {exc}")
        return
    while cursor.peek(1):
        record = Record(cursor.position)
        try:
            if skippable := cursor.skippable_frame():
                cursor.skip(skippable[1])
                continue
            header_bytes, _, body = _decode_frame(
                cursor, decompressor, largest_record
            ).partition(_BLANK_LINE)
            record.headers = _parse_headers(header_bytes)
            record.payload = _extract_verified_payload(record.headers, body)
        except (CorruptRecordError, zstandard.ZstdError) as exc:
            record.error = str(exc)
            if cursor.position == record.offset:
                cursor.skip(1)
            cursor.skip_to(_FRAME_START)
        record.compressed_bytes = cursor.position - record.offset
        yield record
