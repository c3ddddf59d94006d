"""WARC 1.1 records and their Zstandard framing, following the IIPC's "Zstandard Compression for WARC Files".

An archive consists of an optional skippable frame containing a dictionary, followed by one frame per record. Other
skippable frames may appear between records and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a compressed frame, the first of the 16 skippable frame types, and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
BLANK_LINE = b"\r\n\r\n"
# Decompressed size limit for a dictionary or record header. A record's block is limited only by its Content-Length.
UNDECLARED_BYTES = 16 * 1024 * 1024
_CHUNK_BYTES = 64 * 1024
_FRAME_START = struct.pack("<I", FRAME_MAGIC)

# Required header fields and the patterns their values must match.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": (_LENGTH := re.compile(r"[0-9]{1,18}")),
}
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)
_FOLD = re.compile(r"\r\n[ \t]+")


class DamagedArchiveError(ValueError):
    """Raised when archive data does not conform to the expected format."""


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no ``payload`` and report the original's declared size and digest."""

    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


class _BufferedCursor:
    """Stream cursor that buffers bytes read past ``offset`` so they can be rescanned if a frame is corrupt."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._held = bytearray()
        self._used = 0

    def at_end(self) -> bool:
        return not self._held and not self._fetch()

    def read(self, size: int) -> bytes:
        start, self._used = self._used, self._used + size
        while len(self._held) < self._used:
            if not self._fetch():
                raise DamagedArchiveError("archive ends within a frame")
        return bytes(self._held[start : self._used])

    def advance(self, size: int) -> None:
        del self._held[:size]
        self.offset, self._used = self.offset + size, 0

    def advance_to_next_frame(self) -> None:
        self.advance(1)
        while (frame_start := self._held.find(_FRAME_START)) < 0:
            self.advance(max(len(self._held) - len(_FRAME_START) + 1, 0))
            if not self._fetch():
                frame_start = len(self._held)
                break
        self.advance(frame_start)

    def _fetch(self) -> bool:
        self._held += (chunk := self._stream.read(_CHUNK_BYTES))
        return bool(chunk)


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def pack_skippable_header(magic: int, size: int) -> bytes:
    return struct.pack("<II", magic, size)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, Record]]:
    """Yield ``(frame offset, record)`` for each record in an archive, holding one frame in memory at a time.

    Corrupt data is reported as an error record at its offset, and only the affected records are lost. The length of a
    corrupt frame cannot be trusted, so reading resumes at the next magic number after its start.
    """
    decompressor = zstandard.ZstdDecompressor()
    cursor = _BufferedCursor(stream)
    while not cursor.at_end():
        try:
            frame = _read_frame(cursor)
            if _read_magic_number(frame) == FRAME_MAGIC:
                yield cursor.offset, _decode_frame(frame, decompressor)
            elif _read_magic_number(frame) == DICTIONARY_MAGIC and cursor.offset == 0:
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(frame[8:]))
            cursor.advance(len(frame))
        except (DamagedArchiveError, zstandard.ZstdError) as error:
            yield cursor.offset, Record(error=str(error))
            cursor.advance_to_next_frame()


def parse_record(content: bytes) -> Record:
    """Validate a record's version, required fields, lengths and digests, and extract its payload."""
    raw_headers, _, body = content.partition(BLANK_LINE)
    version, headers = _parse_headers(raw_headers)
    if version not in ("WARC/1.0", "WARC/1.1"):
        return Record(error="not a WARC record")
    if "" in headers:
        return Record(headers, error="malformed header line")
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            return Record(headers, error=f"missing or malformed {name}")
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        return Record(headers, error="block length differs from content-length")
    block = body[:length]
    if (
        declared_digest := _parse_digest_header(headers, "warc-block-digest")
    ) and declared_digest != digest(block):
        return Record(headers, error="block differs from its digest")
    return _build_record(headers, block)


def _build_record(headers: dict[str, str], block: bytes) -> Record:
    payload, declared_bytes = block, None
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_headers(raw_headers)[1]
        if "transfer-encoding" not in http_headers and _LENGTH.fullmatch(
            http_headers.get("content-length", "")
        ):
            declared_bytes = int(http_headers["content-length"])
    declared_digest = _parse_digest_header(headers, "warc-payload-digest")
    if headers["warc-type"] == "revisit":
        return Record(headers, None, declared_bytes, declared_digest)

    record = Record(headers, payload, len(payload), digest(payload))
    if declared_bytes not in (None, len(payload)) and "warc-truncated" not in headers:
        return record._replace(
            error="payload length differs from its HTTP content-length"
        )
    if declared_digest not in (None, record.payload_digest):
        return record._replace(error="payload differs from its digest")
    return record


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the header fields keyed by lowercase name. Malformed lines get an empty key."""
    start_line, *lines = _FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.lower() if colon else "": value.strip() for name, colon, value in fields
    }


def _parse_digest_header(headers: Mapping[str, str], name: str) -> str | None:
    match = _BASE32_SHA1.fullmatch(headers.get(name, ""))
    return match and match[1].upper()


def _decode_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> Record:
    """Decompress and parse a frame. Large records are capped at their declared length to stop decompression bombs."""
    content = _decompress_frame(frame, decompressor, UNDECLARED_BYTES)
    if len(content) > UNDECLARED_BYTES:
        raw_headers, separator, _ = content.partition(BLANK_LINE)
        if separator and _LENGTH.fullmatch(
            length := _parse_headers(raw_headers)[1].get("content-length", "")
        ):
            content = _decompress_frame(
                frame,
                decompressor,
                len(raw_headers) + int(length) + 2 * len(BLANK_LINE),
            )
    return parse_record(content)


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    """Decompress a frame, stopping early once the output exceeds ``limit`` bytes."""
    chunks, size = [], 0
    with decompressor.stream_reader(frame) as reader:
        while size <= limit and (chunk := reader.read(_CHUNK_BYTES)):
            chunks.append(chunk)
            size += len(chunk)
    return b"".join(chunks)


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if _read_magic_number(content) == FRAME_MAGIC:
        content = _decompress_frame(
            content, zstandard.ZstdDecompressor(), UNDECLARED_BYTES
        )
    if len(content) > UNDECLARED_BYTES:
        raise DamagedArchiveError("dictionary is too large")
    return zstandard.ZstdCompressionDict(content)


def _read_frame(cursor: _BufferedCursor) -> bytes:
    """Read the raw frame at the cursor, using its block headers to find its length without decompressing it."""
    prefix = cursor.read(4)
    if _read_magic_number(prefix) & ~0xF == SKIPPABLE_MAGIC:
        size = cursor.read(4)
        return prefix + size + cursor.read(int.from_bytes(size, "little"))
    if _read_magic_number(prefix) != FRAME_MAGIC:
        raise DamagedArchiveError("not a Zstandard frame")

    prefix += cursor.read(1)
    parts = [prefix, cursor.read(zstandard.frame_header_size(prefix) - len(prefix))]
    is_last = False
    while not is_last:
        block_header = cursor.read(3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        is_rle = (bits >> 1 & 3) == 1
        size = bits >> 3
        parts += block_header, cursor.read(1 if is_rle else size)
    has_checksum = prefix[4] & 4
    return b"".join([*parts, cursor.read(4 if has_checksum else 0)])


def _read_magic_number(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")
