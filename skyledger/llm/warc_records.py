"""The WARC record format (ISO 28500): encoding records and recovering them from a file."""

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, chain
from typing import BinaryIO

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
MEMBER_OR_VERSION_LINE = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
MAX_MARKER_BYTES = len(b"WARC/0.18\r\n")
FIELD = re.compile(r"([\w.-]+):[ \t]*(.*)")
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
MAX_HEADER_BYTES = 1 << 22
READ_BYTES = 1 << 13
WHOLE_FILE = range(sys.maxsize)
# Upper bound on a gzip member's size relative to its uncompressed content.
MAX_EXPANSION_RATIO = 1.125


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is used as the reason in the gap log."""


@dataclass(frozen=True)
class Record:
    """A validated record at byte offsets `start` to `end`. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record. `reason` names the first check that failed."""

    start: int
    end: int
    reason: str


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    fields: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialise a record with its length and block digest, optionally as its own gzip member."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **integrity_fields}.items()),
    ]
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    if not compress:
        return record
    compressor = zlib.compressobj(level=3, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


class _StreamBuffer:
    """A buffer over a stream of chunks that discards the bytes before `position`."""

    def __init__(self, chunks: Iterator[bytes], position: int = 0):
        self.chunks = chunks
        self.held = bytearray()
        self.position = position

    def fill(self, size: int) -> bool:
        while len(self.held) < size and (chunk := next(self.chunks, None)) is not None:
            self.held += chunk
        return len(self.held) >= size

    def skip(self, size: int) -> None:
        while size and self.fill(1):
            step = min(size, len(self.held))
            del self.held[:step]
            self.position, size = self.position + step, size - step

    def skip_to(self, marker: re.Pattern) -> None:
        while not (match := marker.search(self.held)):
            self.skip(max(len(self.held) - MAX_MARKER_BYTES, 0))
            if not self.fill(len(self.held) + 1):
                break
        self.skip(match.start() if match else len(self.held))


class _GzipMember:
    """An iterable over the decompressed chunks of the gzip member at an offset.

    `end` tracks the file offset reached. On corruption, iteration stops and the error is stored
    in `damage`.
    """

    def __init__(self, file: BinaryIO, start: int):
        self.file = file
        self.end = start
        self.damage = None

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        for chunk in _read_chunks(self.file, self.end):
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                self.damage = CorruptRecordError("bad_gzip")
                return
            self.end += len(chunk) - len(decompressor.unused_data)
            yield content
            if decompressor.eof:
                return
        self.damage = CorruptRecordError("truncated")


def _read_chunks(file: BinaryIO, offset: int) -> Iterator[bytes]:
    while True:
        file.seek(offset)
        if not (chunk := file.read(READ_BYTES)):
            return
        offset += len(chunk)
        yield chunk


def _parse_fields(header: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        if not (match := FIELD.fullmatch(line)):
            raise CorruptRecordError("bad_header")
        if (name := match[1].lower()) in fields and name in REQUIRED_FIELDS:
            # A repeated required field means a truncated header ran into the next record's header.
            raise CorruptRecordError("truncated")
        fields.setdefault(name, match[2].strip())
    if REQUIRED_FIELDS - set(fields) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _check_digest(declared_digest: str, data: bytes) -> None:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encodings = base64.b32encode(digest).decode().lower().rstrip("="), digest.hex()
        if value.rstrip("=") not in encodings:
            raise CorruptRecordError("bad_digest")


def _read_plain_record(buffer: _StreamBuffer, max_bytes: int) -> Iterator[Record]:
    """Read the next uncompressed record. The buffer does not advance if the record is corrupt."""
    buffer.fill(MAX_MARKER_BYTES)
    if not VERSION_LINE.match(buffer.held):
        raise CorruptRecordError("no_record_start")
    while (header_end := buffer.held.find(BLANK_LINE)) < 0:
        if (searched_bytes := len(buffer.held)) > MAX_HEADER_BYTES:
            raise CorruptRecordError("bad_header")
        if not buffer.fill(2 * searched_bytes) and len(buffer.held) == searched_bytes:
            raise CorruptRecordError("truncated")
    fields = _parse_fields(buffer.held[:header_end])
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if block_end > max_bytes:
        raise CorruptRecordError("too_long")
    if not buffer.fill(block_end + len(BLANK_LINE)):
        raise CorruptRecordError("truncated")
    if not buffer.held.startswith(BLANK_LINE, block_end):
        raise CorruptRecordError("bad_length")
    payload = block = bytes(buffer.held[block_start:block_end])
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    start = buffer.position
    buffer.skip(block_end + len(BLANK_LINE))
    yield Record(start, buffer.position, fields, payload)


def _read_gzip_member(
    buffer: _StreamBuffer, file: BinaryIO, max_bytes: int
) -> Iterator[Record | Gap]:
    """Read the next gzip member, yielding its records and gaps with the member's offsets.

    The checksum is verified before any record is yielded. Only a member too large to buffer, such
    as an archive gzipped as a whole, is streamed and relies on per-record validation.
    """
    member = _GzipMember(file, buffer.position)
    content = _StreamBuffer(iter(member))
    if content.fill(max_bytes) or not member.damage:
        for entry in _resynchronise(
            content, VERSION_LINE, lambda: _read_plain_record(content, max_bytes)
        ):
            yield replace(entry, start=buffer.position, end=member.end)
    if member.damage:
        raise member.damage
    buffer.skip(member.end - buffer.position)


def _resynchronise(
    buffer: _StreamBuffer,
    marker: re.Pattern,
    read_next: Callable[[], Iterator[Record | Gap]],
    split: range = WHOLE_FILE,
) -> Iterator[Record | Gap]:
    """Yield records and gaps. After corruption, retry at each later marker until a read succeeds.

    Scanning continues past the split only to find the end of a gap that started within it.
    """
    gap = None
    while (buffer.position < split.stop or gap and gap.start in split) and buffer.fill(
        1
    ):
        start = buffer.position
        try:
            for entry in chain(read_next(), [None]):
                yield from filter(None, [gap, entry])
                gap = None
        except CorruptRecordError as error:
            buffer.skip(1)
            buffer.skip_to(marker)
            gap = replace(gap or Gap(start, start, str(error)), end=buffer.position)
    if gap:
        yield gap


def _is_whole_file_gzip(file: BinaryIO, max_bytes: int) -> bool:
    """Return whether the file starts with a gzip member that decompresses to over `max_bytes`."""
    return any(size > max_bytes for size in accumulate(map(len, _GzipMember(file, 0))))


def salvage(
    file: BinaryIO, max_record_bytes: int, split: range = WHOLE_FILE
) -> Iterator[Record | Gap]:
    """Return the records and gaps that start within a split of a seekable file, in order.

    Together, the results of all splits cover every byte. Reading starts one maximum record length
    before the split, so a record spanning the boundary is recognised and its payload is not scanned
    for records. A file gzipped as a whole is not splittable and is read entirely by its first split.
    """
    if split != WHOLE_FILE and _is_whole_file_gzip(file, max_record_bytes):
        split = range(0) if split.start else WHOLE_FILE
    read_offset = max(split.start - int(MAX_EXPANSION_RATIO * max_record_bytes), 0)
    buffer = _StreamBuffer(_read_chunks(file, read_offset), read_offset)

    def read_next() -> Iterator[Record | Gap]:
        buffer.fill(len(GZIP_MAGIC))
        if buffer.held.startswith(GZIP_MAGIC):
            return _read_gzip_member(buffer, file, max_record_bytes)
        return _read_plain_record(buffer, max_record_bytes)

    entries = _resynchronise(buffer, MEMBER_OR_VERSION_LINE, read_next, split)
    return (entry for entry in entries if entry.start in split)
