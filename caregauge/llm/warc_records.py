"""Encode and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice, pairwise
from typing import NamedTuple

# ``read(offset, count)`` returns ``count`` bytes from ``offset``, or fewer only at EOF.
type Reader = Callable[[int, int], bytes]

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_OR_GZIP_START = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MALFORMED_HEADER_LINE = re.compile(rb"\r\n[^ \t:\r][^:\r]*\r\n")
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_STEP, _SMALL_STEP = 1 << 13, 64
# Members that decompress to more than this are streamed in a second decompression pass instead of fully buffered.
_MAX_BUFFERED_BYTES = 4 << 20


class Record(NamedTuple):
    """A valid WARC record. Keys in ``headers`` are lowercase."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block, without its HTTP headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_RECORD_TERMINATOR)[2] if is_http else self.block


class Segment(NamedTuple):
    """A byte range of a file: either a valid ``record`` or a corrupt gap whose first error is ``fault``.

    If a gzip member contains several segments, ``member`` is its file offset, and ``offset`` and ``length`` refer to
    its decompressed data.
    """

    offset: int
    length: int
    record: Record | None = None
    fault: str | None = None
    member: int | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def digest(data: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def encode_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record as a gzip member at ``level`` (uncompressed if None), omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = (
        "\r\n".join(lines).encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR
    )
    return record if level is None else zlib.compress(record, level, _GZIP_FORMAT)


def _check_digest(
    expected: str, data: bytes, name: str, required: bool = False
) -> None:
    algorithm, _, value = expected.upper().replace("-", "").partition(":")
    if algorithm.lower() in _ALGORITHMS:
        actual = digest(data, algorithm.lower())
        if (
            value.rstrip("=") != actual.rstrip("=")
            and value != base64.b32decode(actual).hex().upper()
        ):
            raise _CorruptRecordError(f"wrong {name} digest")
    elif required:
        raise _CorruptRecordError(f"no {name} digest in a damaged member")


def _read_header(read: Reader, offset: int, max_bytes: int) -> bytes:
    """Read the header from ``offset`` to the next blank line, growing the read size as needed."""
    size = _STEP
    while _VERSION_LINE.match(chunk := read(offset, size)):
        if (end := chunk.find(_RECORD_TERMINATOR)) >= 0:
            return chunk[:end]
        if (
            len(chunk) < size
            or size > max_bytes
            or _MALFORMED_HEADER_LINE.search(chunk)
        ):
            raise _CorruptRecordError("malformed header")
        size *= 4
    raise _CorruptRecordError("no version line")


def _read_plain_record(
    read: Reader, offset: int, max_bytes: int, require_digest: bool = False
) -> tuple[Record, int]:
    """Return the validated record at ``offset`` and its end offset. ``require_digest`` mandates a block digest."""
    head = _read_header(read, offset, max_bytes)
    fields = [
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    ]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    names = [name.lower() for name, colon, _ in fields if colon]
    if len(names) < len(fields) or any(
        names.count(name) != 1 for name in _REQUIRED_HEADERS
    ):
        raise _CorruptRecordError("malformed header")
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > max_bytes
    ):
        raise _CorruptRecordError("impossible length")
    start = offset + len(head) + len(_RECORD_TERMINATOR)
    length = int(headers["content-length"])
    if read(start + length, len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise _CorruptRecordError("wrong length")
    record = Record(headers, read(start, length))
    _check_digest(
        headers.get("warc-block-digest", ""),
        record.block,
        "block",
        required=require_digest,
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] in ("response", "resource") and not is_partial:
        _check_digest(headers.get("warc-payload-digest", ""), record.payload, "payload")
    return record, start + length + len(_RECORD_TERMINATOR)


def _find_next_start(read: Reader, offset: int, pattern: re.Pattern) -> int:
    """Return the offset of the next match of ``pattern``, or the EOF offset if there is none."""
    while not (
        match := pattern.search(chunk := read(offset, _STEP + len(b"WARC/1.1\r\n")))
    ):
        if len(chunk) <= _STEP:
            return offset + len(chunk)
        offset += _STEP
    return offset + match.start()


def _merge_adjacent_gaps(segments: Iterable[Segment]) -> Iterator[Segment]:
    gap = None
    for segment in segments:
        if gap and not segment.record and segment.member == gap.member:
            gap = gap._replace(length=gap.length + segment.length)
            continue
        if gap:
            yield gap
        gap = None if segment.record else segment
        if segment.record:
            yield segment
    if gap:
        yield gap


def _decompress_chunks(
    read: Reader, offset: int, error_offset: int | None = None
) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed chunks of a gzip member, each with the file offset consumed so far.

    A failing decompress call returns no data. To recover as much as possible when corruption is known to follow
    ``error_offset``, input is read in small chunks, then byte by byte near that offset.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while not decompressor.eof:
        read_size = (
            _STEP
            if error_offset is None
            else _SMALL_STEP if offset + _SMALL_STEP < error_offset else 1
        )
        if not (compressed := read(offset, read_size)):
            raise _CorruptRecordError("truncated member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt member") from error
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


class _GzipMember:
    """Reader for the gzip member at ``offset``. Decompression completes at ``end``, or fails there with ``fault``.

    Reading buffers little more than one record at a time. Afterwards, ``used_to`` is the file offset consumed.
    """

    def __init__(self, read: Reader, offset: int):
        self.offset = self.end = self.used_to = self._passed = offset
        self.fault = None
        self._held = bytearray()
        self._held_from = 0
        size = 0
        try:
            for chunk, self.end in _decompress_chunks(read, offset):
                size += len(chunk)
                self._held += chunk if size <= _MAX_BUFFERED_BYTES else b""
        except _CorruptRecordError as error:
            self.fault = str(error)
        self._coming, self._piece_ends = iter(()), deque()
        if self.fault or size > _MAX_BUFFERED_BYTES:
            self._held.clear()
            self._coming = _decompress_chunks(
                read, offset, self.end if self.fault else None
            )

    def _read(self, offset: int, count: int) -> bytes:
        start = offset - self._held_from
        with suppress(StopIteration, _CorruptRecordError):
            while len(self._held) < start + count:
                chunk, file_offset = next(self._coming)
                self._held += chunk
                self._piece_ends.append(
                    (self._held_from + len(self._held), file_offset)
                )
        return bytes(self._held[start : start + count])

    def _move_on(self, offset: int, count: int = 0) -> bytes:
        """Discard buffered data before ``offset``, then read ``count`` bytes."""
        del self._held[: offset - self._held_from]
        self._held_from = offset
        while self._piece_ends and self._piece_ends[0][0] < offset:
            self._passed = self._piece_ends.popleft()[1]
        return self._read(offset, count)

    def _parsed(self, max_bytes: int) -> Iterator[Segment]:
        offset = 0
        while self._move_on(offset, 1):
            try:
                (record, end), fault = (
                    _read_plain_record(self._read, offset, max_bytes, bool(self.fault)),
                    None,
                )
                self._move_on(end)
                self.used_to = self._passed
            except _CorruptRecordError as error:
                record, end, fault = (
                    None,
                    _find_next_start(self._move_on, offset + 1, _VERSION_LINE),
                    str(error),
                )
            yield Segment(offset, end - offset, record, fault, self.offset)
            offset = end

    def stretches(self, max_bytes: int) -> Iterator[Segment]:
        """Yield all segments of an intact member, or those up to the last valid record of a corrupt one."""
        segments = _merge_adjacent_gaps(self._parsed(max_bytes))
        if self.fault:
            segments = (
                seg
                for seg, next_seg in pairwise(chain(segments, [None]))
                if seg.record or next_seg
            )
        lookahead = list(islice(segments, 2))
        if len(lookahead) > 1:
            yield from chain(lookahead, segments)
        if not self.fault:
            self.used_to = self.end
        if len(lookahead) == 1 and self.fault == "corrupt member":
            # Discard the only record: the gzip checksum failed, and the block digest does not cover the header.
            self.used_to = self.offset
        elif len(lookahead) == 1:
            yield lookahead[0]._replace(
                offset=self.offset, length=self.used_to - self.offset, member=None
            )


def _scan_segments(read: Reader, max_bytes: int) -> Iterator[Segment]:
    offset = member_end = 0
    while magic := read(offset, len(_GZIP_MAGIC)):
        search_from = offset + 1
        try:
            if magic == _GZIP_MAGIC:
                member = _GzipMember(read, offset)
                yield from member.stretches(max_bytes)
                if member.used_to > offset:
                    offset, search_from, member_end = (
                        member.used_to,
                        member.used_to,
                        member.end,
                    )
                if member.fault:
                    raise _CorruptRecordError(member.fault)
            elif offset < member_end:
                raise _CorruptRecordError("stored inside a member that has been read")
            else:
                record, end = _read_plain_record(read, offset, max_bytes)
                yield Segment(offset, end - offset, record)
                offset = end
        except _CorruptRecordError as error:
            end = _find_next_start(read, search_from, _RECORD_OR_GZIP_START)
            yield Segment(offset, end - offset, fault=str(error))
            offset = end


def salvage_records(read: Reader, max_bytes: int) -> Iterator[Segment]:
    """Yield every valid record and gap in file order, from uncompressed data or gzip members of any size.

    After a validation error, the scan resynchronises at the next gzip header or version line that starts valid data.
    Records in a corrupt member are recovered only if they have a matching block digest.
    """
    return _merge_adjacent_gaps(_scan_segments(read, max_bytes))
