"""Serialize and parse WARC records. Headers are read eagerly and content blocks lazily."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

# A gzip header with one extra field that stores the total member size. Other tools ignore the
# field; this reader uses it to skip a record without decompressing it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack(
    "<H2sH", 12, b"ML", 8
)
_SIZE_BYTES = 8
_HEADER_READ_BYTES = 1024
_MAX_HEADER_LINE_BYTES = 1 << 20
_TRUNCATED_RECORD_MESSAGE = "the archive ends inside a WARC record"


def pack_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member. Line breaks in headers are percent-encoded."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = header_text.encode() + block + b"\r\n\r\n"
    body = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    member_size = len(_GZIP_HEADER_PREFIX) + _SIZE_BYTES + len(body) + len(trailer)
    return (
        _GZIP_HEADER_PREFIX
        + member_size.to_bytes(_SIZE_BYTES, "little")
        + body
        + trailer
    )


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, with lowercase names, and a callable that reads its block.

    The file must be seekable, and may be uncompressed or gzipped. A block that is not read before
    advancing to the next record is skipped by seeking; only gzip files from other tools must be
    decompressed to find the end of the block. A malformed record or a truncated block raises
    ``ValueError``, even if the block is skipped.
    """
    offset = 0
    while file.read(len(_GZIP_HEADER_PREFIX)) == _GZIP_HEADER_PREFIX:
        member_size = int.from_bytes(file.read(_SIZE_BYTES), "little")
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_BYTES)
        headers = _read_headers(member)
        yield headers, partial(_read_block, member, headers, to_the_end=True)
        offset += member_size
        _skip_to(file, offset)

    file.seek(offset)
    is_gzip = file.read(2) == _GZIP_HEADER_PREFIX[:2]
    file.seek(offset)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
    while headers := _read_headers(stream):
        block_end = stream.tell() + int(headers["content-length"])
        yield headers, partial(_read_block, stream, headers)
        _skip_to(stream, block_end)


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status line and headers (``None`` if not HTTP) and payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    line_ending = b"\r\n" if block[: block.find(b"\n")].endswith(b"\r") else b"\n"
    http_head, _, payload = block.partition(2 * line_ending)
    return http_head.decode(errors="replace"), payload


def _skip_to(stream: BinaryIO, position: int) -> None:
    """Seek to ``position``, raising if the stream is truncated.

    Seeking past EOF does not fail, so the last skipped byte is read to check that it exists.
    """
    if stream.tell() < position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise ValueError(_TRUNCATED_RECORD_MESSAGE)
    stream.seek(position)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, or return ``{}`` at EOF. Duplicates are comma-joined."""
    lines = iter(partial(stream.readline, _MAX_HEADER_LINE_BYTES), b"")
    version = next((line for line in lines if not line.isspace()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        text = line.decode(errors="replace").rstrip()
        if not text:
            if not headers.get("content-length", "").isdigit():
                break
            return headers
        if text[0] in " \t" and headers:
            headers[next(reversed(headers))] += " " + text.lstrip()
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    raise ValueError("a WARC record's headers are cut short or lack a Content-Length")


def _read_block(
    stream: BinaryIO, headers: Mapping[str, str], to_the_end: bool = False
) -> bytes:
    """Read a content block. ``to_the_end`` consumes the gzip member, verifying its checksum."""
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) < length or to_the_end and stream.read().strip():
        raise ValueError("a WARC record's block does not have the declared length")
    return block


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise ValueError(_TRUNCATED_RECORD_MESSAGE)
        return 0
