"""Encode and parse WARC records (ISO 28500), reading headers first and blocks only on request.

Each record is written as a separate gzip member, with its size in the ``sl`` (skip length) field
of the gzip header. This lets the reader seek past unneeded blocks without decompressing them, as in
an uncompressed archive. In other compressed archives they are decompressed and discarded unparsed.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

# Gzip member header: deflate, FEXTRA flag, no mtime, and an eight-byte ``sl`` extra subfield.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_TWO_WORDS, _TWO_WORDS_BYTES = "<II", 8
_MAX_HEADER_LINE = 1 << 24
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})

Headers = dict[str, str]


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Encode one record as a gzip member. Line breaks in headers are percent-encoded."""
    lines = [
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES) for name, value in headers
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = len(_SIZED_GZIP_HEADER) + len(compressed) + 2 * _TWO_WORDS_BYTES
    sizes = struct.pack(_TWO_WORDS, member_size, len(record))
    trailer = struct.pack(_TWO_WORDS, zlib.crc32(record), len(record))
    return b"".join([_SIZED_GZIP_HEADER, sizes, compressed, trailer])


def read_records(
    archive: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (with lowercase names) and block of matching records in a seekable file."""
    for stream, is_single_record in _iter_member_streams(archive):
        while (headers := _read_headers(stream)) is not None:
            length = int(headers["content-length"])
            is_match, block = predicate(headers), None
            if is_match and include_blocks:
                block = stream.read(length)
            elif not is_single_record:
                stream.seek(length, io.SEEK_CUR)
            skip_member = block is None and is_single_record
            if not skip_member and stream.readline(2) not in (b"\r\n", b"\n"):
                raise ValueError("a record doesn't end where its length says")
            if is_match:
                yield headers, block
            if skip_member:
                break


def split_block(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (``None`` if not an HTTP message) and raw payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return http_head.decode("latin-1"), payload


class _Inflater(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._state = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._state.eof:
            if not (chunk := self._state.unconsumed_tail or self._archive.read(4096)):
                raise EOFError("the archive ends inside a record")
            decompressed = self._state.decompress(chunk, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _iter_member_streams(archive: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield a stream per gzip member with an ``sl`` field, then one for the rest of the file."""
    offset = 0
    while header := archive.read(len(_SIZED_GZIP_HEADER)):
        size = int.from_bytes(archive.read(4), "little")
        archive.seek(offset)
        if header[:4] + header[10:] != _SIZED_GZIP_HEADER[:4] + _SIZED_GZIP_HEADER[
            10:
        ] or size < len(header):
            yield (
                gzip.GzipFile(fileobj=archive) if header[:2] == b"\x1f\x8b" else archive
            ), False
            return
        yield io.BufferedReader(_Inflater(archive), 512), True
        offset += size
        archive.seek(offset - 1)
        if not archive.read(1):
            raise EOFError("the archive ends inside a record")


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (version := stream.readline(_MAX_HEADER_LINE)) and not version.strip():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with a WARC version")
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_HEADER_LINE)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and headers:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record doesn't state its length")
    return headers
