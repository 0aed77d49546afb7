"""Encode and parse WARC 1.1 records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
# Some web servers use LF instead of CRLF line endings, and archives store their responses verbatim.
HTTP_BLANK_LINE = re.compile(rb"\n\r?\n")
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
MAX_HEADER_BYTES = 1 << 24
READ_BYTES = 1 << 12


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header: the start line, all non-null fields, and a blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    fields = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def parse_http_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its header fields, keyed by lowercase name, and its raw body."""
    header, *body = HTTP_BLANK_LINE.split(message, maxsplit=1)
    return _fields(header), b"".join(body)


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if the chunk framing is invalid or incomplete."""
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


class Split:
    """The byte range ``[start, end)`` of an archive, buffered in memory. Its records may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self.file = file
        self.size = file.size()
        self.start = start
        self.end = end
        self.data = file.read_at(end - start + READ_BYTES, start)
        self.gzipped = self._read(0, len(GZIP_MAGIC)) == GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each position in the split that parses as a complete record.

        This includes records embedded in a payload, which are indistinguishable by their bytes alone. An uncompressed
        record must follow a blank line, so headers never overlap and a payload full of magic bytes is scanned once.
        """
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self.gzipped else PLAIN_MAGIC), self.data
        ):
            offset = self.start + match.start()
            if offset < self.end and (next_offset := self._successor(offset)):
                yield offset, next_offset

    def record(self, offset: int, next_offset: int) -> tuple[dict[str, str], bytes]:
        """Return the header fields and content block of the record at ``offset``."""
        raw_record = self._read(offset, next_offset - offset)
        header, _, rest = (
            zlib.decompress(raw_record, GZIP_WBITS) if self.gzipped else raw_record
        ).partition(BLANK_LINE)
        fields = _fields(header)
        if int(fields.get("content-length", -1)) != len(rest) - len(BLANK_LINE):
            raise ValueError(
                f"the gzip member at byte {offset} does not hold exactly one record"
            )
        return fields, rest[: -len(BLANK_LINE)]

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if self.start <= offset <= self.start + len(self.data) - n_bytes:
            return self.data[offset - self.start : offset - self.start + n_bytes]
        return self.file.read_at(n_bytes, offset) if offset < self.size else b""

    def _successor(self, offset: int) -> int | None:
        return (
            self._end_of_member(offset) if self.gzipped else self._end_of_record(offset)
        )

    def _end_of_record(self, offset: int) -> int | None:
        if (
            offset
            and self._read(max(0, offset - len(BLANK_LINE)), len(BLANK_LINE))
            != BLANK_LINE
        ):
            return None
        read_size = READ_BYTES
        while BLANK_LINE not in (prefix := self._read(offset, read_size)):
            if len(prefix) < read_size or read_size >= MAX_HEADER_BYTES:
                return None
            read_size *= 4
        header_bytes = prefix.index(BLANK_LINE) + len(BLANK_LINE)
        if not (length_match := CONTENT_LENGTH.search(prefix, 0, header_bytes)):
            return None
        block_end = offset + header_bytes + int(length_match[1])
        return (
            block_end + len(BLANK_LINE)
            if self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
            else None
        )

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(offset, READ_BYTES)
            try:
                prefix = (prefix + decompressor.decompress(chunk))[: len(PLAIN_MAGIC)]
            except zlib.error:
                return None
            if not chunk or not PLAIN_MAGIC.startswith(prefix):
                return None
            offset += len(chunk)
        return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
