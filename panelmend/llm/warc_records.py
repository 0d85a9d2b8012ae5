"""Serialize and parse WARC 1.1 records and Zstandard archives with one record per frame."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Decompressors skip frames with a magic number in this range. An archive may start with a
# skippable dictionary frame, which holds the compression dictionary for all its other frames.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES = 64_000
_READ_BYTES = 16_384

_SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"


class InvalidRecord(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, HTTP header and payload."""

    fields: dict[str, str]
    http_header: bytes
    payload: bytes


class Frame(NamedTuple):
    """A frame's byte offset in its archive, with its decompressed ``content`` or an ``error``."""

    offset: int
    content: bytes | None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(field: str) -> bytes:
    """Decode an ``algorithm:value`` digest from Base32 or Base16."""
    value = field.partition(":")[2]
    try:
        is_hex = len(value) != 32 and re.fullmatch("[0-9A-Fa-f]+", value)
        return (
            bytes.fromhex(value) if is_hex else base64.b32decode(value, casefold=True)
        )
    except ValueError:
        raise InvalidRecord(f"malformed digest {field!r}") from None


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize ``block`` as a record with the non-null ``fields`` and a ``Content-Length``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    return _BLANK_LINE.join(
        [_LINE_END.join([_SUPPORTED_VERSIONS[-1], *lines]), block, b""]
    )


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its header, length and digests."""
    header, _, remainder = content.partition(_BLANK_LINE)
    version, _, lines = header.partition(_LINE_END)
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidRecord(f"unknown version {version[:20]!r}")
    fields = _fields(lines.decode(errors="replace"))
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise InvalidRecord(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise InvalidRecord(f"malformed date {fields['warc-date']!r}")
    block = remainder.removesuffix(_BLANK_LINE)
    if len(block) == len(remainder) or fields["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise InvalidRecord(
            f"the block does not end after {fields['content-length']} bytes"
        )
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_header, payload)


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on the ``samples`` records and return the frame compressor."""
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(dict_size, list(samples), k=1024, d=8)
    except zstandard.ZstdError:
        # Too few samples to train on. The format makes the dictionary optional, so omit it.
        return zstandard.ZstdCompressor(write_checksum=True)
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(_SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(content)) + content)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield each frame of a seekable archive, scanning for the next one after a corrupt frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    file_size = stream.seek(0, 2)
    while offset < file_size:
        stream.seek(offset)
        header = stream.read(_SKIPPABLE_HEADER.size).ljust(
            _SKIPPABLE_HEADER.size, b"\0"
        )
        magic, length = _SKIPPABLE_HEADER.unpack(header)
        try:
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                content, end = _decode_frame(stream, offset, decompressor)
                yield Frame(offset, content)
            elif (end := offset + len(header) + length) > file_size:
                raise InvalidRecord("the archive ends inside a frame")
            elif magic == _DICTIONARY_MAGIC and offset == 0:
                decompressor = _build_decompressor(stream.read(length))
        except (InvalidRecord, zstandard.ZstdError) as error:
            yield Frame(offset, None, str(error))
            end = _find_next_frame(stream, offset + 1, file_size)
        offset = end


def _fields(header_text: str) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[\x20\t]+", " ", header_text).split("\r\n"):
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise InvalidRecord(f"malformed header line {line[:40]!r}")
        name = match[1].lower()
        if name in fields and name in _MANDATORY_FIELDS:
            raise InvalidRecord(f"repeated {name}")
        fields.setdefault(name, match[2].strip(" \t"))
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm = fields.get(field_name, "").partition(":")[0].lower()
    if algorithm in ("sha1", "sha256"):
        if hashlib.new(algorithm, content).digest() != parse_digest(fields[field_name]):
            raise InvalidRecord(f"wrong {field_name}")


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = zstandard.ZstdDecompressor().decompressobj().decompress(dict_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )


def _decode_frame(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    stream.seek(offset)
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise InvalidRecord("the archive ends inside a frame")
        parts.append(decoder.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decoder.unused_data)


def _find_next_frame(stream: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES + len(zstandard.FRAME_HEADER))
        if (index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            return offset + index
    return file_size
