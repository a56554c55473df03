"""Serialise and parse WARC records (ISO 28500) in the IIPC ``.warc.zst`` format.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each subsequent Zstandard frame holds one record. Other skippable frames are ignored as extensions.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import zstandard

# Zstandard magic numbers (RFC 8878), including the one WARC reserves for dictionary frames.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0xEC30A437
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
BLANK_LINE = b"\r\n\r\n"

_RLE_BLOCK_TYPE = 1


class WarcError(ValueError):
    """An archive or one of its records is corrupt."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def http(self) -> tuple[Mapping[str, str], bytes]:
        """Return the HTTP headers (empty for a non-HTTP block) and the raw payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return {}, self.block
        header, _, payload = self.block.partition(BLANK_LINE)
        lines = (
            line.partition(":") for line in header.decode("latin-1").split("\r\n")[1:]
        )
        return {name.lower(): value.strip() for name, _, value in lines}, payload


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, adding ``Content-Length`` and omitting fields set to ``None``."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def read_records(archive: memoryview) -> Iterator[tuple[int, Record | WarcError]]:
    """Lazily decode an archive, yielding each record with its frame offset.

    A corrupt record yields an error instead, and reading continues. Corrupt framing or a corrupt
    dictionary yields an error and stops iteration, because the remaining data cannot be trusted.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, frame = _next_frame(archive[offset:])
            if magic == DICTIONARY_FRAME_MAGIC:
                if offset:
                    raise WarcError("a dictionary frame is only allowed at the start")
                decompressor = _build_decompressor(frame[8:])
        except WarcError as error:
            yield offset, error
            return
        if magic == FRAME_MAGIC:
            try:
                yield offset, _parse_record(_decompress(decompressor, frame))
            except WarcError as error:
                yield offset, error
        offset += len(frame)


def _next_frame(data: memoryview) -> tuple[int, memoryview]:
    """Return the magic number and bytes of the first frame without decompressing it."""
    magic = _number(data, 0, 4)
    if magic in SKIPPABLE_MAGICS:
        end = 8 + _number(data, 4, 4)
    elif magic == FRAME_MAGIC:
        has_checksum = _number(data, 4, 1) & 4
        end = zstandard.frame_header_size(data)
        is_last = False
        while not is_last:
            header = _number(data, end, 3)
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += 4 if has_checksum else 0
    else:
        raise WarcError("no Zstandard frame starts here")
    if end > len(data):
        raise WarcError("the archive ends inside a frame")
    return magic, data[:end]


def _number(data: memoryview, start: int, size: int) -> int:
    if start + size > len(data):
        raise WarcError("the archive ends inside a frame")
    return int.from_bytes(data[start : start + size], "little")


def _build_decompressor(content: memoryview) -> zstandard.ZstdDecompressor:
    if _number(content, 0, 4) == FRAME_MAGIC:
        content = memoryview(_decompress(zstandard.ZstdDecompressor(), content))
    if _number(content, 0, 4) != DICTIONARY_MAGIC:
        raise WarcError("the dictionary frame holds no dictionary")
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(content)))
    except zstandard.ZstdError as error:
        raise WarcError("the dictionary is damaged") from error


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: memoryview) -> bytes:
    try:
        return decompressor.decompressobj().decompress(frame)
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame cannot be decoded: {error}") from error


def _parse_record(data: bytes) -> Record:
    header, _, body = data.partition(BLANK_LINE)
    unfolded_header = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded_header.split("\r\n")
    if version not in VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not (name and colon):
            raise WarcError("a header line is not a named field")
        fields[name.lower()] = value.strip()
    if missing_fields := [
        name for name in MANDATORY_FIELDS if not fields.get(name.lower())
    ]:
        raise WarcError(f"the record lacks {', '.join(missing_fields)}")
    block = body.removesuffix(BLANK_LINE)
    if block == body or fields["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise WarcError("Content-Length does not lead to the end of the record")
    record = Record(fields, block)
    _check_digest(fields, "WARC-Block-Digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "WARC-Payload-Digest", record.http()[1])
    return record


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected_digest = (
        fields.get(field_name.lower(), "").lower().partition(":")
    )
    if algorithm in ("sha1", "sha256", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected_digest.rstrip("=") not in encoded_digests:
            raise WarcError(f"{field_name} does not match")
