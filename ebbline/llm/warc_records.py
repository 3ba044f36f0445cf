"""Encode and parse WARC files (ISO 28500) in which each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_START, GZIP_WBITS = b"\x1f\x8b\x08", 31
READ_BYTES, FEED_BYTES = 2**20, 2**14
DIGEST_ALGORITHMS = "md5", "sha1", "sha256", "sha512"


class Record(NamedTuple):
    """A WARC record. ``error`` holds the reason it failed validation, or None if it is valid."""

    offset: int
    stored_bytes: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length to the headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in {**headers, **block_headers}.items()
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Every byte of the file belongs to a returned record. Corrupt bytes produce an error record that extends to the
    next gzip header, where reading resumes.
    """
    offset, buffer = 0, memoryview(b"")
    while buffer := buffer or memoryview(stream.read(READ_BYTES)):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        raw_size = 0
        stored_size = 0
        try:
            while not decompressor.eof:
                if not (buffer := buffer or memoryview(stream.read(READ_BYTES))):
                    raise EOFError
                part = decompressor.decompress(buffer[:FEED_BYTES])
                consumed = min(len(buffer), FEED_BYTES) - len(decompressor.unused_data)
                buffer, stored_size, raw_size = (
                    buffer[consumed:],
                    stored_size + consumed,
                    raw_size + len(part),
                )
                if raw_size <= max_record_bytes:
                    parts.append(part)
            error = "too_large" if raw_size > max_record_bytes else None
        except (zlib.error, EOFError) as exc:
            error = "truncated" if isinstance(exc, EOFError) else "bad_gzip"
            buffer, stored_size = (
                memoryview(b""),
                _seek_member(stream, offset + 1) - offset,
            )
        yield (
            Record(offset, stored_size, {}, {}, None, error)
            if error
            else Record(offset, stored_size, *_parse_record(b"".join(parts)))
        )
        offset += stored_size


def digest_as_hex(digest_header: str) -> tuple[str, str | None]:
    """Parse a base16 or base32 digest header into its algorithm and hex value (None if invalid or unsupported)."""
    algorithm, _, value = digest_header.lower().replace("sha-", "sha").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return algorithm, None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value).hex()
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        return algorithm, None


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip header at or after ``position``, or to EOF, and return the new offset."""
    while True:
        stream.seek(position)
        block = stream.read(READ_BYTES)
        header_index = block.find(GZIP_START)
        if header_index >= 0 or len(block) < len(GZIP_START):
            return stream.seek(
                position + (header_index if header_index >= 0 else len(block))
            )
        position += len(block) - len(GZIP_START) + 1


def _parse_record(
    data: bytes,
) -> tuple[dict[str, str], dict[str, str], bytes | None, str | None]:
    header_bytes, separator, body = data.partition(BLANK_LINE)
    if not (separator and header_bytes.startswith(b"WARC/")):
        return {}, {}, None, "bad_header"
    headers = _parse_headers(header_bytes)
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != BLANK_LINE:
        return headers, {}, None, "bad_length"

    block = payload = body[: int(length)]
    http_header_bytes = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(BLANK_LINE)
    # These records do not contain the full payload, so their payload digest cannot be verified.
    is_partial = (
        headers.get("warc-type") == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    error = None
    if _has_digest_mismatch(headers.get("warc-block-digest", ""), block):
        error = "bad_block_digest"
    elif not is_partial and _has_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        error = "bad_payload_digest"
    return headers, _parse_headers(http_header_bytes), payload, error


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lowercase name. Duplicate fields keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _has_digest_mismatch(digest_header: str, data: bytes) -> bool:
    algorithm, expected = digest_as_hex(digest_header)
    return (
        algorithm in DIGEST_ALGORITHMS
        and hashlib.new(algorithm, data).hexdigest() != expected
    )
