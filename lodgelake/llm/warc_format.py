"""Serialize and sequentially read WARC 1.1 records, stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A gzip member's byte range in its file and its parsed contents. Header names are lowercase.

    `status` is `ok` or the first error: `corrupt_gzip`, `truncated`, `too_large`, `bad_framing`, `bad_block_digest`
    or `bad_payload_digest`. The payload of an HTTP message is its raw, undecoded body.
    """

    offset: int
    length: int
    status: str
    headers: dict[str, str]
    payload: bytes | None


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable stream, buffering one at a time. After a corrupt member, resume at the next."""
    offset, pending, in_corrupt_range = 0, b"", False
    while pending := pending or stream.read(_READ_BYTES):
        error, content, pending = _inflate_member(stream, pending, max_record_bytes)
        if error in ("corrupt_gzip", "truncated"):
            end = _seek_member(stream, offset + 1)
            pending = b""
            # Corrupt data can contain the gzip magic bytes, so report each contiguous corrupt range only once.
            if not in_corrupt_range:
                yield Record(offset, end - offset, error, {}, None)
        else:
            end = stream.tell() - len(pending)
            yield Record(
                offset,
                end - offset,
                *((error, {}, None) if error else _parse_record(content)),
            )
        offset = end
        in_corrupt_range = error in ("corrupt_gzip", "truncated")


def _inflate_member(
    stream: BinaryIO, pending: bytes, max_bytes: int
) -> tuple[str | None, bytes, bytes]:
    """Incrementally decompress one gzip member. Return its error (if any), content and the bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while pending:
        try:
            chunk = decompressor.decompress(pending)
        except zlib.error:
            return "corrupt_gzip", b"", b""
        size += len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
        if decompressor.eof:
            return (
                "too_large" if size > max_bytes else None,
                b"".join(chunks),
                decompressor.unused_data,
            )
        pending = stream.read(_READ_BYTES)
    return "truncated", b"", b""


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic bytes, or to EOF, and return the new offset."""
    while True:
        stream.seek(position)
        window = stream.read(_READ_BYTES)
        magic_index = window.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(window) < _READ_BYTES:
            return stream.seek(
                position + (magic_index if magic_index >= 0 else len(window))
            )
        position += len(window) - len(_GZIP_MAGIC) + 1


def _parse_record(content: bytes) -> tuple[str, dict[str, str], bytes | None]:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        return "bad_framing", {}, None
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not (
        content_length.isdecimal()
        and len(content_length) < 20
        and body[int(content_length) :] == _BLANK_LINE
    ):
        return "bad_framing", headers, None

    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        return "bad_block_digest", headers, payload
    # A revisit record omits the payload, so its payload digest cannot be verified.
    if headers.get("warc-type") == "revisit":
        return "ok", headers, None
    return (
        (
            "ok"
            if _digest_matches(headers.get("warc-payload-digest", ""), payload)
            else "bad_payload_digest"
        ),
        headers,
        payload,
    )


def _digest_matches(expected_digest: str, data: bytes) -> bool:
    """Check a base32 or hex digest against the data. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
