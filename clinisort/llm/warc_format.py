"""Encode and decode WARC records. Each is a separate gzip member so that it can be read by offset and length."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Placeholder target URI for pages without a URL.
NO_URL = "about:invalid"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r\n)?([0-9A-Fa-f]{1,12})(?:[; ][^\r\n]*)?\r\n"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 64 * 2**10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Return a header-safe URL, with spaces and control characters percent-encoded."""
    return (
        NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def encode_record(
    page: dict,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Encode a response record or, if ``original`` is given, a revisit record with HTTP headers but no payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        _BLANK_LINE.join([header.encode(), block, b""]), compression_level, _GZIP_WBITS
    )


def decode_record(member: bytes) -> dict:
    """Decompress and parse one gzip member. Raises ``ValueError`` if it is truncated or fails digest verification."""
    try:
        return parse_record(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"The bytes are not a whole WARC record: {error}") from error


def parse_record(content: bytes) -> dict:
    """Parse a decompressed WARC 1.0 or 1.1 record from any writer. Only responses have a ``payload``.

    The payload is the HTTP body with chunked transfer encoding decoded; any content encoding is preserved. The digest,
    which links revisits to their response, is the declared value without its ``sha1:`` prefix. If a response declares
    none, it is computed with ``payload_digest``.
    """
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    length = _parse_int(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or length is None
        or len(rest) < length
        or rest[length:].strip()
    ):
        raise ValueError("A gzip member must hold exactly one whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, body = (
        rest[:length].partition(_BLANK_LINE) if is_http else (b"", b"", rest[:length])
    )
    http_fields = _parse_headers(http_header)
    digest = fields.get("warc-payload-digest")
    payload = None
    size = _parse_int(http_fields.get("content-length"))
    if fields.get("warc-type") == RESPONSE:
        payload = (
            _decode_chunked_body(body)
            if http_fields.get("transfer-encoding", "").lower() == "chunked"
            else body
        )
        # WARC writers differ on whether the digest covers the chunk framing, so accept either form.
        if digest and not (
            _digest_matches(digest, payload) or _digest_matches(digest, body)
        ):
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} doesn't match its digest"
            )
        digest = digest or payload_digest(payload)
        size = len(payload)
    url = fields.get("warc-target-uri", NO_URL)
    if header.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": None if url == NO_URL else url,
        "record_type": fields.get("warc-type"),
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, decompressed bytes) per gzip member. Raises ``ValueError`` on corrupt input."""
    offset, unused = 0, b""
    while unused := unused or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = 0
        decompressed = []
        while not decompressor.eof:
            if not (chunk := unused or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off")
            try:
                decompressed.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"The record at byte {offset} is damaged: {error}"
                ) from error
            unused = decompressor.unused_data
            length += len(chunk) - len(unused)
        yield offset, length, b"".join(decompressed)
        offset += length


def _digest_matches(labelled_digest: str, payload: bytes) -> bool:
    """Check the payload against a base32 or hex ``algorithm:value`` digest. Unknown algorithms pass unverified."""
    label, _, value = labelled_digest.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, payload).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not a complete sequence of chunks.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    return body


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {target_uri(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
