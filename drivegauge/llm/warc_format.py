"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP = 16 + zlib.MAX_WBITS
_END_OF_HEADER = b"\r\n\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 64 << 10


class Capture(NamedTuple):
    """A record's identity: page id, URL and hex SHA-1 digest of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self) -> str:
        """Return a record id that is deterministic across runs and task attempts."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self)))}>"

    def target_uri(self) -> str:
        """Percent-encode spaces and control characters in the URL (``about:blank`` if missing)."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    """A parsed WARC record. Revisits have a payload digest but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload: bytes | None


def encode(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Encode a response record, or a revisit if given an ``original`` with the same payload."""
    block = _HTTP_HEADER.format(len(payload)).encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target_uri(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _END_OF_HEADER + block + _END_OF_HEADER, compression_level, _GZIP
    )


def decode(member: bytes) -> Record:
    """Decode the record in one gzip member. Raises ``ValueError`` if it is corrupt."""
    try:
        return _parse_record(zlib.decompress(member, _GZIP))
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member ({error})") from error


def scan(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)`` for each record in an archive."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        content = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at {offset}")
            content.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), _parse_record(b"".join(content))
        offset += length - len(buffer)


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(_END_OF_HEADER)
    version, *lines = header.decode(errors="replace").split("\r\n")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if (
        not version.startswith("WARC/")
        or not {"warc-type", "content-length"} <= fields.keys()
    ):
        raise ValueError("not a WARC record")
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_END_OF_HEADER)[2]

    digest = expected_digest = _hex_digest(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    if expected_digest not in (None, digest):
        raise ValueError("the payload does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = fields.get("warc-target-uri")
    return Record(page_id, url, fields["warc-type"], refers_to, digest, payload)


def _hex_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
