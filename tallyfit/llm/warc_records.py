"""Single WARC 1.1 records: responses that hold a page, and revisits that point to a response."""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

from tallyfit.llm.task_files import CorruptFileError

# Defined by the WARC 1.1 standard.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

UNKNOWN_URI = "about:blank"


def record_id(name: str) -> str:
    """Return a deterministic UUIDv5 record ID unique to ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def target_uri(url: str | None) -> str:
    """Percent-encode everything but visible ASCII, so that the URL can't break a header."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URI


def format_record(
    fields: dict[str, object], payload_bytes: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response as a WARC record, omitting header ``fields`` that are None.

    A revisit has the response's HTTP header, which declares ``payload_bytes``, but no payload.
    """
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    )
    fields = fields | {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"{VERSION}\r\n{header}\r\n{http_header}".encode(), payload, BLANK_LINE]
    )


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Return the record at ``offset`` and the next offset, verifying a response's digest."""
    header_end = data.find(BLANK_LINE, offset)
    if header_end < 0 or not data.startswith(VERSION.encode(), offset):
        raise CorruptFileError(f"no WARC record begins at offset {offset} of a frame")
    lines = data[offset:header_end].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    http_header, _, payload = data[block_start:block_end].partition(BLANK_LINE)

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and base32(hashlib.sha1(payload).digest()) != digest:
        raise CorruptFileError(
            f"the payload of {fields['WARC-Record-ID']} fails its digest"
        )
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "payload": payload if is_response else None,
    }
    return record, block_end + len(BLANK_LINE)


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
