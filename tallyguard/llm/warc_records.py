"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import hashlib
from base64 import b32decode, b32encode
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = """
    page_id long, url string, record_type string, refers_to long, refers_to_url string,
    payload_bytes long, payload_digest string, payload binary
"""

_HEADER_TERMINATOR = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


def build_warcinfo_record(date: str) -> bytes:
    """Build the warcinfo record written at the start of every file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tallyguard\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``original`` holds the ``page_id`` and ``url`` of the referenced record. A revisit omits the
    payload but keeps the HTTP header, which records the payload length.
    """
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields, http_header)


def parse_capture(record: bytes) -> tuple:
    """Parse a record into a `CAPTURE_SCHEMA` row.

    Raises ``ValueError`` if a response's payload does not match its digest.
    """
    warc_header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = _parse_header_fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _HEADER_TERMINATOR
    )
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    def get_url_field(name: str) -> str | None:
        return None if fields.get(name) == _PLACEHOLDER_URL else fields.get(name)

    return (
        get_int_field("Page-ID"),
        get_url_field("WARC-Target-URI"),
        fields["WARC-Type"],
        get_int_field("Refers-To-Page-ID"),
        get_url_field("WARC-Refers-To-Target-URI"),
        (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        digest.hex(),
        payload if is_response else None,
    )


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    return b"".join(
        (
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        )
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode line breaks and spaces in a URL to prevent header injection."""
    if url is None:
        return _PLACEHOLDER_URL
    return url if url.isprintable() and " " not in url else quote(url, safe=punctuation)
