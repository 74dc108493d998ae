"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# URI characters to exclude from percent-encoding, in addition to the unreserved ones.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_FALLBACK_URI = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record id and bytes.

    The record is a revisit of page ``original_id`` if one is given, and a response otherwise.
    """
    sha1 = hashlib.sha1(payload).digest()
    record_id = _derive_record_id(page_id, sha1)
    warc_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _FALLBACK_URI, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    if original_id is None:
        block += payload
    else:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{_derive_record_id(original_id, sha1)}>"
        warc_headers["Refers-To-Page-ID"] = original_id
    warc_headers["Content-Type"] = "application/http; msgtype=response"
    warc_headers["Content-Length"] = len(block)
    return (
        record_id,
        _format_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
    )


def parse_record(record: bytes) -> dict:
    """Parse a record produced by :func:`format_record`, verifying the digest of responses."""
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    sha1 = base64.b32decode(warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != sha1:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "page_id": _parse_optional_int(warc_headers.get("Page-ID")),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": _parse_optional_int(warc_headers.get("Refers-To-Page-ID")),
        "refers_to_record": warc_headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": sha1.hex(),
        "payload": payload if is_response else None,
    }


def _derive_record_id(page_id: int | None, sha1: bytes) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {sha1.hex()}").urn


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
