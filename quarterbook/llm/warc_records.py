"""Serialize pages as WARC 1.1 records, and parse individual records with header and length validation."""

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

from quarterbook.errors import DataCheckError

# Defined by the WARC standard.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"


class Record(NamedTuple):
    """A parsed record. ``payload_bytes`` and ``payload_digest`` describe the full payload, which revisits omit."""

    record_type: str
    record_id: str
    refers_to: str | None
    url: str | None
    date: str
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes


def sha1_digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format, ``sha1:<base32>``."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def format_record(
    record_id: str, refers_to: str | None, url: str | None, payload: bytes, date: str
) -> bytes:
    """Serialize an HTML response record or, if ``refers_to`` is set, a revisit record with only the HTTP headers."""
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if refers_to else http_headers + payload
    revisit_headers = (
        {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
        if refers_to
        else {}
    )
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        **revisit_headers,
        "WARC-Payload-Digest": sha1_digest(payload),
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(_VERSIONS[-1], headers) + block + _BLANK_LINE


def _format_headers(first_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record. Raises ``DataCheckError`` describing the first validation failure."""
    version, headers, body = _parse_headers(content)
    _require(version in _VERSIONS, "no WARC version line")
    _require("" not in headers, "a header line is no field")
    for name in _REQUIRED_HEADERS:
        _require(bool(headers.get(name)), f"{name} is missing")
    record_type = headers["warc-type"]
    block = body[: -len(_BLANK_LINE)]
    _require(body.endswith(_BLANK_LINE), "the record doesn't end in a blank line")
    _require(
        _parse_content_length(headers) == len(block),
        f"content-length is {headers['content-length']}, not {len(block)}",
    )
    _require(
        bool(re.fullmatch(r"\d{4}(-\d\d(-\d\d(T[\d:.]+Z)?)?)?", headers["warc-date"])),
        "warc-date is no UTC time",
    )
    _require(
        record_type not in _TYPES_REQUIRING_TARGET_URI or "warc-target-uri" in headers,
        "warc-target-uri is missing",
    )
    _require(
        record_type != "revisit" or "warc-profile" in headers, "warc-profile is missing"
    )
    _require(
        _digest_matches(headers.get("warc-block-digest"), block),
        "the block doesn't match its digest",
    )

    is_http = headers.get("content-type", "").startswith("application/http")
    _, http_headers, payload = _parse_headers(block) if is_http else ("", {}, block)
    digest = headers.get("warc-payload-digest")
    is_partial = record_type == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and "transfer-encoding" not in http_headers:
        _require(
            not payload or _parse_content_length(http_headers) in (None, len(payload)),
            "the payload doesn't have its HTTP length",
        )
        _require(
            _digest_matches(digest, payload), "the payload doesn't match its digest"
        )
    payload_bytes = (
        _parse_content_length(http_headers)
        if record_type == "revisit"
        else len(payload)
    )
    metadata = map(
        headers.get,
        ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date"),
    )
    return Record(record_type, *metadata, payload_bytes, digest, payload)


def _parse_headers(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the first line, the headers by lowercase name, and the body. A line without a colon gets an empty name."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {
            name.lower() if colon else "": value.strip(" \t")
            for name, colon, value in fields
        },
        body,
    )


def _parse_content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _digest_matches(digest: str | None, content: bytes) -> bool:
    """Verify a base32 SHA-1 digest. Missing digests and other formats are accepted without verification."""
    return not re.fullmatch("sha1:[A-Z2-7]{32}", digest or "") or digest == sha1_digest(
        content
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise DataCheckError(message)
