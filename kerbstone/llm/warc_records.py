"""Serialize and parse individual WARC 1.1 records for web pages, and their CDXJ index lines."""

import json
import re
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1
from string import punctuation
from urllib.parse import quote

from kerbstone.llm.zip_directory import GZIP

# Constants defined by the WARC standard.
WARC_VERSION = "WARC/1.1"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MAGIC = b"\x1f\x8b"

PAGE_ID_FIELD = "Page-ID"
DEFAULT_TARGET_URI = "about:blank"
COMPRESSION_LEVEL = 1
HOST_AND_PATH_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)/?([^#]*)")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def build_page_record(
    page: dict, payload: bytes, date: str, original: dict | None
) -> tuple[bytes, dict]:
    """Return the record for a page (``page_id``, ``url``) as a gzip member, and its index fields.

    Builds a response record, or a revisit record with no payload if an ``original`` page stores it.
    """
    digest = compute_payload_digest(payload)
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _derive_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original:
        warc_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _derive_record_id(original, digest)
        warc_headers["WARC-Refers-To-Target-URI"] = _get_target_uri(original)
        warc_headers["WARC-Refers-To-Date"] = date
    else:
        block += payload
    warc_headers |= {
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    record = zlib.compress(
        _serialize_headers(WARC_VERSION, warc_headers) + block + b"\r\n\r\n",
        COMPRESSION_LEVEL,
        GZIP,
    )
    mime = "warc/revisit" if original else "text/html"
    return record, {
        "url": _get_target_uri(page),
        "mime": mime,
        "status": 200,
        "digest": digest,
    }


def parse_record(record: bytes) -> dict:
    """Parse the main headers and ``payload`` of a plain or gzipped record.

    The payload of an HTTP message is its body as transferred; revisit records have none. Raises
    ``ValueError`` or ``zlib.error`` if the record is corrupt.
    """
    if record.startswith(GZIP_MAGIC):
        record = zlib.decompress(record, GZIP)
    version, warc_headers, body = _split_message(record)
    length = int(warc_headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("The bytes are no whole WARC record")
    payload, http_headers = body[:length], None
    if warc_headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(payload)
    page_id = warc_headers.get(PAGE_ID_FIELD.lower())
    return {
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "refers_to": warc_headers.get("warc-refers-to"),
        "url": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "date": warc_headers.get("warc-date"),
        "page_id": int(page_id) if page_id else None,
        "content_type": (http_headers or warc_headers).get("content-type"),
        "declared_digest": warc_headers.get("warc-payload-digest"),
        "payload": None if warc_headers.get("warc-type") == "revisit" else payload,
    }


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest in the format used by WARC tools."""
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def format_index_line(fields: dict, date: str) -> str:
    """Format a CDXJ line that sorts by reversed host name, then by path and timestamp."""
    host, path = HOST_AND_PATH_PATTERN.match(fields["url"].lower()).groups()
    surt_key = ",".join(reversed(host.split("."))) + ")/" + path
    return " ".join([surt_key, re.sub(r"\D", "", date), json.dumps(fields)]) + "\n"


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON fields of a line written by :func:`format_index_line`."""
    _, _, fields = line.split(b" ", 2)
    return json.loads(fields)


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers keyed by lowercase name, and body."""
    head, *body = HEADER_END_PATTERN.split(message, 1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    headers = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip() for name, _, value in headers},
        b"".join(body),
    )


def _get_target_uri(page: dict) -> str:
    return quote(
        page["url"] or DEFAULT_TARGET_URI,
        safe=punctuation.replace("<", "").replace(">", ""),
    )


def _derive_record_id(page: dict, digest: str) -> str:
    """Derive a deterministic id, so a revisit can reference a response written by another task."""
    name = ascii((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
