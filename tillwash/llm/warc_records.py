"""Serialize and parse WARC 1.1 records (ISO 28500), each as one deterministic gzip member."""

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Values defined by the WARC specification.
_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A target URI is required even if the page has no URL.
_MISSING_URL_PLACEHOLDER = "about:blank"

_GZIP_WBITS = 31


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation) if url else _MISSING_URL_PLACEHOLDER


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join(
        [_VERSION_LINE, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tillwash\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit with no payload if the page has an ``original``.

    ``copy`` numbers the pages with the same id, URL and payload to keep record ids unique.
    """
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], digest, page["copy"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest, 1
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line into a dict keyed by lowercase name."""
    headers = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            break
        headers[name.lower()] = value.strip()
    return headers


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == RESPONSE
    if is_response and _digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["warc-target-uri"] == _MISSING_URL_PLACEHOLDER
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _parse_headers(http_headers.splitlines()[1:])["content-length"]
        ),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def read_pages(compressed_stream: BinaryIO) -> Iterator[dict]:
    """Yield the pages of a gzipped WARC file. Raises ``ValueError`` on a corrupt record."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while version := stream.readline():
            if version != _VERSION_LINE:
                raise ValueError(f"expected a WARC record, found {version[:20]!r}")
            headers = _parse_headers(iter(stream.readline, b""))
            block = stream.read(int(headers["content-length"]))
            is_complete = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            if not is_complete or _digest(block) != headers["warc-block-digest"]:
                raise ValueError(f"the record {headers['warc-record-id']} is damaged")
            if headers["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_page(headers, block)
