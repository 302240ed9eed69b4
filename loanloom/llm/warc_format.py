"""Serialize and parse WARC 1.1 records (ISO 28500). Output does not depend on when or where it is written."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from loanloom.errors import LoanloomError

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


class CaptureKey(NamedTuple):
    """Unique key of a page's record. ``repeat`` is the number of preceding exact duplicates."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def uri(self) -> str:
        return (
            "about:blank" if not self.url else quote(self.url, safe=string.punctuation)
        )


class PageRecord(NamedTuple):
    """A parsed record. A revisit has the payload's size and digest, but not the payload itself."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _labelled_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: loanloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: CaptureKey, date: str, payload_bytes: int, content: bytes | CaptureKey
) -> bytes:
    """Build a response record if ``content`` is a payload, or a revisit record if it is the original capture's key."""
    fields = {
        "WARC-Type": REVISIT if isinstance(content, CaptureKey) else RESPONSE,
        "WARC-Record-ID": _record_id(*capture, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    http_header = b"%s%d%s" % (_HTTP_HEAD, payload_bytes, _BLANK_LINE)
    if not isinstance(content, CaptureKey):
        return _serialize_record(fields, http_header + content)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*content, date),
        "WARC-Refers-To-Target-URI": content.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": content.page_id,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION:
            raise LoanloomError(f"a WARC record cannot start with {version[:20]!r}")
        fields = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != _BLANK_LINE or fields[
            "WARC-Block-Digest"
        ] != _labelled_digest(block):
            raise LoanloomError(
                f"the WARC record {fields['WARC-Record-ID']} is damaged"
            )
        yield fields, block


def read_page_records(gzip_stream: BinaryIO) -> Iterator[PageRecord]:
    """Yield responses and revisits, verifying block digests. Response payload sizes and digests are recomputed."""
    for fields, block in _parse_records(gzip.GzipFile(fileobj=gzip_stream, mode="rb")):
        record_type = fields["WARC-Type"]
        page_id, refers_to = (
            value and int(value)
            for value in map(fields.get, ("Page-ID", "Refers-To-Page-ID"))
        )
        http_header, _, payload = block.partition(_BLANK_LINE)
        if record_type == RESPONSE:
            digest = hashlib.sha256(payload).hexdigest()
            yield PageRecord(
                page_id,
                fields["WARC-Target-URI"],
                record_type,
                len(payload),
                digest,
                None,
                payload,
            )
        elif record_type == REVISIT:
            size = int(http_header.removeprefix(_HTTP_HEAD))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            yield PageRecord(
                page_id,
                fields["WARC-Target-URI"],
                record_type,
                size,
                digest,
                refers_to,
                None,
            )
