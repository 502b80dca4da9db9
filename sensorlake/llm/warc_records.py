"""Encode and decode WARC 1.1 records (ISO 28500) as independently readable gzip members."""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """An archived page. For revisits, ``refers_to`` is the id of the page storing the payload."""

    page_id: int
    url: str | None
    digest: str
    refers_to: int | None
    payload: bytes

    @property
    def record_type(self) -> str:
        return RESPONSE if self.refers_to is None else REVISIT


def encode_record(record: Record, archive_id: uuid.UUID, date: str) -> bytes:
    """Encode a record as a gzip member, percent-encoding invalid URI characters in its URL."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(record.payload),
    }
    body = record.payload if record.record_type == RESPONSE else b""
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + body
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(archive_id, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{record.digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(archive_id, record.refers_to)
        fields["Refers-To-Page-ID"] = record.refers_to
    uncompressed = _encode_header("WARC/1.1", fields) + block + _BLANK_LINE
    return gzip.compress(uncompressed, compresslevel=4, mtime=0)


def decode_record(member: bytes) -> Record:
    """Decode a gzip member into a record, raising on corrupt data. Revisits have empty payloads."""
    header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    return Record(
        page_id=int(fields["Page-ID"]),
        url=fields["WARC-Target-URI"],
        digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        refers_to=(
            int(fields["Refers-To-Page-ID"]) if fields["WARC-Type"] == REVISIT else None
        ),
        payload=rest[:length].partition(_BLANK_LINE)[2],
    )


def coalesce_ranges(
    entries: Iterable[dict], gap: int, most_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by ``offset``, into range reads.

    Consecutive entries in a group are at most ``gap`` bytes apart. A group ends once its size
    reaches ``most_bytes``. The size includes the gaps and every entry's ``length``, even when
    several entries reference the same record.
    """
    group, size, end = [], 0, 0
    for entry in entries:
        skipped_bytes = max(entry["offset"] - end, 0) if group else 0
        if skipped_bytes > gap or size >= most_bytes:
            yield group
            group, size, skipped_bytes = [], 0, 0
        group.append(entry)
        size += skipped_bytes + entry["length"]
        end = entry["offset"] + entry["length"]
    if group:
        yield group


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(archive_id: uuid.UUID, page_id: int) -> str:
    return f"<{uuid.uuid5(archive_id, str(page_id)).urn}>"
