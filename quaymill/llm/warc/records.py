"""Build WARC 1.1 (ISO 28500) record headers as column expressions, and parse records from a stream.

A record is split into three parts that concatenate to its exact bytes: the *header*, which is everything before the
payload, including any HTTP header; the *payload*; and a fixed terminator.
"""

import datetime as dt
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaymill.llm.common.batches import flatten_strings, split_batches
from quaymill.llm.common.frames import keeps_only_result, stored
from quaymill.operators.common.joins import skew_safe_join

# Constants defined by the WARC standard.
VERSION = "WARC/1.1"
LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_FIELD = "Page-ID"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
MAX_LINE_BYTES = 2**24
BATCH_BYTES = 2**22
CAPTURE_COLUMNS = (
    "record_id string, record_type string, url string, page_id long, revisits string, "
    "payload_bytes long, payload_digest string"
)


class WarcRecord(NamedTuple):
    """A parsed record, with WARC ``fields`` keyed by lowercase name. A revisit record has an empty payload."""

    fields: dict[str, str]
    header: bytes
    payload: bytes


def target_uri(page: Column) -> Column:
    """Return the page's ``url``, or a URN of its ID if it has none. Escapes whitespace to prevent header injection."""
    url = page["url"]
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(
        F.nullif(url, F.lit("")), F.format_string("urn:page:%d", page["page_id"])
    )


def record_id(page: Column, address: Column, date: str) -> Column:
    """Derive a deterministic UUIDv8 from the page, address and date, so that task retries write the same ID."""
    digest = F.md5(F.concat_ws(" ", F.to_json(page), F.hex(address), F.lit(date)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def build_capture_header(
    page: Column,
    original: Column,
    address: Column,
    sha1: Column,
    size: Column,
    captured_at: dt.datetime,
) -> Column:
    """Build a response header for ``page``, or a revisit header referring to ``original`` when that is not null.

    Both are structs of ``page_id`` and ``url``. The other columns describe the payload. A naive ``captured_at`` is
    treated as UTC.
    """
    date = f"{captured_at.astimezone(dt.UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = original.isNotNull()
    http_header = F.format_string(HTTP_HEADER, size)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(page, address, date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": target_uri(page),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, record_id(original, address, date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, target_uri(original)),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Truncated": F.when(is_revisit, "length"),
        PAGE_FIELD: page["page_id"],
        "Content-Type": F.lit(HTTP_RESPONSE),
        "Content-Length": F.length(http_header) + F.when(is_revisit, 0).otherwise(size),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(VERSION), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed stream. Raises ``ValueError`` on malformed or truncated input."""
    while version := stream.readline(MAX_LINE_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        lines = [version]
        while lines[-1] not in (b"\r\n", b"\n", b""):
            lines.append(stream.readline(MAX_LINE_BYTES))
        warc_header = b"".join(lines)
        fields = _parse_header_fields(warc_header)
        content_length = fields.get("content-length", "")
        block = stream.read(int(content_length)) if content_length.isdecimal() else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is not as long as it says"
            )
        payload_offset = _find_payload_offset(fields, block)
        yield WarcRecord(
            fields, warc_header + block[:payload_offset], block[payload_offset:]
        )


def _parse_header_fields(warc_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", warc_header.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }


def _find_payload_offset(fields: dict[str, str], block: bytes) -> int:
    if fields.get("warc-type") == "revisit":
        return len(block)
    if not fields.get("content-type", "").startswith("application/http"):
        return 0
    separator = BLANK_LINE.search(block)
    return separator.end() if separator else len(block)


def split_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``BATCH_BYTES``, based on the size of their ``record`` column."""
    return split_batches(
        batches, BATCH_BYTES, lambda batch: pc.binary_length(batch["record"])
    )


@keeps_only_result
def list_captures(records: DataFrame) -> DataFrame:
    """Parse the ``record_id``, ``record_type``, ``url`` and ``page_id`` from the bytes of each ``record``.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the payload, not copied from a header. For a
    revisit they come from the referenced record, whose page ID is ``refers_to``; all three are null if it is missing.
    """
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE_COLUMNS))

    def extract_metadata(record: WarcRecord) -> dict:
        page_id = record.fields.get(PAGE_FIELD.lower(), "")
        return {
            "record_id": record.fields.get("warc-record-id"),
            "record_type": record.fields.get("warc-type"),
            "url": record.fields.get("warc-target-uri"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "revisits": record.fields.get("warc-refers-to"),
            "payload_bytes": len(record.payload),
            "payload_digest": hashlib.sha1(
                record.payload, usedforsecurity=False
            ).hexdigest(),
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            stream = io.BytesIO(flatten_strings(batch["record"])[0])
            yield pa.RecordBatch.from_pylist(
                list(map(extract_metadata, read_records(stream))), schema
            )

    captures_df = stored(
        records.select("record").mapInArrow(parse_batches, CAPTURE_COLUMNS)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits_df = captures_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("record_id").alias("revisits"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits_df = captures_df.where(is_revisit).drop(*payload_cols)
    resolved_df = skew_safe_join(
        revisits_df, originals_df.dropDuplicates(["revisits"]), ["revisits"], "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "revisits"
    )
