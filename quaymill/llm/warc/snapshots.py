"""Point-in-time snapshots of the pages in a web archive.

Captures are selected using only the headers, so just the required payloads are joined.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.frames import stored
from quaymill.llm.warc.archive import WebArchive
from quaymill.llm.warc.records import PAGE_FIELD
from quaymill.operators.common.joins import skew_safe_join

CAPTURE_TYPES = ("response", "resource", "revisit")


def _extract_header_field(name: str) -> Column:
    return F.nullif(
        F.regexp_extract("fields", rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\r\n \t])", 1),
        F.lit(""),
    )


def _parse_captures(headers_df: DataFrame) -> DataFrame:
    """Parse the records that capture a URL's content. HTTP headers are excluded so they cannot match WARC fields."""
    warc_header = F.regexp_extract(
        F.make_valid_utf8(F.col("header").cast("string")), r"(?s)^(.*?)\n\r?\n", 1
    )
    return (
        headers_df.withColumn(
            "fields", F.regexp_replace(warc_header, r"\r?\n[ \t]+", " ")
        )
        .filter(_extract_header_field("WARC-Type").isin(*CAPTURE_TYPES))
        .select(
            F.regexp_replace(
                _extract_header_field("WARC-Target-URI"), "^<(.*)>$", "$1"
            ).alias("url"),
            _extract_header_field("WARC-Date")
            .try_cast("timestamp")
            .alias("captured_at"),
            _extract_header_field(PAGE_FIELD).try_cast("long").alias("page_id"),
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            (_extract_header_field("WARC-Type") != "revisit").alias("is_whole"),
            _extract_header_field("WARC-Refers-To").alias("revisits"),
            "address",
        )
        .dropna(subset=["url"])
    )


def get_pages_as_of(archive: WebArchive, as_of: dt.datetime | None = None) -> DataFrame:
    """Return the latest capture of each URL at or before ``as_of``.

    The result has ``page_id``, ``url``, ``captured_at`` and the verified ``payload``. A naive ``as_of`` is treated as
    UTC. Ties are broken by the larger page ID, then record ID. Undated records are included only when ``as_of`` is
    None, and sort as the oldest. A revisit gets the payload of the referenced record, or null if that is not in the
    archive. Payloads are returned in full, exactly as sent. An empty archive returns no rows.
    """
    captures_df = eligible_df = stored(_parse_captures(archive.headers.read()))
    if as_of is not None:
        eligible_df = captures_df.filter(
            F.col("captured_at") <= as_of.replace(tzinfo=as_of.tzinfo or dt.UTC)
        )
    latest_capture = F.max(F.struct(*captures_df.drop("url").columns)).alias("last")
    latest_df = stored(
        eligible_df.groupBy("url").agg(latest_capture).select("url", "last.*")
    )

    originals_by_id = captures_df.filter("is_whole").groupBy(
        F.col("record_id").alias("revisits"), "is_whole"
    )
    revisits_df = latest_df.filter(~F.col("is_whole")).drop("is_whole", "address")
    resolved_df = skew_safe_join(
        revisits_df,
        originals_by_id.agg(F.max("address").alias("address")),
        ["revisits"],
        "left",
    )
    pages_df = archive.with_payloads(
        stored(latest_df.filter("is_whole").unionByName(resolved_df))
    )
    return pages_df.select(
        "page_id",
        "url",
        "captured_at",
        F.when(F.col("is_whole"), F.col("payload")).alias("payload"),
    )
