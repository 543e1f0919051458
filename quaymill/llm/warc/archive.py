"""A content-addressed web archive that deduplicates payloads and can reconstruct every record byte for byte.

An archive is a directory with two tables:

- ``payloads``: each distinct non-empty ``payload``, keyed by its SHA-256 ``address``.
- ``headers``: the raw ``header`` bytes of each record, with the ``address`` of its payload, if any.

Integrity is checked on both write and read. A payload is dropped as a duplicate only after a byte comparison with the
stored payload, and a payload that is read back must hash to its address.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.text import null_to_empty
from quaymill.llm.common.frames import step_settings, stored
from quaymill.llm.warc.records import RECORD_END, build_capture_header
from quaymill.operators.common.joins import salted_join
from quaymill.sources.tables import Table
from quaymill.sources.workspace import releasing_stages

MIN_REVISIT_BYTES = 1000
DEFAULT_CAPTURE_TIME = dt.datetime(1970, 1, 1)
RECORDS_PER_SHARD = 4096
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def content_address(payload: Column | str) -> Column:
    """Return the 32-byte SHA-256 storage key of a payload, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


class WebArchive:
    """An archive that ingests crawls sequentially. Writes are idempotent and safe to interrupt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.payloads = Table(spark, f"{path}/payloads")
        self.headers = Table(spark, f"{path}/headers")

    @releasing_stages()
    def add_pages(
        self,
        pages: DataFrame,
        captured_at: dt.datetime = DEFAULT_CAPTURE_TIME,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> "WebArchive":
        """Add a record for each row of ``page_id``, ``url`` and ``html``, using the full UTF-8 HTML as the payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID becomes a
        response record and the rest become revisits of it. Ties are broken by URL, and nulls sort lowest for both.
        All other pages become responses. Null HTML is treated as an empty payload, a page without a URL gets a URN,
        duplicate rows produce one record, and empty input adds nothing.
        """
        page = F.struct(F.col("page_id").cast("long").alias("page_id"), "url")
        payload = null_to_empty("html").cast("binary")
        hashed_df = pages.select(
            page.alias("page"),
            payload.alias("payload"),
            content_address(payload).alias("address"),
        )
        metadata_cols = [
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        ]
        captures_df = stored(hashed_df.select("page", "address", *metadata_cols))
        originals_df = stored(
            captures_df.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("address")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        original = F.when(F.col("original") != F.col("page"), F.col("original"))
        header = build_capture_header(
            F.col("page"),
            original,
            F.col("address"),
            F.col("sha1"),
            F.col("size"),
            captured_at,
        )
        headers_df = captures_df.join(originals_df, "address", "left").select(
            header.alias("header"),
            F.when(original.isNull(), F.col("address")).alias("address"),
        )
        return self._add(headers_df, hashed_df.select("address", "payload"))

    @releasing_stages()
    def add_records(self, records_df: DataFrame) -> "WebArchive":
        """Add records of any type from ``header`` and ``payload`` columns, deduplicating byte-identical records."""
        hashed_df = records_df.select(
            "header", "payload", content_address("payload").alias("address")
        )
        return self._add(
            hashed_df.drop("payload"), hashed_df.select("address", "payload")
        )

    def _add(self, headers_df: DataFrame, payloads_df: DataFrame) -> "WebArchive":
        collision_error = ValueError(
            f"Different payloads share an address in {self.payloads.path}; one of them is damaged"
        )
        # Write payloads first so that an interrupted run leaves no header referencing a missing payload.
        with step_settings(self.spark, COMPRESSION_SETTINGS):
            new_df = payloads_df.filter(F.length("payload") > 0).distinct()
            if self.payloads.exists():
                existing_df = self.payloads.read().join(
                    stored(payloads_df.select("address").distinct()),
                    "address",
                    "left_semi",
                )
                # Fail before appending: a valid copy stored next to a corrupt one would fail every later crawl too.
                if not existing_df.filter(
                    ~content_address("payload").eqNullSafe(F.col("address"))
                ).isEmpty():
                    raise collision_error
                new_df = new_df.join(existing_df, ["address", "payload"], "left_anti")
            if (
                not self.payloads.append(new_df)
                .read()
                .groupBy("address")
                .count()
                .filter(F.col("count") > 1)
                .isEmpty()
            ):
                raise collision_error
            new_df = headers_df.distinct()
            self.headers.append(
                new_df.subtract(self.headers.read())
                if self.headers.exists()
                else new_df
            )
        return self

    def records(self, condition: Column | str = "true") -> DataFrame:
        """Return the ``header`` and reconstructed ``record`` bytes for each ``headers`` row matching ``condition``."""
        joined_df = self.with_payloads(self.headers.read().filter(condition))
        return joined_df.select(
            "header", F.concat("header", "payload", F.lit(RECORD_END)).alias("record")
        )

    def with_payloads(self, df: DataFrame) -> DataFrame:
        """Join ``payload`` onto the materialized ``df`` by ``address``. A null address gets an empty payload.

        The join is salted, so a payload shared by many rows is replicated across tasks. A missing or corrupt payload
        fails the read.
        """
        address = F.col("address")
        joined_df = salted_join(
            df.filter(address.isNotNull()),
            self.payloads.read(),
            ["address"],
            RECORDS_PER_SHARD,
            "left",
        )
        integrity_error = F.raise_error(
            F.format_string("The payload %s is missing or damaged", F.hex(address))
        )
        verified_payload = F.when(
            content_address("payload") == address, F.col("payload")
        ).otherwise(integrity_error)
        empty_payload_df = df.filter(address.isNull()).withColumn("payload", F.lit(b""))
        return joined_df.withColumn("payload", verified_payload).unionByName(
            empty_payload_df
        )

    def faults(self) -> DataFrame:
        """The ``address`` of each payload that a header needs but that is missing or damaged."""
        valid_df = (
            self.payloads.read()
            .filter(content_address("payload") == F.col("address"))
            .select("address")
        )
        return (
            self.headers.read()
            .select("address")
            .dropna()
            .distinct()
            .join(valid_df, "address", "left_anti")
        )
