"""Tests for WARC archiving. All pages and records, including the corrupt ones, are synthetic test data."""

import datetime as dt
import gzip
import hashlib
import io
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quaymill.llm import jobs, queries, sql
from quaymill.llm.warc import archive as archive_module
from quaymill.llm.warc.archive import WebArchive
from quaymill.llm.warc.files import write_warc_files
from quaymill.llm.warc.records import list_captures, read_records
from quaymill.llm.warc.snapshots import get_pages_as_of
from tests.llm.corpus import make_df, sort_rows, run_sql, write_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    recording_salted_joins,
    count_rows_per_task,
    stopping_before_commit_of,
    collect_sorted_rows,
)

NESTED_WARC_HTML = "<pre>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n</pre>"
PAGES = [
    *[(page_id, f"http://example.org/{page_id}", "é" * 500) for page_id in (3, 9, 5)],
    *[(page_id, f"http://example.org/{page_id}", "x" * 999) for page_id in (10, 11)],
    *[
        (None, "http://example.org/no-id", "é" * 500),
        (None, None, None),
        (-4, "", ""),
        (12, None, NESTED_WARC_HTML),
    ],
    *[
        (13, "http://example.org/ü a\r\nWARC-Type: revisit", "🌿\x00"),
        (14, "http://example.org/long", "ab" * 3_000_000),
    ],
    *[
        (20, "http://example.org/a", "y" * 1000),
        (20, "http://example.org/b", "y" * 1000),
    ],
]


def brute_force(pages):
    """Yield the expected row for each distinct page, finding duplicate payloads by pairwise comparison."""
    pages = sort_rows(set(pages))
    for page in pages:
        payload = (page[2] or "").encode()
        original = (
            [other for other in pages if other[2] == page[2]][-1]
            if len(payload) >= 1000
            else page
        )
        type_and_reference = (
            ("response", None) if original == page else ("revisit", original[0])
        )
        yield page[0], len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def make_external_record(record_type, block, *fields):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *fields,
            f"content-length:  {len(block)}",
            "",
            "",
        ]
    )
    return header.encode() + block + b"\r\n\r\n"


def collect_record_bytes(archive):
    return sorted(
        bytes(record) for (record,) in collect_sorted_rows(archive.records(), "record")
    )


def test_archived_pages_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    pages = [
        (page_id, "http://a.example/", rng.choice("abcdef") * rng.choice([5, 2000]))
        for page_id in range(30, 90)
    ]
    pages += PAGES + PAGES[:4]
    assert collect_sorted_rows(
        queries.archived_pages(spark, write_tables(tmp_path, pages=pages))
    ) == sort_rows(brute_force(pages))


def test_records_follow_warc_spec_and_payloads_are_deduplicated(spark, tmp_path):
    crawl_time = dt.datetime(2025, 3, 1, 13, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    archive = WebArchive(spark, str(tmp_path)).add_pages(
        make_df(spark, PAGES, "pages"), crawl_time
    )
    assert collect_sorted_rows(archive.payloads.read(), "payload") == sorted(
        {(html.encode(),) for *_, html in PAGES if html}
    )

    records = list(read_records(io.BytesIO(b"".join(collect_record_bytes(archive)))))
    by_page_id = {record.fields.get("page-id"): record for record in records}
    assert len({record.fields["warc-record-id"] for record in records}) == len(PAGES)
    response = by_page_id["9"]
    revisit = by_page_id["3"]
    assert response.header.decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {revisit.fields['warc-refers-to']}\r\n"
        "WARC-Date: 2025-03-01T12:00:00Z\r\nWARC-Target-URI: http://example.org/9\r\n"
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(response.payload).hexdigest()}\r\nPage-ID: 9\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 1081\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 1000\r\n\r\n"
    )
    assert revisit.payload == b"" and revisit.fields["warc-profile"].endswith(
        "identical-payload-digest"
    )
    assert (
        revisit.fields["warc-payload-digest"] == response.fields["warc-payload-digest"]
    )
    assert (
        by_page_id["13"].fields["warc-target-uri"]
        == "http://example.org/ü%20a%0D%0AWARC-Type:%20revisit"
    )
    assert by_page_id["12"].fields["warc-target-uri"] == "urn:page:12"


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    image = bytes(range(256))
    records = [
        make_external_record("warcinfo", b"software: by hand\r\n"),
        make_external_record(
            "response",
            b"HTTP/1.0 200 OK\nServer: a\n\n" + image,
            content_type,
            "WARC-Record-ID: <urn:x:1>",
        ),
        make_external_record(
            "response", b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n" + image, content_type
        ),
        make_external_record("resource", image),
        make_external_record("revisit", b"", "WARC-Refers-To: <urn:x:1>"),
        make_external_record("revisit", b"", "WARC-Refers-To: <urn:x:elsewhere>"),
    ]
    (crawl_dir := tmp_path / "first crawl").mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(records[:3]))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    jobs.import_warc(spark, str(crawl_dir), f"{tmp_path}/archive")
    archive = WebArchive(spark, f"{tmp_path}/archive")
    assert (
        collect_record_bytes(archive) == sorted(records)
        and archive.payloads.read().count() == 2
    )
    revisits_df = list_captures(archive.records()).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df, "payload_bytes") == [(None,), (256,)]

    offsets = collect_sorted_rows(
        jobs.export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/out"),
        "file",
        "offset",
        "length",
    )
    gzip_members = [
        (tmp_path / "out/warc" / name).read_bytes()[start : start + length]
        for name, start, length in offsets
    ]
    assert sorted(map(gzip.decompress, gzip_members)) == sorted(records)
    assert {path.name for path in (tmp_path / "out/warc").iterdir()} == {
        name for name, *_ in offsets
    }
    with pytest.raises(FileExistsError):
        write_warc_files(archive.records(), f"{tmp_path}/out/warc")


@pytest.mark.parametrize("cut", [slice(1, None), slice(-1), slice(-6), slice(20)])
def test_rejects_truncated_record(cut):
    with pytest.raises(ValueError):
        list(
            read_records(io.BytesIO(make_external_record("resource", b"payload")[cut]))
        )


def test_add_pages_is_idempotent_after_failure_or_rerun(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    first_batch = PAGES[:5]
    second_batch = PAGES[3:9]
    archive.add_pages(make_df(spark, first_batch, "pages"), dt.datetime(2025, 1, 1))
    with stopping_before_commit_of("headers"):
        archive.add_pages(
            make_df(spark, second_batch, "pages"), dt.datetime(2025, 2, 1)
        )
    assert archive.headers.read().count() == len(first_batch)
    for _ in range(2):
        archive.add_pages(
            make_df(spark, second_batch, "pages"), dt.datetime(2025, 2, 1)
        )
    assert (
        len(collect_record_bytes(archive)) == len(first_batch + second_batch)
        and archive.payloads.read().count() == 3
    )


def test_detects_corrupt_and_missing_payloads(spark, tmp_path):
    pages_df = make_df(
        spark, [(1, None, "sound"), (2, None, "rotten"), (3, None, "lost")], "pages"
    )
    archive = WebArchive(spark, str(tmp_path)).add_pages(pages_df)
    corrupted_payload = F.when(
        F.col("payload") == b"rotten", F.lit(b"rotteN")
    ).otherwise(F.col("payload"))
    archive.payloads.replace(
        archive.payloads.read()
        .filter(F.col("payload") != b"lost")
        .withColumn("payload", corrupted_payload)
    )
    assert collect_sorted_rows(archive.faults()) == sorted(
        (hashlib.sha256(payload).digest(),) for payload in (b"rotten", b"lost")
    )
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()
    with pytest.raises(ValueError, match="share an address"):
        archive.add_pages(pages_df)
    archive.add_pages(make_df(spark, [(4, None, "sound"), (5, None, "fresh")], "pages"))
    assert collect_sorted_rows(archive.payloads.read(), "payload") == [
        (b"fresh",),
        (b"rotteN",),
        (b"sound",),
    ]


def test_salted_join_spreads_skewed_payload_across_tasks(spark, tmp_path):
    pages_df = make_df(
        spark, [(page_id, None, "Not found") for page_id in range(2000)], "pages"
    )
    archive = WebArchive(spark, str(tmp_path)).add_pages(pages_df)
    with mock.patch.object(
        archive_module, "RECORDS_PER_SHARD", 50
    ), recording_salted_joins(archive_module) as joins:
        assert archive.records().count() == 2000
    assert max(count_rows_per_task(joins[0])) < 700


def test_archived_pages_match_sql_on_generated_data(spark):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        queries.archived_pages(spark, input_dir), run_sql(sql.ARCHIVED_PAGES, input_dir)
    )


def test_restores_pages_as_of_timestamp(spark, tmp_path):
    later_pages = [
        (3, "http://example.org/3", "edited"),
        (40, "http://example.org/new", "é" * 500),
    ]
    later_pages += [
        (page_id, "http://example.org/twice", f"copy {page_id}") for page_id in (41, 42)
    ]
    archive = WebArchive(spark, f"{tmp_path}/archive")
    for month, pages in enumerate([PAGES, later_pages], 1):
        archive.add_pages(make_df(spark, pages, "pages"), dt.datetime(2025, month, 1))

    def get_latest_per_url(pages):
        normalized = [
            (page_id, url or f"urn:page:{page_id or 'null'}", html or "")
            for page_id, url, html in pages
        ]
        escapes = {ord(char): f"%{ord(char):02X}" for char in "\r\n "}
        return sort_rows(
            {
                url: (page_id, url.translate(escapes), html)
                for page_id, url, html in normalized
            }.values()
        )

    snapshots = {
        dt.datetime(2025, 1, 31, 23, 59): PAGES,
        dt.datetime(2025, 2, 1): PAGES + later_pages,
    }
    for as_of, pages in snapshots.items():
        restored_df = jobs.restore_pages(
            spark, f"{tmp_path}/archive", f"{tmp_path}/{as_of.month}", as_of
        )
        assert collect_sorted_rows(
            restored_df, "page_id", "url", "html"
        ) == get_latest_per_url(pages)
    assert get_pages_as_of(archive, dt.datetime(2024, 1, 1)).isEmpty()


def test_external_captures_resolve_revisits_and_ignore_http_header_fields(
    spark, tmp_path
):
    content_type = "Content-Type: application/http"
    spoofed_http_header = b"HTTP/1.1 200 OK\r\nPage-ID: 7\r\nServer: \xff\r\n\r\n"
    folded_uri_field = "warc-target-uri:\r\n <urn:a> "
    records = [
        make_external_record(
            "response",
            spoofed_http_header + b"\xfe",
            content_type,
            folded_uri_field,
            "WARC-Record-ID: <urn:x:1>",
        ),
        make_external_record(
            "request",
            b"GET /",
            "WARC-Target-URI: urn:a",
            "WARC-Date: 2025-01-01T00:00:00Z",
        ),
        make_external_record(
            "revisit",
            b"",
            "WARC-Target-URI: urn:b",
            "WARC-Refers-To: <urn:x:1>",
            "WARC-Date: soon",
        ),
        make_external_record(
            "revisit",
            b"",
            "WARC-Target-URI: urn:c",
            "WARC-Refers-To: <urn:x:elsewhere>",
        ),
        make_external_record("resource", b"", "WARC-Target-URI: urn:d"),
        make_external_record("resource", b"of no address"),
    ]
    rows = [record[1:] for record in read_records(io.BytesIO(b"".join(records)))]
    archive = WebArchive(spark, str(tmp_path))
    archive.add_records(spark.createDataFrame(rows, "header binary, payload binary"))
    expected_payloads = {
        "urn:a": b"\xfe",
        "urn:b": b"\xfe",
        "urn:c": None,
        "urn:d": b"",
    }
    assert collect_sorted_rows(get_pages_as_of(archive)) == [
        (None, url, None, payload) for url, payload in expected_payloads.items()
    ]
