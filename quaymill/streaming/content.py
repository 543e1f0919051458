"""Streaming job that publishes posts from topic sheet rows."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.operators.content import publishing
from quaymill.operators.content.publishing import (
    PostPublisher,
    PostWriter,
    placeholder_writer,
    table_host,
)
from quaymill.plans.content.jobs import Publisher
from quaymill.plans.content.queries import RUN_DATE
from quaymill.sources.readers import stream_table
from quaymill.sources.tables import Table, build_range_filter
from quaymill.sources.workspace import create_scratch_folder
from quaymill.streaming.runner import run_foreach_batch, upsert_rows

ROWS_PER_PARTITION = 2**20


def _upsert_sheet_rows(table: Table, rows: DataFrame) -> None:
    """Upsert sheet rows into a table partitioned by ``row_index`` range."""
    updates_df = rows.withColumn(
        "section", F.expr(f"row_index DIV {ROWS_PER_PARTITION}")
    )
    upsert_rows(
        Table(table.spark, table.path, partition_by="section"),
        updates_df,
        ["row_index"],
    )


def publish_batch(rows: DataFrame, publisher: Publisher, run_date: dt.date) -> None:
    """Publish a micro-batch's pending topics and upsert the results into the stored sheet and the error log."""
    range_filter = build_range_filter(rows, "row_index")
    rows = publisher.with_earlier_links(rows.distinct(), range_filter)
    outcomes_df = publisher.publish_documents(
        publishing.get_pending_topics(rows), range_filter
    )
    linked_df = publishing.write_back_links(rows, outcomes_df, run_date).drop("changed")
    run_concurrently(
        rows.sparkSession,
        lambda: _upsert_sheet_rows(publisher.sheet, linked_df),
        lambda: _upsert_sheet_rows(
            publisher.errors, publishing.build_error_log(outcomes_df)
        ),
    )


def publish_arriving_topics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: dt.date,
    writer: PostWriter = placeholder_writer,
    host: PostPublisher = table_host,
    writer_tasks: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Publish a post per pending topic as sheet files arrive, maintaining ``documents``, ``sheet`` and ``errors``."""
    stream = stream_table(spark, input_dir, "topics", files_per_batch)
    publisher = Publisher(spark, output_dir, writer, host, writer_tasks)
    run_foreach_batch(
        stream,
        partial(publish_batch, publisher=publisher, run_date=run_date),
        output_dir,
    )


def content_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available topics and return the stored documents."""
    output_dir = create_scratch_folder(spark, "topics")
    publish_arriving_topics(spark, data_dir, output_dir, RUN_DATE)
    return Publisher(spark, output_dir).documents.read().drop("doc_id", "run")
