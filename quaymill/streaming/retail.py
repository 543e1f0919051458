"""Streaming jobs for sales and disaster alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions.dates import month_start, get_month_starts
from quaymill.operators.retail.alerts import build_store_notifications
from quaymill.operators.retail.features import LABEL_COLUMN, build_surge_labels
from quaymill.operators.retail.incremental import (
    StaleDays,
    series_spans,
    stale_stretches,
)
from quaymill.plans.retail.jobs import merge_sales
from quaymill.sources.readers import read_table, stream_table
from quaymill.sources.tables import Table
from quaymill.sources.workspace import create_scratch_folder
from quaymill.streaming.runner import run_available_now, run_foreach_batch


def update_surges(sales: DataFrame, output_dir: str) -> None:
    """Merge a micro-batch of sales, then insert, update or delete surges on the dates it can affect."""
    spark = sales.sparkSession
    spans_table = Table(spark, f"{output_dir}/series_spans")
    surges_table = Table(spark, f"{output_dir}/surges", partition_by="month_start")
    old_spans = spans_table.read_or_empty(series_spans(sales))
    new_spans = series_spans(sales, old_spans)
    sales_history, stale_days = run_concurrently(
        spark,
        lambda: merge_sales(sales, f"{output_dir}/current_sales"),
        lambda: StaleDays(stale_stretches(old_spans, sales), new_spans),
    )
    labels_df = stale_days.only(
        build_surge_labels(stale_days.sales_needed(sales_history))
    )
    surges_df = (
        labels_df.filter(F.col(LABEL_COLUMN) == 1)
        .drop(LABEL_COLUMN)
        .withColumn("month_start", month_start("date"))
    )
    months = get_month_starts(stale_days.dates)
    surges_table.replace_partitions(
        surges_df.unionByName(
            stale_days.without(surges_table.read_or_empty(surges_df, months))
        ),
        months,
    )
    # Write the spans last: a retry after a failure must still treat the dates this batch added to a series as new.
    spans_table.replace(new_spans)


def track_surges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain the ``surges`` table as sales files, late rows and corrections arrive."""
    stream = stream_table(spark, input_dir, "daily_sales", files_per_batch)
    run_foreach_batch(stream, partial(update_surges, output_dir=output_dir), output_dir)


def notify_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Append one row to the ``notifications`` Parquet directory for each new event and store within 500 km of it."""
    events = stream_table(spark, input_dir, "disasters", files_per_batch)
    notifications = build_store_notifications(
        read_table(spark, input_dir, "stores"), events
    )
    run_available_now(
        notifications.writeStream.format("parquet").option(
            "path", f"{output_dir}/notifications"
        ),
        output_dir,
    )


def surge_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available sales and return the confirmed surges."""
    output_dir = create_scratch_folder(spark, "surges")
    track_surges(spark, data_dir, output_dir)
    return Table(spark, f"{output_dir}/surges").read().drop("month_start")


def store_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available alerts and return the store notifications."""
    output_dir = create_scratch_folder(spark, "alerts")
    notify_stores(spark, data_dir, output_dir)
    return spark.read.parquet(f"{output_dir}/notifications")
