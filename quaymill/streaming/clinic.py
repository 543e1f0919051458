"""Streaming jobs for completed conversations and clinic calendar rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.dates import month_start, utc_literal
from quaymill.operators.clinic.bookings import (
    BOOKING_KEY,
    count_booking_overlaps,
    get_active_bookings,
)
from quaymill.operators.clinic.conversations import (
    get_conversation_outcomes,
    daily_metrics,
)
from quaymill.sources.readers import stream_table
from quaymill.sources.tables import Table
from quaymill.sources.workspace import checkpoint_reliably, create_scratch_folder
from quaymill.streaming.runner import DailyRecordStore, run_foreach_batch, upsert_rows


def update_metrics(sessions: DataFrame, output_dir: str) -> None:
    """Store a micro-batch's new conversations and recompute the daily metrics for their start dates."""
    spark = sessions.sparkSession
    record_store = DailyRecordStore(
        spark,
        f"{output_dir}/outcomes",
        f"{output_dir}/daily_metrics",
        "conv_id",
        "started_on",
    )
    record_store.add(get_conversation_outcomes(sessions), daily_metrics)


def update_collisions(calendar: DataFrame, output_dir: str) -> None:
    """Store a micro-batch's new bookings and recompute collision counts for every booking they may overlap."""
    spark = calendar.sparkSession
    bookings_table = Table(spark, f"{output_dir}/bookings")
    incoming_df = checkpoint_reliably(get_active_bookings(calendar))
    if bookings_table.exists():
        bookings_table.append(
            incoming_df.join(
                _filter_overlapping_bookings(bookings_table.read(), incoming_df),
                list(BOOKING_KEY),
                "left_anti",
            )
        )
        affected_df = checkpoint_reliably(
            _filter_overlapping_bookings(bookings_table.read(), incoming_df)
        )
        counts_df = count_booking_overlaps(
            _filter_overlapping_bookings(bookings_table.read(), affected_df)
        ).join(affected_df, list(BOOKING_KEY), "left_semi")
    else:
        counts_df = count_booking_overlaps(bookings_table.append(incoming_df).read())
    collisions_table = Table(
        spark, f"{output_dir}/collisions", partition_by="month_start"
    )
    upsert_rows(
        collisions_table,
        checkpoint_reliably(
            counts_df.withColumn("month_start", month_start("start_ts"))
        ),
        BOOKING_KEY,
    )


def _filter_overlapping_bookings(
    bookings: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return bookings that overlap the range from earliest start to latest end of ``reference_df``, per resource."""
    bounds = [F.min("start_ts").alias("opens"), F.max("end_ts").alias("closes")]
    # Push the global bounds down to the scan as literals so it can skip files outside the time range.
    min_start, max_end = map(utc_literal, reference_df.agg(*bounds).first())
    return (
        bookings.filter((F.col("end_ts") > min_start) & (F.col("start_ts") < max_end))
        .join(reference_df.groupBy("resource_id").agg(*bounds), "resource_id")
        .filter(
            (F.col("end_ts") > F.col("opens")) & (F.col("start_ts") < F.col("closes"))
        )
        .select(*bookings.columns)
    )


def monitor_chatbot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain ``daily_metrics`` per bot release as conversation logs arrive."""
    # Spark cannot prune columns through foreachBatch, so drop the large ones here to avoid scanning them.
    stream = stream_table(spark, input_dir, "chat_sessions", files_per_batch).drop(
        "turns", "claims"
    )
    run_foreach_batch(
        stream, partial(update_metrics, output_dir=output_dir), output_dir
    )


def watch_calendar(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain the ``collisions`` table as calendar rows arrive, however far apart overlapping bookings are received."""
    stream = stream_table(spark, input_dir, "clinic_calendar", files_per_batch)
    run_foreach_batch(
        stream, partial(update_collisions, output_dir=output_dir), output_dir
    )


def chatbot_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available conversations and return the chatbot's daily metrics."""
    output_dir = create_scratch_folder(spark, "metrics")
    monitor_chatbot(spark, data_dir, output_dir)
    return Table(spark, f"{output_dir}/daily_metrics").read().drop("month_start")


def double_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available calendar rows and return the overlapping bookings."""
    output_dir = create_scratch_folder(spark, "collisions")
    watch_calendar(spark, data_dir, output_dir)
    return (
        Table(spark, f"{output_dir}/collisions").read().drop("start_ts", "month_start")
    )
