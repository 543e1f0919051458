"""Streaming sessionization of conversation turns. An input row may hold any subset of the turns, with the rest null.

Two approaches are provided. ``track_activity`` persists turns in a table, so late data is never dropped and the
sessions always match a batch run. ``announce_sessions`` keeps only open sessions, in state that is evicted by a
watermark; it emits each session once, when it closes, and counts the turns dropped as late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymill.operators.clinic.activity import (
    SESSION_COLUMNS,
    SESSION_GAP_SECONDS,
    active_sessions,
    explode_timed_turns,
)
from quaymill.sources.readers import stream_table
from quaymill.sources.tables import Table
from quaymill.sources.workspace import materialized, create_scratch_folder
from quaymill.streaming.runner import (
    DailyRecordStore,
    run_foreach_batch,
    run_and_count_late_rows,
)


def update_sessions(turns: DataFrame, output_dir: str, silence_seconds: int) -> None:
    """Store a micro-batch's new turns and recompute sessions for the dates on which their conversations started."""
    record_store = DailyRecordStore(
        turns.sparkSession,
        f"{output_dir}/turns",
        f"{output_dir}/sessions",
        "turn",
        "started_on",
    )
    record_store.add(
        materialized(turns.dropDuplicates(["turn"])),
        partial(active_sessions, silence_seconds=silence_seconds),
    )


def track_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    silence_seconds: int = SESSION_GAP_SECONDS,
    files_per_batch: int | None = None,
) -> None:
    """Maintain the ``sessions`` table as turns arrive. A late turn can extend a stored session or merge two."""
    turns = explode_timed_turns(
        stream_table(spark, input_dir, "chat_sessions", files_per_batch)
    )
    run_foreach_batch(
        turns,
        partial(
            update_sessions, output_dir=output_dir, silence_seconds=silence_seconds
        ),
        output_dir,
    )


def announce_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lateness: str = "1 hour",
    silence_seconds: int = SESSION_GAP_SECONDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each session to ``closed_sessions`` once it closes, and return the late turn count per micro-batch."""
    turns = explode_timed_turns(
        stream_table(spark, input_dir, "chat_sessions", files_per_batch)
    )
    deduplicated_turns = turns.withWatermark("instant", lateness).dropDuplicates(
        ["turn", "instant"]
    )
    writer = active_sessions(deduplicated_turns, silence_seconds).writeStream.format(
        "parquet"
    )
    late_counts = run_and_count_late_rows(
        writer.option("path", f"{output_dir}/closed_sessions"), output_dir
    )
    late_counts_df = spark.createDataFrame(
        list(late_counts.items()), "batch_id long, late_turns long"
    ).coalesce(1)
    return Table(spark, f"{output_dir}/late_turns").append(late_counts_df).read()


def chat_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available turns and return the active sessions of every conversation."""
    output_dir = create_scratch_folder(spark, "activity")
    track_activity(spark, data_dir, output_dir)
    return Table(spark, f"{output_dir}/sessions").read().select(*SESSION_COLUMNS)
