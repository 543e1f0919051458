"""Attendance metrics and double-booking detection for the scheduling system's calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import to_epoch_microseconds, from_epoch_microseconds
from quaymill.functions.ratios import is_true, rate_where
from quaymill.operators.common.joins import salted_join
from quaymill.operators.common.ordered import RangePartitionedScan
from quaymill.sources.workspace import materialized

BOOKING_KEY = ("slot_id", "booking_id")
ACTIVE_BOOKING_COLUMNS = (*BOOKING_KEY, "resource_id", "start_ts", "end_ts")

# Statuses of bookings with a known final outcome.
TERMINAL_STATUSES = ("attended", "no_show", "cancelled")


def compute_follow_through_rates(calendar_df: DataFrame) -> DataFrame:
    """Compute no-show and cancellation rates among terminal-status bookings, by clinic and bot vs. other channels."""
    status = F.col("status")
    is_terminal = status.isin(*TERMINAL_STATUSES)
    return (
        calendar_df.dropna(subset=["booking_id"])
        .select(
            *BOOKING_KEY,
            "org_id",
            is_true(F.col("channel") == "bot").alias("via_bot"),
            "status"
        )
        .distinct()
        .groupBy("org_id", "via_bot")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_terminal).alias("settled"),
            rate_where(status == "no_show", among=is_terminal).alias("no_show_rate"),
            rate_where(status == "cancelled", among=is_terminal).alias(
                "cancellation_rate"
            ),
        )
    )


def get_active_bookings(calendar_df: DataFrame) -> DataFrame:
    """Return distinct non-cancelled bookings that have a resource and a positive duration."""
    is_active = (F.col("end_ts") > F.col("start_ts")) & ~F.col("status").eqNullSafe(
        "cancelled"
    )
    return (
        calendar_df.dropna(subset=["booking_id", "resource_id"])
        .filter(is_active)
        .select(*ACTIVE_BOOKING_COLUMNS)
        .distinct()
    )


def find_double_bookings(active_df: DataFrame) -> DataFrame:
    """Return every pair of different active bookings that overlap on the same resource. End times are exclusive.

    Two bookings overlap when one starts during the other, so this is a binned range join. Each booking is indexed in
    a time grid whose bin width is between an eighth of its duration and its full duration, and each start time probes
    one bin in every grid in use. Bookings are therefore compared only with those close in time, whether they last
    minutes or months and however busy the resource is.
    """

    def to_time_bin(timestamp_col: str) -> Column:
        return F.call_function(
            "shiftright", to_epoch_microseconds(timestamp_col), F.col("grid")
        )

    duration_us = F.timestamp_diff("MICROSECOND", "start_ts", "end_ts")
    with_grid_df = materialized(
        active_df.withColumn("grid", 3 * F.floor(F.log2(duration_us) / 3).cast("int"))
    )
    booking = F.struct("booking_id", "slot_id", "start_ts", "end_ts")
    intervals_df = with_grid_df.select(
        "resource_id",
        "grid",
        F.explode(F.sequence(to_time_bin("start_ts"), to_time_bin("end_ts"))).alias(
            "cell"
        ),
        booking.alias("held"),
    )
    starts_df = (
        with_grid_df.withColumn(
            "grids", with_grid_df.agg(F.collect_set("grid")).scalar()
        )
        .withColumn("grid", F.explode("grids"))
        .select(
            "resource_id",
            "grid",
            to_time_bin("start_ts").alias("cell"),
            booking.alias("new"),
        )
    )
    new_start = F.col("new.start_ts")
    has_lower_id = F.col("held.booking_id") < F.col("new.booking_id")
    starts_first = (F.col("held.start_ts") < new_start) | (
        (F.col("held.start_ts") == new_start) & has_lower_id
    )
    booking_a = F.least("held", "new")
    booking_b = F.greatest("held", "new")
    return (
        salted_join(intervals_df, starts_df, ["resource_id", "grid", "cell"])
        .filter(
            starts_first
            & (new_start < F.col("held.end_ts"))
            & (F.col("held.booking_id") != F.col("new.booking_id"))
        )
        .select(
            booking_a["booking_id"].alias("booking_a"),
            booking_a["slot_id"].alias("slot_a"),
            booking_b["booking_id"].alias("booking_b"),
            booking_b["slot_id"].alias("slot_b"),
            "resource_id",
            new_start.alias("overlap_start"),
            F.least("held.end_ts", "new.end_ts").alias("overlap_end"),
        )
    )


def count_booking_overlaps(active_df: DataFrame) -> DataFrame:
    """Return ``start_ts``, ``collisions`` and ``first_overlap`` for each active booking that overlaps another.

    Uses a sweep line instead of enumerating pairs, so many bookings on one slot cost no more than a sort. With start
    and end events in time order, a row's overlap count is the number of rows that started before its end, minus those
    that ended before its start. The same count within its own booking is subtracted to exclude self-overlaps.
    ``first_overlap`` is the earliest time, at or after the row's start, when two different bookings are concurrent.
    """
    start_flag = F.col("opens")
    endpoints = [
        F.struct(F.col(ts_col).alias("at"), F.lit(flag).alias("opens"))
        for ts_col, flag in (("start_ts", 1), ("end_ts", 0))
    ]
    events_df = active_df.select(
        *BOOKING_KEY, "resource_id", F.inline(F.array(*endpoints))
    )
    overlap_delta = F.when(start_flag == 1, -F.col("ended")).otherwise(F.col("started"))

    # Starts and ends cancel out within a booking or a resource, so the running totals need no reset between them.
    booking_scan = RangePartitionedScan(
        events_df, "resource_id", "booking_id", "at", "opens", "slot_id"
    )
    booking_scan.add_running_totals(started=start_flag, ended=1 - start_flag)
    concurrency_delta = F.when(
        F.col("started") - F.col("ended") == start_flag, 2 * start_flag - 1
    ).otherwise(0)
    events_df = booking_scan.rows.select(
        *events_df.columns,
        overlap_delta.alias("own_met"),
        concurrency_delta.alias("presence")
    )

    resource_scan = RangePartitionedScan(
        events_df, "resource_id", "at", "opens", *BOOKING_KEY
    )
    resource_scan.add_running_totals(
        started=start_flag, ended=1 - start_flag, present=F.col("presence")
    )
    resource_scan.add_next_value(
        "crowded",
        F.when((start_flag == 1) & (F.col("present") > 1), to_epoch_microseconds("at")),
    )
    return (
        resource_scan.rows.groupBy(*BOOKING_KEY, "resource_id")
        .agg(
            F.min("at").alias("start_ts"),
            F.sum(overlap_delta - F.col("own_met")).alias("collisions"),
            from_epoch_microseconds(
                F.min(F.when(start_flag == 1, F.col("crowded")))
            ).alias("first_overlap"),
        )
        .filter(F.col("collisions") > 0)
    )
