"""Offer open slots to patients whose conversation ended without a booking.

Overlap detection and nearest-slot search both use running totals over the calendar (a sweep line). Regardless of clinic
size, each request is joined to only a few slots, and slots are never joined to the bookings they overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymill.operators.clinic.bookings import get_active_bookings
from quaymill.operators.clinic.conversations import filter_patient_sessions
from quaymill.operators.common.ordered import RangePartitionedScan, top_k

UNBOOKED_OUTCOMES = ("abandoned", "handed_off")
RESOURCE_INTERVAL_COLUMNS = ("resource_id", "start_ts", "end_ts")


def find_open_slots(calendar: DataFrame) -> DataFrame:
    """Return ``org_id``, ``slot_id`` and ``slot_start`` for each unbooked slot that overlaps no active booking."""
    booked_slot_ids = calendar.filter(
        F.isnotnull("booking_id") & ~F.col("status").eqNullSafe("cancelled")
    ).select("slot_id")
    valid_intervals = calendar.dropna(subset=["resource_id"]).filter(
        F.col("end_ts") > F.col("start_ts")
    )
    unbooked_slots = (
        valid_intervals.join(booked_slot_ids.distinct(), "slot_id", "left_anti")
        .select("org_id", "slot_id", *RESOURCE_INTERVAL_COLUMNS)
        .distinct()
    )
    booked_intervals = (
        get_active_bookings(calendar).select(*RESOURCE_INTERVAL_COLUMNS).distinct()
    )

    # Overlap count = bookings that start before the interval ends - bookings that end at or before its start.
    is_start = F.col("opens")
    is_booking = F.isnull("slot_id").cast("int")
    endpoints = [
        F.struct(F.col(ts_col).alias("at"), F.lit(flag).alias("opens"))
        for ts_col, flag in (("start_ts", 1), ("end_ts", 0))
    ]
    events = unbooked_slots.unionByName(
        booked_intervals, allowMissingColumns=True
    ).select("*", F.inline(F.array(*endpoints)))
    scan = RangePartitionedScan(
        events, "resource_id", "at", "opens", "org_id", "slot_id", "start_ts", "end_ts"
    )
    scan.add_running_totals(
        started=is_booking * is_start, ended=is_booking * (1 - is_start)
    )
    return (
        scan.rows.dropna(subset=["slot_id"])
        .groupBy(*unbooked_slots.columns)
        .agg(
            F.sum(
                F.when(is_start == 1, -F.col("ended")).otherwise(F.col("started"))
            ).alias("overlaps")
        )
        .filter(F.col("overlaps") == 0)
        .select("org_id", "slot_id", F.col("start_ts").alias("slot_start"))
        .distinct()
    )


def offer_slots(sessions: DataFrame, slots: DataFrame, k: int = 3) -> DataFrame:
    """For each unbooked request, return the ``k`` slots from ``find_open_slots`` nearest to the requested time.

    A slot is offered at its first start time after the conversation began. Ties are broken by earlier start, then by
    lower ``slot_id``. A request with no available slot gets a single row with an ``offer_rank`` of 0.
    """
    requests = (
        filter_patient_sessions(sessions)
        .filter(F.col("outcome").isin(*UNBOOKED_OUTCOMES) & F.isnotnull("requested_ts"))
        .select("conv_id", "org_id", "started_at", "requested_ts")
        .distinct()
    )
    # Slots that differ only by id are offered in id order, so only the first k are needed.
    prev_start = F.lag("slot_start").over(
        Window.partitionBy("org_id", "slot_id").orderBy("slot_start")
    )
    slots = top_k(
        slots.withColumn("before", prev_start),
        ["org_id", "slot_start", "before"],
        ["slot_id"],
        k,
        "place",
    )

    # Index the distinct times at which a slot first starts. The nearest offers are within k steps of a request.
    timeline = slots.withColumn("at", F.col("slot_start")).unionByName(
        requests.withColumn("at", F.greatest("started_at", "requested_ts")),
        allowMissingColumns=True,
    )
    scan = RangePartitionedScan(
        timeline, "org_id", "at", "conv_id", "before", "slot_id"
    )
    scan.add_running_totals(
        step=F.when(F.isnull("before") & (F.col("place") == 1), 1).otherwise(0)
    )
    request_steps = scan.rows.dropna(subset=["conv_id"])
    request_steps = request_steps.select(
        *requests.columns,
        F.explode(F.sequence(F.col("step") - k, F.col("step") + k)).alias("step")
    )
    slot_steps = scan.rows.dropna(subset=["slot_id"]).select(*slots.columns, "step")

    started_at = F.col("started_at")
    is_next_start = (F.col("slot_start") > started_at) & (
        F.isnull("before") | (F.col("before") <= started_at)
    )
    candidates = request_steps.join(slot_steps, ["org_id", "step"]).filter(
        is_next_start
    )
    distance = F.abs(F.timestamp_diff("MICROSECOND", "requested_ts", "slot_start"))
    offers = top_k(
        candidates, ["conv_id"], [distance, "slot_start", "slot_id"], k, "offer_rank"
    )
    return (
        requests.join(
            offers.select("conv_id", "offer_rank", "slot_id", "slot_start"),
            "conv_id",
            "left",
        )
        .fillna({"offer_rank": 0})
        .select("conv_id", "offer_rank", "org_id", "slot_id", "slot_start")
    )
