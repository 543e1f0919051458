import datetime as dt
import random

import pytest

from quaymill.operators.clinic import audits, bookings, conversations
from quaymill.plans.clinic import jobs, queries, sql
from quaymill.sources.readers import read_table
from quaymill.streaming.sql import COLLISION_COUNTS
from tests.rows import timestamp_at, make_chat, make_slot, make_turn
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)

# All chat turns in this module are synthetic.


def test_relative_dates_resolve_in_patient_timezone(spark):
    sunday_night_utc = dt.datetime(2025, 3, 30, 23, 30)
    cases = [
        ("UTC", "today", "2025-03-30"),
        ("Europe/London", "Today!", "2025-03-31"),
        ("Europe/London", "next Monday or tomorrow", "2025-04-07"),
        ("America/Los_Angeles", "next monday", "2025-03-31"),
        ("EST", "tomorrow", "2025-03-31"),
        *[
            (zone, "today", "None")
            for zone in ("PST", "UTC+2", "europe/london", "", None)
        ],
    ]
    rows = [
        make_chat(n, tz=zone, turns=[make_turn(text, sunday_night_utc)])
        for n, (zone, text, _) in enumerate(cases)
    ]
    resolved = (
        audits.resolve_relative_dates(create_input_df(spark, "chat_sessions", rows))
        .orderBy("conv_id")
        .collect()
    )
    assert [str(row.resolved_date) for row in resolved] == [
        date for _, _, date in cases
    ]


def test_booking_effort_percentiles_are_within_one_percent_rank_error(spark):
    durations = random.Random(6).sample(range(1, 5001), 5000)
    rows = [
        make_chat(
            n,
            outcome="confirmed",
            turns=[make_turn("hi"), make_turn("ok", timestamp_at(seconds=n))],
        )
        for n in durations
    ]
    null_ts_chat = make_chat(0, outcome="confirmed", turns=[make_turn("hi", None)])
    estimate_df = conversations.estimate_booking_effort(
        create_input_df(spark, "chat_sessions", [*rows, *rows[:9], null_ts_chat])
    )
    assert collect_sorted_rows(estimate_df) == [
        (1, 5000, pytest.approx(2500, abs=50), pytest.approx(4500, abs=50), 2.0)
    ]


def test_scorecard_rerun_overwrites_only_input_months(spark, tmp_path):
    january = make_chat(1, outcome="confirmed")
    february = make_chat(2, started_at=timestamp_at(days=40))
    jobs.write_scorecard(
        spark,
        write_inputs(tmp_path / "a", chat_sessions=[january, february]),
        str(tmp_path),
    )
    late_chat = make_chat(3, started_at=timestamp_at(days=41), outcome="cancelled")
    scorecard_df = jobs.write_scorecard(
        spark,
        write_inputs(tmp_path / "b", chat_sessions=[february, late_chat]),
        str(tmp_path),
    )
    assert collect_sorted_rows(scorecard_df, "conversations", "success_rate") == [
        (1, 1),
        (2, 0.5),
    ]


def test_booking_overlaps_match_sql_on_dense_calendar(spark, tmp_path, many_partitions):
    rng, rows = random.Random(9), []
    for i in range(600):
        start = rng.randrange(-300, 3000) * 10
        duration = rng.choice([0.001, 10, 10, 20, 30, 30, 200]) if i % 100 else 5000
        rows.append(
            make_slot(
                i,
                rng.randrange(12),
                start,
                start + duration,
                resource_id=rng.choice([1, 1, 2]),
            )
        )
    same_slot_rows = [make_slot(1000, 100 + i, 50, 70) for i in range(300)]
    input_dir = write_inputs(
        tmp_path, clinic_calendar=rows + same_slot_rows + rows[:50]
    )
    active_df = bookings.get_active_bookings(
        read_table(spark, input_dir, "clinic_calendar")
    )
    assert_same_rows(
        bookings.find_double_bookings(active_df),
        run_sql(sql.DOUBLE_BOOKINGS, input_dir),
    )
    assert_same_rows(
        bookings.count_booking_overlaps(active_df).drop("start_ts"),
        run_sql(COLLISION_COUNTS, input_dir),
    )


def test_slot_offers_match_sql_with_ties_and_rescheduled_slots(
    spark, tmp_path, many_partitions
):
    rng = random.Random(9)

    def make_random_slot(i):
        start = 10 * rng.randrange(40)
        status = rng.choice(["cancelled"] * 9 + [None])
        end = start + rng.choice([0, 10, 10, 25])
        return make_slot(
            rng.randrange(250),
            i,
            start,
            end,
            rng.randrange(6),
            status=status,
            org_id=i % 2,
        )

    def make_random_request(i):
        started_at, requested_ts = (
            timestamp_at(minutes=5 * rng.randrange(90)) for _ in range(2)
        )
        return make_chat(
            i,
            i % 3,
            outcome="handed_off",
            started_at=started_at,
            requested_ts=requested_ts,
        )

    input_dir = write_inputs(
        tmp_path,
        clinic_calendar=map(make_random_slot, range(600)),
        chat_sessions=map(make_random_request, range(400)),
    )
    assert_same_rows(
        queries.open_slot_offers(spark, input_dir), run_sql(sql.SLOT_OFFERS, input_dir)
    )
