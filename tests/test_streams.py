"""Test streaming jobs with out-of-order and duplicate rows across micro-batches, and with mid-batch restarts."""

import datetime as dt
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from quaymill.plans.content.sql import ERROR_LEDGER, PUBLISHED_SHEET
from quaymill.plans.faq.jobs import build_index
from quaymill.plans.faq.sql import ANSWERS
from quaymill.sources.tables import Table
from quaymill.streaming import activity, clinic, content, faq, retail, sql
from tests.rows import (
    timestamp_at,
    make_chat,
    day,
    make_sale,
    make_sales_series,
    make_turn,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    stopping_before_commit_of,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture
def replay(tables, tmp_path):
    def replay_table(job, table_name, stop_before=None):
        rows = pq.read_table(f"{tables}/{table_name}.parquet").to_pylist()
        random.Random(1).shuffle(rows)
        run_job = partial(
            job,
            input_dir=str(tmp_path / "in"),
            output_dir=str(tmp_path),
            files_per_batch=1,
        )
        write_inputs(tmp_path / "in", **{table_name: rows[0::3]})
        run_job()
        write_inputs(tmp_path / "in", **{table_name: rows[1::3]})
        write_inputs(tmp_path / "in", **{table_name: rows[2::3] + rows[:20]})
        if stop_before:
            with stopping_before_commit_of(stop_before):
                run_job()
        run_job()

    return replay_table


@pytest.fixture
def assert_stored(spark, tables, tmp_path):
    def assert_table_matches_query(table_name, query):
        expected = run_sql(query, tables)
        assert_same_rows(
            Table(spark, f"{tmp_path}/{table_name}")
            .read()
            .select(*expected.column_names),
            expected,
        )

    return assert_table_matches_query


def test_surges_match_reference_sql(spark, replay, assert_stored):
    replay(partial(retail.track_surges, spark), "daily_sales", stop_before="surges")
    assert_stored("surges", sql.CONFIRMED_SURGES)


def test_correction_retracts_surge_and_later_sale_confirms_pending_surge(
    spark, tmp_path
):
    def ingest_and_get_surge_dates(rows):
        retail.track_surges(
            spark, write_inputs(tmp_path / "in", daily_sales=rows), str(tmp_path)
        )
        return [
            date
            for (date,) in collect_sorted_rows(
                Table(spark, f"{tmp_path}/surges").read(), "date"
            )
        ]

    units = [{25: 100, 99: 500}.get(offset, 10) for offset in range(100)]
    assert ingest_and_get_surge_dates(make_sales_series(units)) == [
        day(offset) for offset in [*range(18, 25), 92]
    ]
    assert ingest_and_get_surge_dates(
        [make_sale(25, 10, late=90), make_sale(150, 0)]
    ) == [day(offset) for offset in range(92, 99)]


def test_store_notifications_match_reference_sql(spark, tables, tmp_path, replay):
    write_inputs(
        tmp_path / "in", stores=pq.read_table(f"{tables}/stores.parquet").to_pylist()
    )
    replay(partial(retail.notify_stores, spark), "disasters")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/notifications"),
        run_sql(sql.STORE_NOTIFICATIONS, tables),
    )


def test_published_topics_match_reference_sql(spark, replay, assert_stored):
    job = partial(content.publish_arriving_topics, spark, run_date=dt.date(2025, 7, 20))
    replay(job, "topics", stop_before="sheet")
    assert_stored("documents", sql.STORED_DOCUMENTS)
    assert_stored(
        "sheet", f"SELECT row_index, updated_date, blog_link FROM ({PUBLISHED_SHEET})"
    )
    assert_stored("errors", ERROR_LEDGER)


def test_faq_answers_match_reference_sql(
    spark, tables, tmp_path, replay, assert_stored
):
    build_index(spark, tables, f"{tmp_path}/index")
    job = partial(faq.answer_arriving_questions, spark, index_dir=f"{tmp_path}/index")
    replay(job, "faq_questions", stop_before="daily_counts")
    assert_stored("answers", ANSWERS)
    assert_stored("daily_counts", sql.DAILY_ANSWER_COUNTS)


def test_chat_metrics_match_reference_sql(spark, replay, assert_stored):
    replay(
        partial(clinic.monitor_chatbot, spark),
        "chat_sessions",
        stop_before="daily_metrics",
    )
    assert_stored("daily_metrics", sql.DAILY_CHAT_METRICS)


def test_calendar_collisions_match_reference_sql(spark, replay, assert_stored):
    replay(
        partial(clinic.watch_calendar, spark),
        "clinic_calendar",
        stop_before="collisions",
    )
    assert_stored("collisions", sql.COLLISION_COUNTS)


def test_sessions_match_reference_sql(spark, replay, assert_stored):
    replay(
        partial(activity.track_activity, spark), "chat_sessions", stop_before="sessions"
    )
    assert_stored("sessions", sql.ACTIVE_SESSIONS)


def make_conversation_turns(conv_id, seconds_by_position):
    """Build a synthetic chat row with the given turns: patient at even positions, staff at odd positions."""
    turns = [None] * (max(seconds_by_position) + 1)
    for position, seconds in seconds_by_position.items():
        turns[position] = make_turn(
            "made up", timestamp_at(seconds=seconds), ("user", "staff")[position % 2]
        )
    return make_chat(conv_id, turns=turns)


def test_sessions_split_only_on_gaps_over_five_minutes_and_merge_on_late_turn(
    spark, tmp_path
):
    def ingest_and_get_sessions(*rows):
        activity.track_activity(
            spark, write_inputs(tmp_path / "in", chat_sessions=rows), str(tmp_path)
        )
        return collect_sorted_rows(
            Table(spark, f"{tmp_path}/sessions").read(),
            "session_start",
            "turn_count",
            "staff_joined",
        )

    split_sessions = [
        (timestamp_at(seconds=0), 2, True),
        (timestamp_at(seconds=600.000001), 1, False),
    ]
    assert (
        ingest_and_get_sessions(
            make_conversation_turns(1, {0: 0, 1: 300}),
            make_conversation_turns(1, {1: 300, 4: 600.000001}),
        )
        == split_sessions
    )
    assert ingest_and_get_sessions(make_conversation_turns(1, {0: 0, 2: 400})) == [
        (timestamp_at(seconds=0), 4, True)
    ]


def test_sessions_are_emitted_once_across_restarts_and_late_turns_are_counted(
    spark, tmp_path
):
    def run_job(*rows):
        input_dir = write_inputs(tmp_path / "in", chat_sessions=rows)
        late_counts_df = activity.announce_sessions(
            spark, input_dir, str(tmp_path), lateness="10 minutes"
        )
        closed_sessions = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/closed_sessions"),
            "conv_id",
            "session_end",
            "turn_count",
        )
        return closed_sessions, sum(row.late_turns for row in late_counts_df.collect())

    assert run_job(make_conversation_turns(1, {0: 0, 2: 500})) == ([], 0)
    merged_session = (1, timestamp_at(seconds=500), 3)
    assert run_job(
        make_conversation_turns(1, {0: 0, 1: 250}),
        make_conversation_turns(2, {0: 5000}),
    ) == ([merged_session], 0)
    assert run_job(
        make_conversation_turns(1, {3: 510, 4: 520}),
        make_conversation_turns(3, {0: 9000}),
    ) == ([merged_session, (2, timestamp_at(seconds=5000), 1)], 2)
