"""Tests for the intent guard and the bot's effect on follow-through. All turns and bookings are synthetic."""

import random

import numpy as np
import pytest

from quaymill.operators.clinic.effects import estimate_follow_through_effect
from quaymill.plans.clinic import jobs, queries, sql
from tests.rows import timestamp_at, make_chat, day, make_glossary, make_slot, make_turn
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)

SYMPTOMS = ["chest pain", "swelling", "fever", "bleeding", "Fußschmerz"]


def test_saved_intent_guard_generalises_beyond_clinic_glossaries(spark, tmp_path):
    rng = random.Random(1)

    def make_conversation(conv_id):
        clinical_text = rng.choice(
            ["should I worry about {}?", "I have had {} since Monday"]
        ).format(rng.choice(SYMPTOMS))
        non_clinical_texts = [
            f"is room {rng.randrange(500)} open on Monday?",
            "I have a question about parking",
            "yes",
            None,
        ]
        turns = [make_turn(text) for text in [clinical_text, *non_clinical_texts]] + [
            make_turn("fever", role="bot")
        ]
        return make_chat(conv_id, conv_id % 3, turns=turns) | {
            "started_at": timestamp_at(days=conv_id / 100)
        }

    glossaries = [
        make_glossary(
            org,
            *[("clinical", term, None) for term in SYMPTOMS if term != SYMPTOMS[org]],
        )
        for org in range(3)
    ]
    chats = [make_conversation(conv_id) for conv_id in range(400)]
    work_dir = write_inputs(
        tmp_path, chat_sessions=chats + chats[:9], glossary=sum(glossaries, [])
    )
    scored_pdf = jobs.train_intent_guard(
        spark, work_dir, work_dir, hold_out_from=day(3)
    ).toPandas()
    assert (
        len(scored_pdf) == 5 * 400
        and (scored_pdf.held_out == (scored_pdf.conv_id >= 300)).all()
    )
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        holdout_pdf.flagged == (holdout_pdf.turn_no == 1)
    ).all() and 0 < holdout_pdf.listed.sum() < holdout_pdf.flagged.sum()

    unseen_texts = [
        "Should I worry about vertigo?",
        "I have had sweling since Monday",
        "FUSSSCHMERZ",
        "is it open?",
        None,
    ]
    logs_dir = write_inputs(
        tmp_path / "new",
        chat_sessions=[
            make_chat(1, 9, turns=[make_turn(text) for text in unseen_texts])
        ]
        * 2,
    )
    assert collect_sorted_rows(
        jobs.guard_turns(spark, logs_dir, f"{work_dir}/guard", logs_dir), "turn_no"
    ) == [(1,), (2,), (3,)]


def test_follow_through_effect_matches_sql(spark, tables):
    estimate_df = queries.bot_follow_through_effect(spark, tables).drop(
        "ci_low", "ci_high"
    )
    assert_same_rows(estimate_df, run_sql(sql.FOLLOW_THROUGH_EFFECT, tables))


def test_confidence_interval_covers_true_effect_and_matches_bootstrap(
    spark, many_partitions
):
    def compute_effect(indices):
        cells = 2 * clinic_ids[indices] + is_bot[indices]
        sizes, no_show_counts = (
            np.bincount(cells, weights).reshape(-1, 2)
            for weights in (None, is_no_show[indices])
        )
        return np.average(
            np.diff(no_show_counts / sizes).ravel(),
            weights=sizes.prod(axis=1) / sizes.sum(axis=1),
        )

    # Clinic is a confounder: the bot adds 0.1 to the no-show rate, but is used most where the baseline rate is lowest.
    rng = np.random.default_rng(4)
    clinic_ids = rng.integers(8, size=4000)
    is_bot = rng.random(4000) < 0.9 - 0.11 * clinic_ids
    is_no_show = rng.random(4000) < 0.02 + 0.08 * clinic_ids + 0.1 * is_bot
    rows = [
        make_slot(
            i,
            i,
            0,
            10,
            channel=(None, "bot")[bot],
            status=("attended", "no_show")[missed],
        )
        | {"org_id": org}
        for i, (org, bot, missed) in enumerate(
            zip(clinic_ids.tolist(), is_bot.tolist(), is_no_show.tolist())
        )
    ]
    cancelled, no_show = estimates = collect_sorted_rows(
        estimate_follow_through_effect(create_input_df(spark, "clinic_calendar", rows))
    )
    ci_low, ci_high = np.quantile(
        [compute_effect(rng.integers(4000, size=4000)) for _ in range(3000)],
        [0.025, 0.975],
    )
    assert (
        is_no_show[is_bot].mean() < is_no_show[~is_bot].mean()
        and no_show[5] < 0.1 < no_show[6]
    )
    assert no_show[5:] == pytest.approx(
        (ci_low, ci_high), abs=0.08 * (ci_high - ci_low)
    ) and cancelled[4:] == (0, 0, 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (
        collect_sorted_rows(
            estimate_follow_through_effect(
                create_input_df(spark, "clinic_calendar", rows[::-1] + rows[:50])
            )
        )
        == estimates
    )


def test_effect_is_null_without_both_bot_and_non_bot_bookings(spark):
    calendar_df = create_input_df(
        spark,
        "clinic_calendar",
        [make_slot(1, 1, 0, 10, channel="bot", status="no_show")],
    )
    null_estimate = (0, 0, 0, None, None, None)
    assert collect_sorted_rows(estimate_follow_through_effect(calendar_df)) == [
        ("cancelled", *null_estimate),
        ("no_show", *null_estimate),
    ]
