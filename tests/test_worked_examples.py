"""Edge-case tests that run queries on small synthetic datasets and check hand-computed results."""

import pytest
from pytest import approx

from quaymill.operators.clinic import audits
from quaymill.operators.content import quality
from quaymill.operators.faq import retrieval
from quaymill.plans.clinic import queries as clinic
from quaymill.plans.faq import queries as faq
from quaymill.plans.retail import queries as retail
from tests.rows import (
    timestamp_at,
    make_chat,
    day,
    make_event,
    make_faq_html,
    make_glossary,
    page,
    make_question,
    make_sale,
    make_sales_series,
    make_sku,
    make_slot,
    make_stock,
    make_store,
    make_turn,
)
from tests.support import create_input_df, collect_sorted_rows, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_inputs(tmp_path, **tables))
    )


def test_revenue_reconciliation_allows_half_cent_tolerance(run):
    sales = [
        make_sale(0, 2, price=1.5, revenue=9.0),
        make_sale(0, 2, price=1.5, revenue=3.004, late=1),
        make_sale(1, -1, price=2.0, revenue=-2.006),
        make_sale(30, None, price=2.0, revenue=4.0),
        make_sale(31, 1),
    ]
    expected = [
        (1, day(0), 3, 2, 1.0, approx(0.998), 1),
        (1, day(31), 1, 0, 0.0, 0.0, 0),
    ]
    assert run(retail.revenue_reconciliation, daily_sales=sales) == expected


def test_stockout_requires_fewer_than_five_units(run):
    inventory = [
        make_stock(0, 5, stockouts=1),
        make_stock(1, 4, stockouts=1),
        make_stock(2, -1),
        make_stock(3, None, stockouts=1),
    ]
    inventory += [
        make_stock(4, 0),
        make_stock(4, 9, late=1, stockouts=0),
        make_stock(0, None, sku_id=2),
    ]
    assert run(retail.stockout_days, inventory=inventory) == [
        (1, 1, 4, 2, 0.5, 1),
        (1, 2, 0, 0, None, 0),
    ]


def test_demand_lift_uses_baseline_at_event_start(run):
    # 3.59 degrees is 399.2 km and 3.6 degrees is 400.3 km. The second event starts one day before a baseline is available.
    stores = [make_store(1, 0.0, 3.59), make_store(2, 0.0, 3.6)]
    units = [10] * 14 + [30, None, 50, 99]
    sales = (
        make_sales_series(units)
        + make_sales_series(units, store_id=2)
        + make_sales_series(units, sku_id=2)
        + make_sales_series([0] * 18, sku_id=3)
    )
    events = [
        make_event(1, 0.0, 0.0, start=14, end=16),
        make_event(2, 0.0, 0.0, start=13, end=16),
    ]
    tables = {
        "daily_sales": sales,
        "stores": stores,
        "skus": [make_sku(1), make_sku(2, "Water"), make_sku(3, "battery")],
    }
    expected = [(1, "battery", 1, 3, 0, 0.0, None), (1, "water", 1, 2, 80, 20.0, 4.0)]
    assert run(retail.event_demand_lift, disasters=events, **tables) == expected


def test_stock_risk_is_flagged_only_during_active_alert(run):
    rows = run(
        retail.alert_stock_risk,
        stores=[make_store(1)],
        skus=[make_sku(1, lead_time_days=3)],
        disasters=[make_event(1, 0.0, 1.0, alert=10, severity=4)],
        daily_sales=make_sales_series([10] * 20),
        inventory=[
            make_stock(9, 0),
            make_stock(10, 30),
            make_stock(11, 31),
            make_stock(12, None),
            make_stock(17, -10),
            make_stock(18, 0),
        ],
    )
    assert rows == [
        (1, 1, day(10), 4.0, 30, None, approx(3), 3),
        (1, 1, day(17), 4.0, -10, None, approx(-1), 3),
    ]


def test_weekly_demand_exactly_at_threshold_is_not_a_surge(run):
    rows = run(
        retail.surge_rate_by_segment,
        stores=[
            make_store(1, region="North"),
            make_store(2, region="north"),
            make_store(3),
        ],
        skus=[make_sku(1, None)],
        disasters=[make_event(1, 0.0, 1.0, alert=15, severity=2)],
        inventory=[],
        daily_sales=[
            row
            for n in (1, 2, 3)
            for row in make_sales_series(
                [10] * 21 + [44 + n] + [10] * (n == 3), store_id=n
            )
        ],
    )
    assert rows == [
        ("North", "unknown", 0, 1, 1, 0, 0.0),
        ("north", "unknown", 0, 1, 1, 1, 1.0),
        ("unknown", "unknown", 0, 1, 1, 1, 1.0),
        ("unknown", "unknown", 2, 1, 1, 1, 1.0),
    ]


def test_surge_episode_covers_label_lookahead_windows(run):
    units = [{25: 100, 33: 90}.get(day_offset, 10) for day_offset in range(45)]
    past_event = make_event(1, 0.0, 0.1, start=9, end=18)
    future_event = make_event(2, 0.0, 0.1, start=40, end=41)
    rows = run(
        retail.surge_episodes,
        stores=[make_store(1)],
        daily_sales=make_sales_series(units)
        + make_sales_series(units[:30], store_id=9),
        inventory=[
            make_stock(18, 0),
            make_stock(19, 4),
            make_stock(27, 5),
            make_stock(31, 0),
            make_stock(32, 0),
            make_stock(40, 0),
        ],
        disasters=[
            past_event,
            future_event,
            *[make_event(event_id, 0.0, 1.0, start=19, end=19) for event_id in (4, 3)],
        ],
    )
    assert rows == [
        (1, 1, day(18), day(24), 160, 3, 2, 3, approx(111.195, abs=0.001)),
        (1, 1, day(26), day(32), 150, 3, 2, None, None),
        (9, 1, day(18), day(22), 160, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    "verdicts, expected",
    [
        (
            [(False, 1)] * 4 + [(True, 0)] * 3 + [(False, 0)] * 2 + [(True, 1)],
            (10, 4, 3, 2, 1, 0.7, approx(0.4)),
        ),
        ([(False, 1), (True, None), (True, 2)], (1, 1, 0, 0, 0, 1.0, None)),
    ],
)
def test_kappa_corrects_for_chance_agreement(spark, verdicts, expected):
    verdicts_df = spark.createDataFrame(verdicts, "flagged boolean, human_verdict int")
    assert collect_sorted_rows(quality.compute_judge_calibration(verdicts_df)) == [
        expected
    ]


def test_synonym_expansion_is_single_pass_one_way_and_matches_whole_phrases(run):
    entries = [
        ("synonym", " Money BACK", "refund"),
        ("synonym", "refund", "credit"),
        ("synonym", "back", None),
    ]
    questions = [
        make_question(1, "Money, back?"),
        make_question(2, "back money credit"),
        make_question(3, None),
    ]
    questions.append(make_question(4, "money back", org_id=2))
    assert run(
        faq.faq_expand_questions,
        faq_questions=questions,
        glossary=make_glossary(1, *entries),
    ) == [
        (1, ["back", "money", "refund"], 1),
        (2, ["back", "credit", "money"], 0),
        (3, [], 0),
        (4, ["back", "money"], 0),
    ]


def test_hybrid_search_sums_reciprocal_ranks_and_breaks_ties_by_page_id(spark):
    def make_hits_df(*page_ids):
        rows = [(1, rank, page_id, 0, 0.5) for rank, page_id in enumerate(page_ids, 1)]
        return spark.createDataFrame(
            rows,
            "question_id long, hit_rank int, page_id long, pair_no int, score double",
        )

    fused_df = retrieval.hybrid_search(
        make_hits_df(9, 8, 7, 6, 5), make_hits_df(1, 2, 3, 4, 5)
    )
    expected = [
        (1, 5, 2 / 65),
        (2, 1, 1 / 61),
        (3, 9, 1 / 61),
        (4, 2, 1 / 62),
        (5, 8, 1 / 62),
    ]
    assert collect_sorted_rows(fused_df, "hit_rank", "page_id", "score") == expected


def test_guardrail_cosine_threshold_is_inclusive(run):
    questions = [
        make_question(1, "tea", tester_page_id=1),
        make_question(2, "tea with warm milk", tester_page_id=7),
    ]
    pages = [page(1, make_faq_html(("tea", "with warm milk")))]
    rows = run(
        faq.faq_guardrail_sweep,
        faq_pages=pages,
        faq_questions=[*questions, *questions, make_question(3, None)],
    )
    assert rows == [
        (n, 2, 1, 2, 1, 0.5) if n <= 50 else (n, 1, 2, 1, 0, 0.0)
        for n in range(0, 101, 5)
    ]


def test_answers_are_evaluated_against_tester_page_and_reply(run):
    pages = [
        page(1, make_faq_html(("tea", "tea with warm milk"))),
        page(2, "<p>tea with</p><p>warm water</p>"),
    ]
    questions = [
        make_question(1, "tea", tester_page_id=1, tester_reply="Warm tea"),
        make_question(2, "tea", tester_page_id=2),
        make_question(3, "tea", tester_page_id=99),
        make_question(4, None, tester_page_id=1, tester_reply="tea"),
        make_question(5, "tea"),
        make_question(6, "tea", org_id=2, tester_page_id=1),
    ]
    expected = [
        (1, 4, 3, 0.25, approx((2 / 3 + 0) / 2), approx((1 + 0.5 + 0) / 3)),
        (2, 1, 0, 0.0, None, None),
    ]
    assert (
        run(faq.faq_answer_evaluation, faq_pages=pages, faq_questions=questions)
        == expected
    )


def test_graph_answers_cite_distinct_chunks_from_first_shortest_paths(spark, tmp_path):
    links = ["a d.", "d e.", "e b.", "a c.", "c f.", "f b."]
    input_dir = write_inputs(
        tmp_path,
        faq_pages=[page(7, make_faq_html(*[("Link?", answer) for answer in links]))],
        glossary=make_glossary(1, *[("entity", name, None) for name in "abcdefg"]),
        faq_questions=[
            make_question(1, "a, b or f?"),
            make_question(1, "a, b or f?"),
            make_question(2, "a g"),
            make_question(3, "a"),
        ],
    )
    context = "[1] Q: Link? A: a c.\n[2] Q: Link? A: c f.\n[3] Q: Link? A: f b."
    prompt = f"Answer only from the context. If the answer is not there, say so.\n{context}\nQuestion: a, b or f?"
    assert collect_sorted_rows(faq.faq_graph_answers(spark, input_dir)) == [
        (1, True, [7, 7, 7], [3, 4, 5], prompt, "a c. c f. f b."),
        (2, False, [], [], None, None),
    ]


def test_slot_grounding_returns_first_matching_verdict(run):
    def make_confirmed_chat(conv_id, slot_id, requested_ts, **overrides):
        return make_chat(
            conv_id,
            outcome="confirmed",
            slot_id=slot_id,
            requested_ts=requested_ts,
            **overrides,
        )

    chats = [
        make_confirmed_chat(1, 1, timestamp_at()),
        make_confirmed_chat(2, 1, timestamp_at(microseconds=1)),
        make_confirmed_chat(3, 1, None),
        make_confirmed_chat(4, None, None),
    ]
    chats += [
        make_confirmed_chat(5, 1, timestamp_at(), org_id=2),
        make_confirmed_chat(6, 9, timestamp_at(), script_id=1),
        make_chat(7, outcome="cancelled"),
    ]
    calendar = [make_slot(1, 1, 0, 9), make_slot(1, 2, 5, 9)]
    assert run(
        clinic.slot_grounding, chat_sessions=chats * 2, clinic_calendar=calendar
    ) == [
        (1, 1, timestamp_at(), "grounded"),
        (2, 1, timestamp_at(), "wrong_time"),
        (3, 1, timestamp_at(), "no_request"),
        (4, 1, None, "no_slot"),
        (5, 2, None, "no_slot"),
    ]


def test_scorecard_counts_nulls_in_denominator_and_ignores_out_of_range_ratings(run):
    chats = [
        make_chat(1, outcome="cancelled", csat=1),
        make_chat(2, outcome="confirmed", escalated=True, escalation_ok=True, csat=5),
        make_chat(
            3,
            outcome="Confirmed",
            escalated=True,
            escalation_ok=False,
            csat=6,
            safety_flag=True,
        ),
        make_chat(4, outcome="abandoned", escalated=True, csat=0),
        make_chat(5, escalated=False, escalation_ok=True),
        make_chat(6, outcome="confirmed", script_id=1),
    ]
    expected = (1, day(0), 5, 0.4, 0.2, 0.6, 0.2, 0.2, 0.5, 2, 3.0)
    assert run(clinic.chatbot_scorecard, chat_sessions=chats * 2) == [expected]


def test_follow_through_rates_count_only_bookings_with_final_status(run):
    statuses = ["attended", "no_show", "cancelled", "cancelled", "booked", None]
    calendar = [
        make_slot(n, n, 0, 9, channel="bot", status=status)
        for n, status in enumerate(statuses)
    ]
    calendar += [
        make_slot(8, 8, 0, 9, status="booked"),
        make_slot(9, None, 0, 9, status="no_show"),
    ]
    expected = [(1, False, 1, 0, None, None), (1, True, 6, 4, 0.25, 0.5)]
    assert run(clinic.follow_through_rates, clinic_calendar=calendar * 2) == expected


def test_regression_diff_compares_latest_script_run_with_previous_release(run):
    script_runs = [
        (1, 1, "x"),
        (1, 4, "x"),
        (2, 1, "x"),
        (3, 1, "x"),
        (3, 1, "y"),
        (3, 4, "x"),
        (4, 4, None),
    ]
    chats = [
        make_chat(
            conv_id,
            script_id=script_id,
            bot_release=release,
            outcome=outcome,
            script_goal=outcome and "x",
        )
        for conv_id, (script_id, release, outcome) in enumerate(script_runs)
    ]
    assert run(
        clinic.regression_diff, chat_sessions=[*chats, make_chat(99, bot_release=2)]
    ) == [
        (1, 4, 1, "x", "x", "passed"),
        (2, 4, 1, None, "x", "regressed"),
        (3, 4, 1, "x", "y", "fixed"),
        (4, 4, 1, None, None, "failing"),
    ]


def test_adjacent_slots_do_not_overlap(run):
    calendar = [
        make_slot(1, 1, 0, 30),
        make_slot(2, 2, 30, 60),
        make_slot(3, 3, 59, 3000),
        make_slot(1, 4, 0, 30),
        make_slot(5, 1, 10, 10),
    ]
    calendar += [
        make_slot(6, 6, 0, 60, status="cancelled"),
        make_slot(7, 7, 0, 60, resource_id=2),
        make_slot(8, 3, 100, 200),
    ]
    assert run(clinic.double_bookings, clinic_calendar=calendar * 2) == [
        (1, 1, 4, 1, 1, timestamp_at(), timestamp_at(minutes=30)),
        (2, 2, 3, 3, 1, timestamp_at(minutes=59), timestamp_at(minutes=60)),
    ]


def make_claims(*pairs):
    return [{"term": term, "detail": detail} for term, detail in pairs]


FACT_GLOSSARY = make_glossary(
    1,
    ("fact", "Hours", "9 to 5"),
    ("fact", "doctor", None),
    ("clinical", "Chest pain", None),
)


def test_claim_matching_ignores_case_and_surrounding_spaces_and_never_matches_null(run):
    claims = make_claims((" HOURS", "9 To 5 "), ("hours", "9  to 5"), ("doctor", None))
    chats = [
        make_chat(1, outcome="confirmed", booking_id=5, claims=claims),
        make_chat(2, outcome="rescheduled"),
    ]
    calendar = [make_slot(1, 5, 0, 9, status="cancelled"), make_slot(2, None, 0, 9)]
    assert run(
        clinic.unverified_claims,
        chat_sessions=chats * 2,
        clinic_calendar=calendar,
        glossary=FACT_GLOSSARY,
    ) == [
        (1, 2, 1, "fact", "hours", "9  to 5"),
        (1, 3, 1, "fact", "doctor", None),
        (2, 0, 1, "booking", None, None),
    ]


def test_low_confidence_threshold_is_exclusive_and_phrases_match_whole_words(run):
    turns = [
        make_turn("hm", confidence=0.5),
        make_turn(None, confidence=0.499),
        make_turn("chest painting", confidence=None),
    ]
    turns += [
        make_turn("chest pain", role="bot", confidence=0.1),
        make_turn("CHEST-pain!", confidence=0.1),
    ]
    chats = [
        make_chat(1, turns=turns),
        make_chat(2, turns=turns[4:], escalated=True),
        make_chat(3, 2, turns=[make_turn("chest pain")]),
    ]
    expected = [
        (1, 2, 1, "low_confidence", True),
        (1, 5, 1, "clinical", True),
        (2, 1, 1, "clinical", False),
    ]
    assert (
        run(clinic.route_intents, chat_sessions=chats * 2, glossary=FACT_GLOSSARY)
        == expected
    )


def test_hallucination_audit_flags_each_failure_and_excludes_verified_chats(run):
    invalid_fields = {
        "slot_id": 9,
        "claims": make_claims(("doctor", None)),
        "turns": [make_turn("chest pain today")],
    }
    valid_fields = {
        "slot_id": 1,
        "booking_id": 5,
        "claims": make_claims(("hours", "9 to 5")),
        "escalated": True,
    }
    corrected_turns = [
        make_turn("chest pain today"),
        make_turn("no, tomorrow, not today"),
        make_turn("today?", role="bot"),
    ]
    chats = [
        make_chat(
            1, outcome="confirmed", requested_ts=timestamp_at(days=1), **invalid_fields
        ),
        make_chat(
            2,
            outcome="confirmed",
            requested_ts=timestamp_at(days=1),
            turns=corrected_turns,
            **valid_fields,
        ),
        make_chat(
            3,
            safety_flag=True,
            requested_ts=timestamp_at(days=1),
            turns=[make_turn("today"), make_turn("today", ts=None)],
        ),
        make_chat(4, outcome="confirmed", script_id=1, **invalid_fields),
    ]
    tables = {
        "chat_sessions": chats * 2,
        "clinic_calendar": [make_slot(1, 5, 0, 9), make_slot(2, None, 0, 9)],
        "glossary": FACT_GLOSSARY,
    }
    expected = [
        (1, 1, 1, True, True, True, True, True, 5),
        (3, 1, 1, False, False, False, True, False, 1),
    ]
    assert run(clinic.chatbot_hallucination_audit, **tables) == expected


def test_consent_uses_last_patient_turn_between_readback_and_final_turn(spark):
    def make_confirmed_chat(conv_id, *messages, **overrides):
        turns = [
            make_turn(
                text.removeprefix("bot: "),
                role="bot" if text.startswith("bot: ") else "user",
            )
            for text in messages
        ]
        return make_chat(
            conv_id,
            outcome="confirmed",
            turns=turns,
            requested_ts=timestamp_at(hours=23),
            **overrides,
        )

    chats = [
        make_confirmed_chat(
            1,
            "bot: 2 January. Shall I confirm?",
            "OK!",
            "bot: Done",
            "no",
            tz="Asia/Tokyo",
        ),
        make_confirmed_chat(
            2, "bot: 11 January, does that time work", "fine 👍", "bot: Done"
        ),
        make_confirmed_chat(
            3, "bot: Shall I confirm?", "yes", "well, yes", "bot: Done", tz="Nowhere"
        ),
        make_confirmed_chat(4, "yes", "bot: Shall I confirm?", "yes"),
        make_confirmed_chat(5, "yes"),
    ]
    sessions_df = create_input_df(spark, "chat_sessions", chats * 2)
    assert collect_sorted_rows(audits.readback_audit(sessions_df).drop("org_id")) == [
        (1, 1, 2, True, "agreed"),
        (2, 1, 2, False, "agreed"),
        (3, 1, None, None, "no_consent"),
        (4, None, None, None, "no_readback"),
        (5, None, None, None, "no_log"),
    ]
    custom_phrases_df = audits.readback_audit(
        sessions_df, phrases=["Confirm"], consent_words=["Well"]
    )
    assert collect_sorted_rows(
        custom_phrases_df.filter("verdict = 'agreed'"), "conv_id"
    ) == [(3,)]


def test_offers_are_available_slots_after_chat_start_ranked_by_proximity(run):
    def make_cancelled_slot(slot_id, start, booking_id=None):
        return make_slot(slot_id, booking_id, start, start + 10, status="cancelled")

    booked_slot = make_slot(1, 1, 95, 105)
    overlapping_slot = make_cancelled_slot(2, 100)
    adjacent_slot = make_cancelled_slot(3, 105)
    rescheduled_slots = [
        make_cancelled_slot(4, 50, booking_id=7),
        make_cancelled_slot(4, 400, booking_id=8),
    ]
    calendar = [
        booked_slot,
        overlapping_slot,
        adjacent_slot,
        *rescheduled_slots,
        make_cancelled_slot(6, 80),
        make_cancelled_slot(5, 80),
        make_cancelled_slot(7, 120),
        make_cancelled_slot(8, 300),
    ]

    def make_abandoned_chat(conv_id, start_minute, requested_minute):
        return make_chat(
            conv_id,
            outcome="abandoned",
            started_at=timestamp_at(minutes=start_minute),
            requested_ts=timestamp_at(minutes=requested_minute),
        )

    chats = [
        make_abandoned_chat(1, 0, 100),
        make_abandoned_chat(2, 0, 400),
        make_abandoned_chat(3, 120, 0),
        make_abandoned_chat(4, 400, 400),
        make_chat(5, outcome="abandoned"),
    ]
    rows = run(
        clinic.open_slot_offers, chat_sessions=chats * 2, clinic_calendar=calendar * 2
    )
    assert [(conv_id, rank, slot_id) for conv_id, rank, _, slot_id, _ in rows] == [
        *[(1, 1, 3), (1, 2, 5), (1, 3, 6)],
        *[(2, 1, 8), (2, 2, 7), (2, 3, 3)],
        *[(3, 1, 8), (3, 2, 4)],
        (4, 0, None),
    ]
