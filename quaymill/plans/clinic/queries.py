"""Queries on the booking bot's logs and the clinic calendars. Only ``regression_diff`` includes scripted tests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quaymill.operators.clinic import audits, bookings, conversations
from quaymill.plans.clinic import jobs
from quaymill.sources.readers import read_table, read_tables
from quaymill.sources.tables import Table
from quaymill.sources.workspace import create_scratch_folder

GUARD_TEST_START_DATE = dt.date(2025, 6, 1)


def chatbot_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task success, containment, handoff quality, safety and satisfaction metrics per clinic and month."""
    rate_columns = [
        f"{name}_rate"
        for name in (
            "success",
            "abandon",
            "escalation",
            "containment",
            "safety",
            "appropriate",
        )
    ]
    scorecard = jobs.write_scorecard(
        spark, data_dir, create_scratch_folder(spark, "scorecard")
    )
    return scorecard.select(
        "org_id",
        "month_start",
        "conversations",
        *rate_columns,
        "respondents",
        "mean_csat",
    )


def chatbot_hallucination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations with a hallucinated slot, unrecorded booking, false fact, unsafe handling or wrong date."""
    return jobs.audit_conversations(
        spark, data_dir, create_scratch_folder(spark, "audit")
    )


def slot_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each completed booking's slot exists and matches the requested time."""
    return jobs.check_slots(
        spark, data_dir, create_scratch_folder(spark, "slots")
    ).drop("bot_release")


def slot_grounding_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each clinic's completed bookings whose slot exists and matches the requested time."""
    sessions, calendar = read_tables(
        spark, data_dir, "chat_sessions", "clinic_calendar"
    )
    return audits.compute_grounding_rate(
        audits.audit_slot_grounding(sessions, calendar)
    )


def booking_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median turn count and duration in seconds of a booking, per clinic."""
    return conversations.compute_booking_effort(
        read_table(spark, data_dir, "chat_sessions")
    )


def booking_effort_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail booking durations across all clinics, per bot release."""
    return conversations.estimate_booking_effort(
        read_table(spark, data_dir, "chat_sessions")
    )


def follow_through_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show and cancellation rates for bot bookings versus other channels."""
    return bookings.compute_follow_through_rates(
        read_table(spark, data_dir, "clinic_calendar")
    )


def bot_follow_through_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bot's effect on no-show and cancellation rates, stratified by clinic and month, with a 95% CI."""
    return jobs.estimate_bot_effect(
        spark, data_dir, create_scratch_folder(spark, "effect")
    )


def regression_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bot release's scripted test results with those of the previous release."""
    return conversations.compare_release_results(
        read_table(spark, data_dir, "chat_sessions")
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of active bookings that overlap for the same doctor or room."""
    return bookings.find_double_bookings(
        bookings.get_active_bookings(read_table(spark, data_dir, "clinic_calendar"))
    )


def unverified_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed bookings missing from the calendar, and claimed clinic facts missing from the glossary."""
    claims = audits.find_unverified_claims(
        *read_tables(spark, data_dir, "chat_sessions", "clinic_calendar", "glossary")
    )
    return claims.select("conv_id", "claim_no", "org_id", "kind", "term", "detail")


def route_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinical or low-confidence patient turns, flagging those that were not escalated to staff."""
    turns = audits.route_intents(
        *read_tables(spark, data_dir, "chat_sessions", "glossary")
    )
    return turns.select("conv_id", "turn_no", "org_id", "reason", "missed")


def clinical_intent_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient turn with a guard trained on data before June 2025, and flag turns for staff."""
    return jobs.train_intent_guard(
        spark, data_dir, create_scratch_folder(spark, "guard"), GUARD_TEST_START_DATE
    ).drop("text")


def clinical_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the guard's holdout flags for turns matching their clinic's glossary, only another clinic's, or neither."""
    output_dir = create_scratch_folder(spark, "guard")
    jobs.train_intent_guard(spark, data_dir, output_dir, GUARD_TEST_START_DATE)
    return Table(spark, f"{output_dir}/report").read()


def resolve_relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve relative dates in each patient's time zone and compare them with the date that the bot recorded."""
    return audits.resolve_relative_dates(
        read_table(spark, data_dir, "chat_sessions")
    ).drop("org_id", "bot_release")


def booking_readback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the bot read each booking back, with its date, and the patient agreed before it was finalised."""
    return audits.readback_audit(read_table(spark, data_dir, "chat_sessions"))


def open_slot_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three available slots nearest to the requested time for each patient without a booking."""
    return jobs.offer_open_slots(
        spark, data_dir, create_scratch_folder(spark, "offers")
    )
