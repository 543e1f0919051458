"""Jobs that report on the booking bot and audit its conversations."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.dates import ntz_to_date
from quaymill.operators.clinic import audits, conversations, offers
from quaymill.operators.clinic.effects import (
    BootstrapSettings,
    estimate_follow_through_effect,
)
from quaymill.operators.clinic.intent_guard import (
    TURN_KEY,
    GuardSettings,
    IntentGuard,
    build_guard_report,
    label_turns,
)
from quaymill.sources.readers import read_table, read_tables
from quaymill.sources.tables import Artifact, Table
from quaymill.sources.workspace import releasing_stages


def write_scorecard(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the monthly ``scorecard``, overwriting only the month partitions present in the logs."""
    outcomes = conversations.get_conversation_outcomes(
        read_table(spark, input_dir, "chat_sessions")
    )
    table = Table(spark, f"{output_dir}/scorecard", partition_by="month_start")
    return table.replace_partitions(conversations.build_scorecard(outcomes)).read()


def audit_conversations(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Audit every conversation for the five known failure modes, and write the ``findings`` for the front desk."""
    inputs = read_tables(
        spark, input_dir, "chat_sessions", "clinic_calendar", "glossary"
    )
    return (
        Table(spark, f"{output_dir}/findings")
        .replace(audits.audit_hallucinations(*inputs))
        .read()
    )


def check_slots(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the slot of every completed booking. Writes ``slot_verdicts`` and each clinic's ``grounded_share``."""
    verdicts = audits.audit_slot_grounding(
        *read_tables(spark, input_dir, "chat_sessions", "clinic_calendar")
    )
    verdicts = Table(spark, f"{output_dir}/slot_verdicts").replace(verdicts).read()
    Table(spark, f"{output_dir}/grounded_share").replace(
        audits.compute_grounding_rate(verdicts)
    )
    return verdicts


def audit_readbacks(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Check that every booking was read back and confirmed by the patient. Writes ``readback_verdicts``."""
    verdicts = audits.readback_audit(read_table(spark, input_dir, "chat_sessions"))
    return Table(spark, f"{output_dir}/readback_verdicts").replace(verdicts).read()


def offer_open_slots(
    spark: SparkSession, input_dir: str, output_dir: str, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest available slots for each patient who left without a booking. Writes ``offers``."""
    sessions, calendar = read_tables(
        spark, input_dir, "chat_sessions", "clinic_calendar"
    )
    slot_offers = offers.offer_slots(sessions, offers.find_open_slots(calendar), k)
    return Table(spark, f"{output_dir}/offers").replace(slot_offers).read()


@releasing_stages()
def train_intent_guard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    hold_out_from: dt.date,
    settings: GuardSettings = GuardSettings(),
) -> DataFrame:
    """Train a ``guard`` on turns before ``hold_out_from``. Also writes ``turn_scores``, ``flagged_turns`` and a holdout ``report``."""
    sessions, glossary = read_tables(spark, input_dir, "chat_sessions", "glossary")
    turns = label_turns(sessions, glossary).withColumn(
        "held_out", ntz_to_date("started_at") >= hold_out_from
    )
    artifact = Artifact(spark, f"{output_dir}/guard")
    artifact.save(
        partial(
            IntentGuard.learn(
                turns.filter(~F.col("held_out")), glossary, settings
            ).save,
            spark,
        )
    )
    scored = IntentGuard.load(spark, artifact.current()).score(
        turns.select(*TURN_KEY, "org_id", "text", "listed", "held_out")
    )
    scored = Table(spark, f"{output_dir}/turn_scores").replace(scored).read()
    Table(spark, f"{output_dir}/flagged_turns").replace(
        scored.filter("flagged").drop("listed", "held_out", "flagged")
    )
    Table(spark, f"{output_dir}/report").replace(
        build_guard_report(scored.filter("held_out"), glossary)
    )
    return scored


def guard_turns(
    spark: SparkSession, input_dir: str, guard_dir: str, output_dir: str
) -> DataFrame:
    """Write the patient turns that a saved guard classifies as clinical to ``flagged_turns``. No glossary is required."""
    turns = audits.explode_patient_turns(
        read_table(spark, input_dir, "chat_sessions")
    ).select(*TURN_KEY, "org_id", "text")
    flagged = (
        IntentGuard.load(spark, Artifact(spark, guard_dir).current())
        .score(turns)
        .filter("flagged")
    )
    return (
        Table(spark, f"{output_dir}/flagged_turns")
        .replace(flagged.drop("flagged").distinct())
        .read()
    )


@releasing_stages()
def estimate_bot_effect(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Estimate the bot's effect on no-shows and cancellations, stratified by clinic and month. Writes ``bot_effect``."""
    effect = estimate_follow_through_effect(
        read_table(spark, input_dir, "clinic_calendar"), bootstrap
    )
    return Table(spark, f"{output_dir}/bot_effect").replace(effect).read()
