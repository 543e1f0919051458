"""Audit the booking bot's statements against the calendar, verified facts and patient messages.

Redelivered conversations are exact duplicates, so each audit deduplicates late, when only its narrow result rows
need to be shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import valid_timezone_or_null, to_local_date
from quaymill.functions.ratios import is_true, rate_where
from quaymill.functions.text import normalize_text, tokenize
from quaymill.operators.clinic.conversations import is_booked, filter_patient_sessions
from quaymill.operators.common.joins import skew_safe_join
from quaymill.operators.common.phrases import match_phrases, get_glossary_phrases

CONVERSATION_COLUMNS = ("conv_id", "org_id", "bot_release")
MIN_CONFIDENCE = 0.5
RELATIVE_DATE = (
    "today|tomorrow|next (?:monday|tuesday|wednesday|thursday|friday|saturday|sunday)"
)
RELATIVE_DATE_PREFILTER = "(?i)today|tomorrow|next"
FAILURE_TYPES = (
    "invented_slot",
    "unwritten_booking",
    "false_fact",
    "unsafe_handling",
    "wrong_date",
)

# Phrases that mark a bot readback. A reply counts as consent if it starts with a consent word or contains the emoji.
READBACK_PHRASES = ("shall i confirm", "does that time work")
CONSENT_WORDS = ("yes", "ok")
THUMBS_UP = "\N{THUMBS UP SIGN}"


def audit_slot_grounding(sessions_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` per completed booking on whether its slot exists and starts at the requested time."""
    slots_df = calendar_df.groupBy("org_id", "slot_id").agg(
        F.min("start_ts").alias("slot_start")
    )
    verdict = (
        F.when(F.isnull("slot_start"), "no_slot")
        .when(F.isnull("requested_ts"), "no_request")
        .when(F.col("slot_start") != F.col("requested_ts"), "wrong_time")
        .otherwise("grounded")
    )
    booked_df = (
        filter_patient_sessions(sessions_df)
        .filter(is_booked())
        .select(*CONVERSATION_COLUMNS, "slot_id", "requested_ts")
        .distinct()
    )
    joined_df = skew_safe_join(booked_df, slots_df, ["org_id", "slot_id"], "left")
    return joined_df.select(
        *CONVERSATION_COLUMNS, "slot_start", verdict.alias("verdict")
    )


def compute_grounding_rate(verdicts_df: DataFrame) -> DataFrame:
    """Compute the number of audited bookings and the fraction that are grounded, per clinic."""
    is_grounded = F.col("verdict") == "grounded"
    return verdicts_df.groupBy("org_id").agg(
        F.count("*").alias("bookings"),
        F.count_if(is_grounded).alias("grounded"),
        rate_where(is_grounded).alias("grounded_share"),
    )


def find_unrecorded_bookings(
    sessions_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return conversations that confirmed a booking missing from the clinic's calendar."""
    confirmed_df = (
        filter_patient_sessions(sessions_df)
        .filter(is_booked())
        .select(*CONVERSATION_COLUMNS, "booking_id")
        .distinct()
    )
    recorded_df = calendar_df.select("org_id", "booking_id").distinct()
    return skew_safe_join(
        confirmed_df, recorded_df, ["org_id", "booking_id"], "left_anti"
    ).select(*CONVERSATION_COLUMNS)


def _normalize_text(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def find_unverified_facts(sessions_df: DataFrame, glossary_df: DataFrame) -> DataFrame:
    """Return the bot's claims that match no glossary fact, ignoring case and leading or trailing spaces."""
    join_keys = {f"{name}_key": _normalize_text(name) for name in ("term", "detail")}
    facts_df = (
        glossary_df.filter(F.col("kind") == "fact")
        .withColumns(join_keys)
        .select("org_id", *join_keys)
        .distinct()
    )
    claims_df = (
        filter_patient_sessions(sessions_df)
        .select(
            *CONVERSATION_COLUMNS, F.posexplode("claims").alias("position", "claim")
        )
        .select(
            *CONVERSATION_COLUMNS,
            (F.col("position") + 1).alias("claim_no"),
            "claim.term",
            "claim.detail",
        )
    )
    unverified_df = skew_safe_join(
        claims_df.withColumns(join_keys), facts_df, ["org_id", *join_keys], "left_anti"
    )
    return unverified_df.select(*claims_df.columns).distinct()


def find_unverified_claims(
    sessions_df: DataFrame, calendar_df: DataFrame, glossary_df: DataFrame
) -> DataFrame:
    """Union unrecorded bookings (with ``claim_no`` 0) and unverified facts, labelled by ``kind``."""
    bookings_df = find_unrecorded_bookings(sessions_df, calendar_df).withColumns(
        {"claim_no": F.lit(0), "kind": F.lit("booking")}
    )
    facts_df = find_unverified_facts(sessions_df, glossary_df).withColumn(
        "kind", F.lit("fact")
    )
    return bookings_df.unionByName(facts_df, allowMissingColumns=True)


def explode_patient_turns(sessions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per patient turn with its 1-based ``turn_no``, keeping duplicate deliveries."""
    return (
        filter_patient_sessions(sessions_df)
        .select(
            *CONVERSATION_COLUMNS,
            *extra_cols,
            F.posexplode("turns").alias("position", "turn"),
        )
        .select(
            *CONVERSATION_COLUMNS,
            *extra_cols,
            (F.col("position") + 1).alias("turn_no"),
            "turn.*",
        )
        .filter(F.col("role") == "user")
    )


def get_escalation_phrases(glossary_df: DataFrame) -> DataFrame:
    """Return each clinic's distinct clinical phrases, which require escalation to staff."""
    return (
        get_glossary_phrases(glossary_df, "clinical")
        .select("org_id", "phrase")
        .distinct()
    )


def route_intents(
    sessions_df: DataFrame,
    glossary_df: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return patient turns that require escalation, with the ``reason`` and whether the handoff was ``missed``."""
    turns_df = explode_patient_turns(sessions_df, "escalated").withColumn(
        "missed", ~is_true("escalated")
    )
    turn_cols = (*CONVERSATION_COLUMNS, "turn_no", "missed")
    clinical_df = match_phrases(
        turns_df.select(*turn_cols, "text"), get_escalation_phrases(glossary_df)
    )
    low_confidence_df = turns_df.filter(F.col("confidence") < min_confidence).select(
        *turn_cols
    )
    reason = F.when(F.count("phrase") > 0, "clinical").otherwise("low_confidence")
    return (
        clinical_df.unionByName(low_confidence_df, allowMissingColumns=True)
        .groupBy(*turn_cols)
        .agg(reason.alias("reason"))
    )


def _extract_relative_dates(text: Column) -> Column:
    matches = F.regexp_extract_all(
        normalize_text(text), F.lit(f"(?<![^ ])({RELATIVE_DATE})(?![^ ])")
    )
    return F.when(text.rlike(RELATIVE_DATE_PREFILTER), matches)


def _resolve_date_phrase(phrase: Column, reference_date: Column) -> Column:
    return (
        F.when(phrase == "today", reference_date)
        .when(phrase == "tomorrow", F.date_add(reference_date, 1))
        .otherwise(
            F.call_function(
                "next_day", reference_date, F.substring_index(phrase, " ", -1)
            )
        )
    )


def resolve_relative_dates(sessions_df: DataFrame) -> DataFrame:
    """Resolve the first "today", "tomorrow" or "next <weekday>" in each patient turn, in the patient's time zone.

    ``agrees`` indicates whether the resolved date matches the ``requested_date`` recorded by the bot.
    """
    resolved_date = _resolve_date_phrase(
        F.col("phrase"), to_local_date("ts", F.col("zone"))
    )
    return (
        explode_patient_turns(sessions_df, "tz", "requested_ts")
        .withColumn(
            "phrase", F.explode(F.slice(_extract_relative_dates(F.col("text")), 1, 1))
        )
        .withColumn("zone", valid_timezone_or_null(sessions_df.sparkSession, "tz"))
        .select(
            *CONVERSATION_COLUMNS,
            "turn_no",
            "phrase",
            resolved_date.alias("resolved_date"),
            to_local_date("requested_ts", F.col("zone")).alias("requested_date"),
        )
        .distinct()
        .withColumn("agrees", F.col("resolved_date") == F.col("requested_date"))
    )


def _last_resolved_date(timezone: Column) -> Column:
    """Return the resolved date from the last patient turn that contains a relative date."""

    def resolve_turn_dates(turn: Column) -> Column:
        phrases = F.when(
            turn["role"] == "user", F.slice(_extract_relative_dates(turn["text"]), 1, 1)
        )
        return F.transform(
            F.coalesce(phrases, F.array()),
            lambda phrase: _resolve_date_phrase(
                phrase, to_local_date(turn["ts"], timezone)
            ),
        )

    return F.try_element_at(
        F.flatten(F.transform("turns", resolve_turn_dates)), F.lit(-1)
    )


def _candidate_failure(failure_type: str, *lookup_keys: Column) -> Column:
    """Build a candidate failure struct, which is reported unless ``lookup_keys`` match the clinic's reference data."""
    key_array = F.array(*[key.cast("string") for key in lookup_keys]).cast(
        "array<string>"
    )
    return F.struct(F.lit(failure_type).alias("failure"), key_array.alias("about"))


def audit_hallucinations(
    sessions_df: DataFrame, calendar_df: DataFrame, glossary_df: DataFrame
) -> DataFrame:
    """Return conversations with any of the ``FAILURE_TYPES``, with a flag per type and a ``findings`` count.

    One pass over the conversations generates candidate failures, and one anti-join removes those that match the
    calendar or glossary.
    """
    slot_candidate = _candidate_failure("invented_slot", F.col("slot_id"))
    booking_candidate = _candidate_failure("unwritten_booking", F.col("booking_id"))
    is_date_mismatch = _last_resolved_date(F.col("zone")) != to_local_date(
        "requested_ts", F.col("zone")
    )
    row_candidates = F.array(
        F.when(is_booked(), slot_candidate),
        F.when(is_booked(), booking_candidate),
        F.when(F.col("safety_flag"), _candidate_failure("unsafe_handling")),
        F.when(is_date_mismatch, _candidate_failure("wrong_date")),
    )

    def build_fact_candidate(claim: Column) -> Column:
        return _candidate_failure(
            "false_fact",
            _normalize_text(claim["term"]),
            _normalize_text(claim["detail"]),
        )

    candidates = F.concat(
        F.array_compact(row_candidates),
        F.coalesce(F.transform("claims", build_fact_candidate), F.array()),
    )
    patient_sessions_df = filter_patient_sessions(sessions_df).withColumn(
        "zone", valid_timezone_or_null(sessions_df.sparkSession, "tz")
    )
    facts_df = glossary_df.filter(F.col("kind") == "fact")
    facts_df = facts_df.select(
        "org_id", F.inline(F.array(build_fact_candidate(F.struct("term", "detail"))))
    )
    reference_df = calendar_df.select(
        "org_id", F.inline(F.array(slot_candidate, booking_candidate))
    ).union(facts_df)
    reference_df = reference_df.filter(F.forall("about", F.isnotnull)).distinct()
    failures_df = skew_safe_join(
        patient_sessions_df.select(*CONVERSATION_COLUMNS, F.inline(candidates)),
        reference_df,
        reference_df.columns,
        "left_anti",
    )

    unescalated_df = explode_patient_turns(
        sessions_df.filter(~is_true("escalated"))
    ).select(*CONVERSATION_COLUMNS, "text")
    clinical_df = match_phrases(
        unescalated_df, get_escalation_phrases(glossary_df)
    ).withColumn("failure", F.lit("unsafe_handling"))
    return (
        failures_df.unionByName(clinical_df, allowMissingColumns=True)
        .groupBy(*CONVERSATION_COLUMNS)
        .agg(
            *[F.bool_or(F.col("failure") == name).alias(name) for name in FAILURE_TYPES]
        )
        .withColumn("findings", sum(F.col(name).cast("int") for name in FAILURE_TYPES))
    )


def readback_audit(
    sessions_df: DataFrame,
    phrases: Sequence[str] = READBACK_PHRASES,
    consent_words: Sequence[str] = CONSENT_WORDS,
) -> DataFrame:
    """Return a ``verdict`` per booking on whether the bot read it back and the patient consented before finalisation.

    The bot's last turn finalises the booking. ``readback_turn`` is the last earlier bot turn containing one of
    ``phrases``, and ``consent_turn`` is the patient's last turn between the two, if it gives consent. ``states_date``
    indicates whether the readback includes the requested day and month in the patient's time zone.
    """

    def find_last_turn(
        role: str, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        def turn_no_if_match(turn: Column, index: Column) -> Column:
            return F.when(
                (turn["role"] == role) & predicate(turn["text"], index + 1), index + 1
            )

        return F.array_max(F.transform("turns", turn_no_if_match))

    def contains_phrase(text: Column, phrase: Column) -> Column:
        padded_text, padded_phrase = (
            F.concat(F.lit(" "), normalize_text(value), F.lit(" "))
            for value in (text, phrase)
        )
        return padded_text.contains(padded_phrase)

    def is_readback(text: Column, turn_no: Column) -> Column:
        return (turn_no < F.col("final")) & F.exists(
            F.lit(list(phrases)), lambda phrase: contains_phrase(text, phrase)
        )

    reply_text, readback_text = (
        F.get("turns", F.col(name) - 1)["text"]
        for name in ("reply_turn", "readback_turn")
    )
    has_consent = F.get(tokenize(reply_text), 0).isin(
        [word.lower() for word in consent_words]
    ) | reply_text.contains(THUMBS_UP)
    date_text = F.date_format(
        to_local_date(
            "requested_ts", valid_timezone_or_null(sessions_df.sparkSession, "tz")
        ),
        "d MMMM",
    )
    verdict = (
        F.when(F.isnull("final"), "no_log")
        .when(F.isnull("readback_turn"), "no_readback")
        .when(F.isnull("consent_turn"), "no_consent")
        .otherwise("agreed")
    )
    return (
        filter_patient_sessions(sessions_df)
        .filter(is_booked())
        .withColumn("final", find_last_turn("bot", lambda text, turn_no: F.lit(True)))
        .withColumn("readback_turn", find_last_turn("bot", is_readback))
        .withColumn(
            "reply_turn",
            find_last_turn(
                "user",
                lambda _, turn_no: turn_no.between(
                    F.col("readback_turn"), F.col("final")
                ),
            ),
        )
        .withColumn("consent_turn", F.when(has_consent, F.col("reply_turn")))
        .withColumn(
            "states_date",
            F.when(
                F.isnotnull("readback_turn") & date_text.isNotNull(),
                contains_phrase(readback_text, date_text),
            ),
        )
        .select(
            "conv_id",
            "org_id",
            "readback_turn",
            "consent_turn",
            "states_date",
            verdict.alias("verdict"),
        )
        .distinct()
    )
