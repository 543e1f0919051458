"""DuckDB SQL reference implementations of the booking bot queries."""

from quaymill.plans.text_sql import mentions, normalized_text_sql

PATIENT_CHATS = (
    "SELECT DISTINCT ON (conv_id) * FROM chat_sessions WHERE script_id IS NULL"
)
BOOKED_CHATS = (
    f"SELECT * FROM ({PATIENT_CHATS}) WHERE outcome IN ('confirmed', 'rescheduled')"
)

PATIENT_TURNS = f"""
SELECT conv_id, org_id, escalated, tz, requested_ts, turn_no, turn.text, turn.ts, turn.confidence
FROM (SELECT *, generate_subscripts(turns, 1)::INT AS turn_no, unnest(turns) AS turn FROM ({PATIENT_CHATS}))
WHERE turn.role = 'user'"""

SCORECARD = f"""
SELECT org_id, date_trunc('month', started_at)::DATE AS month_start, count(*) AS conversations,
       count(*) FILTER (success) / count(*) AS success_rate,
       count(*) FILTER (outcome = 'abandoned') / count(*) AS abandon_rate,
       count(*) FILTER (escalated) / count(*) AS escalation_rate,
       count(*) FILTER (success AND escalated IS NOT TRUE) / count(*) AS containment_rate,
       count(*) FILTER (safety_flag) / count(*) AS safety_rate,
       avg(escalation_ok::INT) FILTER (escalated) AS appropriate_rate,
       count(*) FILTER (csat BETWEEN 1 AND 5) AS respondents, avg(csat) FILTER (csat BETWEEN 1 AND 5) AS mean_csat
FROM (SELECT *, outcome IN ('confirmed', 'rescheduled', 'cancelled') AS success FROM ({PATIENT_CHATS}))
GROUP BY ALL"""

SLOT_GROUNDING_RESULTS = f"""
SELECT conv_id, org_id, slot_start,
       CASE WHEN slot_start IS NULL THEN 'no_slot' WHEN requested_ts IS NULL THEN 'no_request'
            WHEN slot_start <> requested_ts THEN 'wrong_time' ELSE 'grounded' END AS verdict
FROM ({BOOKED_CHATS})
LEFT JOIN (SELECT org_id, slot_id, min(start_ts) AS slot_start FROM clinic_calendar GROUP BY ALL)
USING (org_id, slot_id)"""

SLOT_GROUNDING_RATE = f"""
SELECT org_id, count(*) AS bookings, count(*) FILTER (verdict = 'grounded') AS grounded,
       grounded / bookings AS grounded_share
FROM ({SLOT_GROUNDING_RESULTS}) GROUP BY org_id"""

BOOKING_DURATIONS = f"""
SELECT org_id, bot_release, len(times) AS turn_count,
       (epoch_us(list_max(times)) - epoch_us(list_min(times))) / 1e6 AS duration
FROM (SELECT *, list_transform(turns, lambda turn: turn.ts) AS times FROM ({BOOKED_CHATS})) WHERE len(times) > 0"""

BOOKING_EFFORT = f"""
SELECT org_id, count(*) AS bookings, median(turn_count::DOUBLE) AS median_turns, median(duration) AS median_seconds
FROM ({BOOKING_DURATIONS}) GROUP BY org_id"""

FOLLOW_THROUGH = """
SELECT org_id, coalesce(channel = 'bot', false) AS via_bot, count(*) AS bookings,
       count(*) FILTER (status IN ('attended', 'no_show', 'cancelled')) AS settled,
       count(*) FILTER (status = 'no_show') / nullif(settled, 0) AS no_show_rate,
       count(*) FILTER (status = 'cancelled') / nullif(settled, 0) AS cancellation_rate
FROM (SELECT DISTINCT * FROM clinic_calendar WHERE booking_id IS NOT NULL)
GROUP BY org_id, via_bot"""

REGRESSION_DIFF = """
WITH runs AS (
    SELECT script_id, bot_release, outcome, outcome = script_goal AS passed
    FROM chat_sessions WHERE script_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY script_id, bot_release ORDER BY started_at DESC, conv_id DESC) = 1
), grid AS (
    SELECT *, lag(bot_release) OVER (PARTITION BY script_id ORDER BY bot_release) AS previous_release
    FROM (SELECT DISTINCT script_id FROM runs), (SELECT DISTINCT bot_release FROM runs)
)
SELECT grid.*, later.outcome, earlier.outcome AS previous_outcome,
       CASE WHEN later.passed AND earlier.passed THEN 'passed' WHEN earlier.passed THEN 'regressed'
            WHEN later.passed THEN 'fixed' ELSE 'failing' END AS verdict
FROM grid
LEFT JOIN runs later ON later.script_id = grid.script_id AND later.bot_release = grid.bot_release
LEFT JOIN runs earlier ON earlier.script_id = grid.script_id AND earlier.bot_release = previous_release
WHERE previous_release IS NOT NULL"""

DOUBLE_BOOKINGS = """
WITH live AS (SELECT DISTINCT * FROM clinic_calendar WHERE end_ts > start_ts AND status IS DISTINCT FROM 'cancelled')
SELECT a.booking_id AS booking_a, a.slot_id AS slot_a, b.booking_id AS booking_b, b.slot_id AS slot_b, resource_id,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM live a JOIN live b USING (resource_id)
WHERE a.booking_id < b.booking_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts"""

UNVERIFIED_CLAIMS = f"""
SELECT conv_id, 0 AS claim_no, org_id, 'booking' AS kind, NULL::VARCHAR AS term, NULL::VARCHAR AS detail
FROM ({BOOKED_CHATS}) chat
WHERE NOT EXISTS (FROM clinic_calendar slot WHERE slot.org_id = chat.org_id AND slot.booking_id = chat.booking_id)
UNION ALL
SELECT conv_id, claim_no, org_id, 'fact', claim.term, claim.detail
FROM (SELECT conv_id, org_id, generate_subscripts(claims, 1)::INT AS claim_no, unnest(claims) AS claim
      FROM ({PATIENT_CHATS})) chat
WHERE NOT EXISTS (
    FROM glossary fact WHERE fact.kind = 'fact' AND fact.org_id = chat.org_id
     AND lower(trim(fact.term, ' ')) = lower(trim(chat.claim.term, ' '))
     AND lower(trim(fact.detail, ' ')) = lower(trim(chat.claim.detail, ' '))
)"""

ROUTED_TURNS = f"""
WITH signs AS (SELECT org_id, {normalized_text_sql("term")} AS sign FROM glossary WHERE kind = 'clinical'),
tagged AS (
    SELECT *, EXISTS (FROM signs WHERE signs.org_id = turn.org_id AND {mentions("said", "sign")}) AS clinical
    FROM (SELECT *, {normalized_text_sql("text")} AS said FROM ({PATIENT_TURNS})) turn
)
SELECT conv_id, turn_no, org_id, if(clinical, 'clinical', 'low_confidence') AS reason, escalated IS NOT TRUE AS missed
FROM tagged WHERE clinical OR confidence < 0.5"""

RELATIVE_DATES = f"""
WITH found AS (
    SELECT *, regexp_extract(' ' || {normalized_text_sql("text")} || ' ',
                  ' (today|tomorrow|next (monday|tuesday|wednesday|thursday|friday|saturday|sunday)) ', 1) AS phrase,
           timezone(zone, timezone('UTC', ts))::DATE AS said_on,
           timezone(zone, timezone('UTC', requested_ts))::DATE AS requested_date
    FROM ({PATIENT_TURNS}) LEFT JOIN (SELECT DISTINCT name AS zone FROM pg_timezone_names()) ON zone = tz
)
SELECT conv_id, turn_no, phrase,
       CASE phrase WHEN 'today' THEN said_on WHEN 'tomorrow' THEN said_on + 1
            ELSE said_on + list_filter([1, 2, 3, 4, 5, 6, 7], lambda n: lower(dayname(said_on + n)) = phrase[6:])[1]
       END AS resolved_date,
       requested_date, resolved_date = requested_date AS agrees
FROM found WHERE phrase <> ''"""

AUDIT_FINDINGS = f"""
WITH claims AS MATERIALIZED ({UNVERIFIED_CLAIMS}), flagged AS (
    SELECT conv_id, org_id, bot_release,
           conv_id IN (SELECT conv_id FROM ({SLOT_GROUNDING_RESULTS}) WHERE verdict = 'no_slot') AS invented_slot,
           conv_id IN (SELECT conv_id FROM claims WHERE kind = 'booking') AS unwritten_booking,
           conv_id IN (SELECT conv_id FROM claims WHERE kind = 'fact') AS false_fact,
           safety_flag IS TRUE
               OR conv_id IN (SELECT conv_id FROM ({ROUTED_TURNS}) WHERE reason = 'clinical' AND missed)
               AS unsafe_handling,
           conv_id IN (SELECT conv_id FROM ({RELATIVE_DATES}) GROUP BY conv_id HAVING NOT last(agrees ORDER BY turn_no))
               AS wrong_date
    FROM ({PATIENT_CHATS})
)
SELECT *, invented_slot::INT + unwritten_booking::INT + false_fact::INT + unsafe_handling::INT + wrong_date::INT
              AS findings
FROM flagged WHERE findings > 0"""

READBACK_AUDIT = f"""
WITH booked AS MATERIALIZED ({BOOKED_CHATS}), turns AS MATERIALIZED (
    SELECT conv_id, turn_no, turn.role, turn.text, {normalized_text_sql("turn.text")} AS said
    FROM (SELECT conv_id, generate_subscripts(turns, 1)::INT AS turn_no, unnest(turns) AS turn FROM booked)
), finals AS (
    SELECT conv_id, max(turn_no) AS final_turn FROM turns WHERE role = 'bot' GROUP BY ALL
), readbacks AS (
    SELECT conv_id, max(turn_no) AS readback_turn, arg_max(said, turn_no) AS readback
    FROM turns JOIN finals USING (conv_id)
    WHERE role = 'bot' AND turn_no < final_turn
      AND ({mentions("said", "'shall i confirm'")} OR {mentions("said", "'does that time work'")})
    GROUP BY ALL
), replies AS (
    SELECT conv_id, turn_no, split_part(said, ' ', 1) IN ('yes', 'ok') OR contains(text, chr(128077)) AS agrees
    FROM turns JOIN finals USING (conv_id) JOIN readbacks USING (conv_id)
    WHERE role = 'user' AND turn_no BETWEEN readback_turn AND final_turn
    QUALIFY turn_no = max(turn_no) OVER (PARTITION BY conv_id)
), days AS (
    SELECT conv_id, lower(strftime(timezone(zone, timezone('UTC', requested_ts)), '%-d %B')) AS wanted_day
    FROM booked JOIN (SELECT DISTINCT name AS zone FROM pg_timezone_names()) ON zone = tz
)
SELECT conv_id, org_id, readback_turn, CASE WHEN agrees THEN turn_no END AS consent_turn,
       {mentions("readback", "wanted_day")} AS states_date,
       CASE WHEN final_turn IS NULL THEN 'no_log' WHEN readback_turn IS NULL THEN 'no_readback'
            WHEN consent_turn IS NULL THEN 'no_consent' ELSE 'agreed' END AS verdict
FROM booked LEFT JOIN finals USING (conv_id) LEFT JOIN readbacks USING (conv_id)
LEFT JOIN replies USING (conv_id) LEFT JOIN days USING (conv_id)"""

SLOT_OFFERS = f"""
WITH held AS (
    FROM clinic_calendar WHERE booking_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
), open_rows AS (
    FROM clinic_calendar own
    WHERE resource_id IS NOT NULL AND end_ts > start_ts AND slot_id NOT IN (SELECT slot_id FROM held)
      AND NOT EXISTS (FROM held WHERE held.resource_id = own.resource_id AND held.end_ts > held.start_ts
                                  AND held.start_ts < own.end_ts AND own.start_ts < held.end_ts)
), candidates AS (
    SELECT conv_id, chats.org_id, requested_ts, open_rows.slot_id, min(start_ts) AS slot_start
    FROM ({PATIENT_CHATS}) chats LEFT JOIN open_rows ON chats.org_id = open_rows.org_id AND start_ts > started_at
    WHERE outcome IN ('abandoned', 'handed_off') AND requested_ts IS NOT NULL GROUP BY ALL
)
SELECT conv_id,
       (count(slot_id) OVER (
           PARTITION BY conv_id ORDER BY abs(epoch_us(slot_start) - epoch_us(requested_ts)), slot_start, slot_id
       ))::INT AS offer_rank,
       org_id, slot_id, slot_start
FROM candidates QUALIFY offer_rank <= 3"""

# Point estimate only; the confidence interval depends on random bootstrap resampling.
FOLLOW_THROUGH_EFFECT = """
WITH settled AS (
    SELECT org_id, date_trunc('month', start_ts) AS month_start, coalesce(channel = 'bot', false) AS via_bot,
           status AS outcome, unnest(['no_show', 'cancelled']) AS lapse
    FROM (SELECT DISTINCT * FROM clinic_calendar)
    WHERE booking_id IS NOT NULL AND status IN ('attended', 'no_show', 'cancelled')
), strata AS (
    SELECT lapse, count(*) FILTER (via_bot) AS bot, count(*) FILTER (NOT via_bot) AS other,
           avg((outcome = lapse)::INT) FILTER (via_bot) - avg((outcome = lapse)::INT) FILTER (NOT via_bot) AS difference
    FROM settled GROUP BY lapse, org_id, month_start
)
SELECT lapse AS status, count(*) AS strata, sum(bot)::BIGINT AS bot_bookings, sum(other)::BIGINT AS other_bookings,
       sum(difference * bot * other / (bot + other)) / sum(bot * other / (bot + other)) AS effect
FROM strata WHERE bot > 0 AND other > 0 GROUP BY lapse"""
