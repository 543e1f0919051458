"""DuckDB reference queries for the expected output of each stream once all its input is processed."""

from quaymill.plans.clinic.sql import DOUBLE_BOOKINGS, PATIENT_CHATS
from quaymill.plans.content.sql import PUBLISHING_OUTCOMES
from quaymill.plans.faq.sql import ANSWERS, QUESTIONS
from quaymill.plans.retail.sql import STORE_EVENT_DISTANCES, SURGE_LABELS

CONFIRMED_SURGES = (
    f"SELECT * EXCLUDE (surge_flag) FROM ({SURGE_LABELS}) WHERE surge_flag = 1"
)

STORE_NOTIFICATIONS = f"""
SELECT event_id, store_id, distance_km, event_type, severity, alert_time AS active_from, alert_time + 7 AS active_until
FROM ({STORE_EVENT_DISTANCES}) WHERE distance_km < 500 AND alert_time IS NOT NULL"""

STORED_DOCUMENTS = f"""
SELECT row_index, topic AS title, draft AS body, link FROM ({PUBLISHING_OUTCOMES}) WHERE status = 'completed'"""

DAILY_ANSWER_COUNTS = f"""
SELECT org_id, asked_at::DATE AS asked_on, count(*) AS questions, count(*) FILTER (answers.answered) AS answered,
       count(*) FILTER (NOT answers.answered) AS declined, avg(best_score) AS mean_best_score
FROM ({ANSWERS}) answers JOIN ({QUESTIONS}) USING (question_id)
GROUP BY org_id, asked_on"""

DAILY_CHAT_METRICS = f"""
SELECT started_at::DATE AS started_on, bot_release, count(*) AS conversations,
       count(*) FILTER (outcome IN ('confirmed', 'rescheduled', 'cancelled')) AS successes,
       count(*) FILTER (outcome = 'abandoned') AS abandoned, count(*) FILTER (escalated) AS escalations,
       count(*) FILTER (safety_flag) AS safety_flags, avg(csat) FILTER (csat BETWEEN 1 AND 5) AS mean_csat
FROM ({PATIENT_CHATS}) GROUP BY started_on, bot_release"""

COLLISION_COUNTS = f"""
SELECT slot_id, booking_id, resource_id, count(*) AS collisions, min(overlap_start) AS first_overlap
FROM (SELECT *, unnest([slot_a, slot_b]) AS slot_id, unnest([booking_a, booking_b]) AS booking_id
      FROM ({DOUBLE_BOOKINGS}))
GROUP BY ALL"""

ACTIVE_SESSIONS = f"""
WITH said AS (
    SELECT conv_id, org_id, turn.role, turn.ts,
           coalesce(turn.ts - lag(turn.ts) OVER (PARTITION BY conv_id ORDER BY turn.ts) > INTERVAL 300 SECONDS, true)
               AS after_silence
    FROM (SELECT conv_id, org_id, unnest(turns) AS turn FROM ({PATIENT_CHATS})) WHERE turn.ts IS NOT NULL
)
SELECT conv_id, min(ts) AS session_start, max(ts) AS session_end, org_id, count(*) AS turn_count,
       count(*) FILTER (role = 'user') AS user_turns, count(*) FILTER (role = 'staff') > 0 AS staff_joined
FROM (SELECT *, sum(after_silence::INT) OVER (PARTITION BY conv_id ORDER BY ts) AS session_no FROM said)
GROUP BY conv_id, org_id, session_no"""
