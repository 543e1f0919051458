"""Sessionize conversations into periods of activity separated by inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import ntz_to_date, to_epoch_microseconds
from quaymill.operators.clinic.conversations import filter_patient_sessions

SESSION_GAP_SECONDS = 300
SESSION_COLUMNS = (
    "conv_id",
    "session_start",
    "session_end",
    "org_id",
    "turn_count",
    "user_turns",
    "staff_joined",
)


def explode_timed_turns(sessions_df: DataFrame) -> DataFrame:
    """Explode patient conversations into one row per timestamped turn, keeping duplicate deliveries.

    ``turn`` is the turn's key, and ``instant`` is ``ts`` converted to an event-time timestamp.
    """
    turns_df = filter_patient_sessions(sessions_df).select(
        "*", F.posexplode("turns").alias("position", "said")
    )
    return turns_df.filter(F.isnotnull("said.ts")).select(
        F.struct("conv_id", "position").alias("turn"),
        "org_id",
        ntz_to_date("started_at").alias("started_on"),
        "said.role",
        "said.ts",
        F.timestamp_micros(to_epoch_microseconds("said.ts")).alias("instant"),
    )


def active_sessions(
    turns: DataFrame, silence_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group turns into session windows, starting a new session after a gap longer than ``silence_seconds``.

    ``turns`` is the deduplicated output of ``explode_timed_turns``, either batch or streaming.
    """
    group_cols = [F.col("turn.conv_id").alias("conv_id"), "org_id", "started_on"]
    sessions_df = turns.groupBy(
        *group_cols, F.session_window("instant", f"{silence_seconds} seconds")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("turn_count"),
        F.count_if(F.col("role") == "user").alias("user_turns"),
        (F.count_if(F.col("role") == "staff") > 0).alias("staff_joined"),
    )
    return sessions_df.select(*SESSION_COLUMNS, "started_on")
