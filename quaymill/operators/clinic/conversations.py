"""Booking bot performance metrics from conversation logs. Duplicate deliveries of a conversation are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import ntz_to_date, month_start
from quaymill.functions.ratios import is_true, rate_where
from quaymill.operators.common.ordered import (
    RangePartitionedScan,
    compute_exact_medians,
)
from quaymill.sources.workspace import checkpoint_reliably

# Outcomes that result in an appointment, and outcomes in which the bot completed the patient's request.
BOOKED_OUTCOMES = ("confirmed", "rescheduled")
SUCCESS_OUTCOMES = ("confirmed", "rescheduled", "cancelled")


def filter_patient_sessions(sessions_df: DataFrame) -> DataFrame:
    """Keep conversations with real patients, excluding scripted tests. Does not deduplicate."""
    return sessions_df.filter(F.col("script_id").isNull())


def is_booked() -> Column:
    """Return whether the bot confirmed or rescheduled an appointment."""
    return F.col("outcome").isin(*BOOKED_OUTCOMES)


def _is_success() -> Column:
    return F.col("outcome").isin(*SUCCESS_OUTCOMES)


def _is_abandoned() -> Column:
    return F.col("outcome") == "abandoned"


def _valid_csat() -> Column:
    return F.when(F.col("csat").between(1, 5), F.col("csat"))


def get_conversation_outcomes(sessions_df: DataFrame) -> DataFrame:
    """Return one narrow row per patient conversation, with its ``started_on`` date and outcome columns."""
    outcome_cols = (
        "conv_id",
        "org_id",
        "bot_release",
        "outcome",
        "escalated",
        "escalation_ok",
        "csat",
        "safety_flag",
    )
    return (
        filter_patient_sessions(sessions_df)
        .select(*outcome_cols, ntz_to_date("started_at").alias("started_on"))
        .distinct()
    )


def task_success_aggs() -> list[Column]:
    """Return aggregate expressions for the success and abandonment rates."""
    return [
        rate_where(_is_success()).alias("success_rate"),
        rate_where(_is_abandoned()).alias("abandon_rate"),
    ]


def containment_aggs() -> list[Column]:
    """Return aggregate expressions for the escalation, containment and staff-rated appropriate escalation rates."""
    is_escalated = is_true("escalated")
    return [
        rate_where(is_escalated).alias("escalation_rate"),
        rate_where(_is_success() & ~is_escalated).alias("containment_rate"),
        rate_where(
            F.col("escalation_ok"),
            among=is_escalated & F.col("escalation_ok").isNotNull(),
        ).alias("appropriate_rate"),
    ]


def csat_and_safety_aggs() -> list[Column]:
    """Return aggregate expressions for the medical-advice flag rate and the count and mean of valid CSAT ratings."""
    return [
        rate_where(F.col("safety_flag")).alias("safety_rate"),
        F.count(_valid_csat()).alias("respondents"),
        F.avg(_valid_csat()).alias("mean_csat"),
    ]


def build_scorecard(outcomes: DataFrame) -> DataFrame:
    """Aggregate task success, containment, CSAT and safety metrics by clinic and month."""
    return outcomes.groupBy(
        "org_id", month_start("started_on").alias("month_start")
    ).agg(
        F.count("*").alias("conversations"),
        *task_success_aggs(),
        *containment_aggs(),
        *csat_and_safety_aggs()
    )


def daily_metrics(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcome counts and mean CSAT by day and bot release."""
    return outcomes.groupBy("started_on", "bot_release").agg(
        F.count("*").alias("conversations"),
        F.count_if(_is_success()).alias("successes"),
        F.count_if(_is_abandoned()).alias("abandoned"),
        F.count_if("escalated").alias("escalations"),
        F.count_if("safety_flag").alias("safety_flags"),
        F.avg(_valid_csat()).alias("mean_csat"),
    )


def _measure_effort_per_booking(sessions_df: DataFrame) -> DataFrame:
    """Compute ``turns`` and ``seconds`` per completed booking, ahead of the deduplication shuffle."""
    elapsed_us = F.timestamp_diff(
        "MICROSECOND", F.array_min("turns.ts"), F.array_max("turns.ts")
    )
    return (
        filter_patient_sessions(sessions_df)
        .filter(is_booked() & (F.size("turns.ts") > 0))
        .select(
            "conv_id",
            "org_id",
            "bot_release",
            F.size("turns.ts").alias("turns"),
            (elapsed_us / 1e6).alias("seconds"),
        )
        .dropDuplicates(["conv_id"])
    )


def compute_booking_effort(
    sessions_df: DataFrame, group_cols: Sequence[str] = ("org_id",)
) -> DataFrame:
    """Compute the exact median turn count and duration in seconds of completed bookings."""
    measures_df = _measure_effort_per_booking(sessions_df).unpivot(
        list(group_cols), ["turns", "seconds"], "measure", "amount"
    )

    def pivot_measure(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return (
        compute_exact_medians(measures_df, [*group_cols, "measure"], "amount")
        .groupBy(*group_cols)
        .agg(
            pivot_measure("turns", "count").alias("bookings"),
            pivot_measure("turns", "median").alias("median_turns"),
            pivot_measure("seconds", "median").alias("median_seconds"),
        )
    )


def estimate_booking_effort(
    sessions_df: DataFrame,
    group_cols: Sequence[str] = ("bot_release",),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate the median and p90 duration and the median turn count of bookings with timestamps.

    Percentiles come from mergeable sketches with a rank error of ``1 / accuracy``.
    """
    duration_percentiles = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (
        _measure_effort_per_booking(sessions_df)
        .dropna(subset=["seconds"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("bookings"),
            duration_percentiles[0].alias("median_seconds"),
            duration_percentiles[1].alias("p90_seconds"),
            F.percentile_approx("turns", 0.5, accuracy)
            .cast("double")
            .alias("median_turns"),
        )
    )


def compare_release_results(sessions_df: DataFrame) -> DataFrame:
    """Classify each test script as passed, regressed, fixed or failing in every release after the first.

    Uses each script's latest run per release. A script that was not run is treated as not passing.
    """
    run_result = F.struct(
        "outcome", (F.col("outcome") == F.col("script_goal")).alias("passed")
    )
    latest_runs_df = checkpoint_reliably(
        sessions_df.dropna(subset=["script_id"])
        .groupBy("script_id", "bot_release")
        .agg(F.max_by(run_result, F.struct("started_at", "conv_id")).alias("run"))
    )
    release_scan = RangePartitionedScan(
        latest_runs_df.select("bot_release").distinct(), "bot_release"
    )
    totals = release_scan.add_running_totals(step=F.lit(1))
    previous_releases_df = release_scan.rows.select(
        (F.col("step") + 1).alias("step"),
        F.col("bot_release").alias("previous_release"),
    )
    release_pairs_df = release_scan.rows.join(previous_releases_df, "step")
    current_passed = is_true("run.passed")
    previous_passed = is_true("previous.passed")
    verdict = (
        F.when(current_passed & previous_passed, "passed")
        .when(previous_passed, "regressed")
        .when(current_passed, "fixed")
        .otherwise("failing")
    )
    return (
        latest_runs_df.select("script_id")
        .distinct()
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(totals["step"]))))
        .join(release_pairs_df, "step")
        .join(latest_runs_df, ["script_id", "bot_release"], "left")
        .join(
            latest_runs_df.toDF("script_id", "previous_release", "previous"),
            ["script_id", "previous_release"],
            "left",
        )
        .select(
            "script_id",
            "bot_release",
            "previous_release",
            "run.outcome",
            F.col("previous.outcome").alias("previous_outcome"),
            verdict.alias("verdict"),
        )
    )
