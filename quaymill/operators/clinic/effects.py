"""Estimate the effect of booking through the bot on no-shows and cancellations, controlling for clinic and month.

Clinics differ in both bot usage and patient attendance, so pooled rates are confounded. The bot is therefore compared
with the other channels within each (clinic, month) stratum, and the risk differences are averaged using
Mantel-Haenszel (1959) weights.

Confidence intervals use a Poisson bootstrap. Giving each booking a Poisson(1) weight is equivalent to drawing each
stratum count from a Poisson distribution, so the bookings are scanned once and only their counts are resampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import month_start
from quaymill.functions.ratios import is_true
from quaymill.operators.clinic.bookings import BOOKING_KEY, TERMINAL_STATUSES
from quaymill.sources.workspace import materialized

UNATTENDED_STATUSES = ("no_show", "cancelled")
# Fixed-point resolution of the resampled sums, which makes them independent of summation order.
RESOLUTION = 2.0**-20


@dataclass(frozen=True)
class BootstrapSettings:
    """The number of bootstrap ``resamples``, the confidence level (``coverage``) and the random ``seed``."""

    resamples: int = 2000
    coverage: float = 0.95
    seed: int = 42


def count_bookings_by_stratum(calendar: DataFrame) -> DataFrame:
    """Count ``bot`` and ``other`` bookings by ``TERMINAL_STATUSES`` for each clinic and month that has both kinds."""
    via_bot = is_true(F.col("channel") == "bot").alias("via_bot")
    terminal_df = calendar.dropna(subset=["booking_id"]).filter(
        F.col("status").isin(*TERMINAL_STATUSES)
    )
    bookings = terminal_df.select(
        *BOOKING_KEY,
        "org_id",
        month_start("start_ts").alias("month"),
        via_bot,
        "status"
    ).distinct()

    def count_by_status(condition: Column) -> Column:
        return F.array(
            *[
                F.count_if(condition & (F.col("status") == status))
                for status in TERMINAL_STATUSES
            ]
        )

    strata = bookings.groupBy("org_id", "month")
    strata = strata.agg(
        count_by_status(F.col("via_bot")).alias("bot"),
        count_by_status(~F.col("via_bot")).alias("other"),
    )
    return strata.filter((F.array_max("bot") > 0) & (F.array_max("other") > 0))


def estimate_follow_through_effect(
    calendar: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Estimate the bot's ``effect`` on no-show and cancellation rates, with bounds ``ci_low`` and ``ci_high``.

    All three are null if no stratum has both kinds of booking. Each stratum's draws are seeded by its clinic and month,
    so the result is deterministic regardless of row order or partitioning.
    """
    strata = materialized(count_bookings_by_stratum(calendar))
    n_bot, n_other = (
        sum(F.col(group)[i] for i in range(len(TERMINAL_STATUSES)))
        for group in ("bot", "other")
    )

    def sum_over_strata(numerator: Column) -> Column:
        return F.sum((numerator / (n_bot + n_other)).cast("decimal(28, 15)")).cast(
            "double"
        )

    def estimate_effect(status: str) -> Column:
        i = TERMINAL_STATUSES.index(status)
        weighted_diff = sum_over_strata(
            n_other.cast("double") * F.col("bot")[i]
            - n_bot.cast("double") * F.col("other")[i]
        )
        risk_diff = F.try_divide(
            weighted_diff, sum_over_strata(n_bot.cast("double") * n_other)
        )
        return F.struct(F.lit(status).alias("status"), risk_diff.alias("effect"))

    sample_sizes = {
        "strata": F.count("*"),
        "bot_bookings": F.sum(n_bot),
        "other_bookings": F.sum(n_other),
    }
    effects = F.array(*map(estimate_effect, UNATTENDED_STATUSES)).alias("effects")
    totals = strata.agg(
        *[
            F.coalesce(size, F.lit(0)).alias(name)
            for name, size in sample_sizes.items()
        ],
        effects
    )
    estimates = totals.select(*sample_sizes, F.inline("effects")).join(
        _compute_confidence_intervals(strata, bootstrap), "status", "left"
    )
    return estimates.select("status", *sample_sizes, "effect", "ci_low", "ci_high")


def _compute_confidence_intervals(
    strata: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    unattended_idx = [TERMINAL_STATUSES.index(status) for status in UNATTENDED_STATUSES]

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + len(UNATTENDED_STATUSES), bootstrap.resamples), np.int64)
        for batch in batches:
            for seed, *counts in zip(*batch.to_pydict().values()):
                means = np.repeat(
                    np.array(counts)[..., None], bootstrap.resamples, axis=2
                )
                bot, other = (
                    np.random.default_rng(seed % 2**64)
                    .poisson(means)
                    .astype(np.float64)
                )
                n_bot = bot.sum(axis=0)
                n_other = other.sum(axis=0)
                terms = np.vstack(
                    [
                        n_bot * n_other,
                        n_other * bot[unattended_idx] - n_bot * other[unattended_idx],
                    ]
                )
                sums += np.rint(
                    terms / np.maximum(n_bot + n_other, 1) / RESOLUTION
                ).astype(np.int64)
        for status, weighted_diff in zip(UNATTENDED_STATUSES, sums[1:]):
            keys = {
                "status": [status] * bootstrap.resamples,
                "resample": np.arange(bootstrap.resamples),
            }
            yield pa.record_batch({**keys, "weight": sums[0], "excess": weighted_diff})

    tail_prob = (1 - bootstrap.coverage) / 2
    return (
        strata.select(
            F.xxhash64(F.lit(bootstrap.seed), "org_id", "month").alias("seed"),
            "bot",
            "other",
        )
        .mapInArrow(
            resample_partition, "status string, resample long, weight long, excess long"
        )
        .groupBy("status", "resample")
        .agg(F.try_divide(F.sum("excess"), F.sum("weight")).alias("effect"))
        .groupBy("status")
        .agg(
            F.percentile("effect", tail_prob).alias("ci_low"),
            F.percentile("effect", 1 - tail_prob).alias("ci_high"),
        )
    )
