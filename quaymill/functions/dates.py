"""Date and timestamp expressions, all independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Date format used in the topic sheet.
SHEET_DATE_FORMAT = "dd/MM/yyyy"

EPOCH = dt.datetime(1970, 1, 1)


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date)


def ntz_to_date(timestamp: Column | str) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(ntz_to_date(date), "month")


def get_month_starts(dates: Iterable[dt.date]) -> set[dt.date]:
    """Return the distinct ``month_start`` values for a collection of Python dates."""
    return {date.replace(day=1) for date in dates}


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if either is null or ``end`` precedes ``start``."""
    return F.when(start <= end, F.sequence(start, end))


def is_in_dates(column: str, dates: Iterable[dt.date]) -> Column:
    """Check whether the column is in ``dates``, using ranges to keep the predicate small and allow pushdown."""
    indexed_dates = enumerate(sorted(set(dates)))
    runs = (
        [date for _, date in run]
        for _, run in groupby(indexed_dates, lambda pair: pair[1].toordinal() - pair[0])
    )
    predicates = [
        f"`{column}` >= DATE '{run[0]}' AND `{column}` <= DATE '{run[-1]}'"
        for run in runs
    ]
    return F.expr(" OR ".join(predicates) or "false")


def utc_literal(time: dt.datetime | None) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would use the system time zone."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def to_epoch_microseconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", utc_literal(EPOCH), timestamp)


def from_epoch_microseconds(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return utc_literal(EPOCH) + microseconds * F.expr("INTERVAL 1 MICROSECOND")


def parse_sheet_date(text: Column) -> Column:
    """Strictly parse ``text`` as a dd/MM/yyyy date, returning null if it is invalid."""
    parts = F.split(text, "/")
    return F.when(
        text.rlike(r"\A\d{2}/\d{2}/(?!0000)\d{4}\z"),
        F.array_join(F.reverse(parts), "-").try_cast("date"),
    )


def get_iana_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names that Spark supports."""
    zone_ids = spark._jvm.java.lang.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    # Java includes its own SystemV zones and omits three fixed-offset IANA zones that Spark accepts.
    return sorted(
        {zone for zone in zone_ids if not zone.startswith("SystemV/")}
        | {"EST", "HST", "MST"}
    )


def valid_timezone_or_null(spark: SparkSession, timezone_col: str) -> Column:
    """Return the value of ``timezone_col`` if it is a valid IANA time zone name, otherwise null."""
    quoted_names = ", ".join(f"'{name}'" for name in get_iana_timezones(spark))
    return F.expr(
        f"CASE WHEN {timezone_col} IN ({quoted_names}) THEN {timezone_col} END"
    )


def to_local_date(utc_timestamp: Column | str, timezone: Column) -> Column:
    """Convert a UTC timestamp to the local date in a valid time zone, accounting for daylight saving time."""
    return ntz_to_date(F.convert_timezone(F.lit("UTC"), timezone, utc_timestamp))
