"""UTC date and time helpers. They use epoch values and are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.functions.text import literal

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?+"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?+)"

# An ISO-8601 timestamp with seconds and offset, which casts identically in any session time zone.
ISO_TIMESTAMP_PATTERN = _TO_MINUTE + _SECONDS + _OFFSET


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def to_epoch_day(day: date | str) -> int:
    """Return days since the epoch. Unlike ``date``, supports years 0 and 10000 from bad clocks."""
    return int(np.datetime64(str(day).removeprefix("+"), "D").astype(int))


def today() -> date:
    return datetime.now(UTC).date()


def period_number(timestamp: str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return F.expr(_period_number_sql(timestamp, period))


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int({_period_number_sql(timestamp, DAY)}))")


def utc_hour(timestamp: str) -> Column:
    return F.expr(f"int(pmod({_period_number_sql(timestamp, HOUR)}, 24))")


def utc_hours(timestamps: str) -> Column:
    """Return the ``utc_hour`` of each timestamp in an array, as a one-byte integer."""
    return F.expr(
        f"transform({timestamps}, one -> tinyint(pmod({_period_number_sql('one', HOUR)}, 24)))"
    )


def hour_start(timestamp: str) -> Column:
    return F.expr(
        f"timestamp_micros({_period_number_sql(timestamp, HOUR)} * {to_micros(HOUR)})"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_within(
    timestamp: Column | str, duration: timedelta, end: Column | str
) -> Column:
    """Check whether the timestamp is in ``(end - duration, end]``."""
    return micros_between(timestamp, end).between(0, to_micros(duration) - 1)


def as_minutes(microseconds: Column) -> Column:
    return microseconds / to_micros(timedelta(minutes=1))


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``2025-02-03 07:00:00+00``, with 3 or 6 fractional digits as needed."""
    whole_seconds = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    fraction = f"pmod(unix_micros({timestamp}), 1000000)"
    digits = f"left(lpad(string({fraction}), 6, '0'), if({fraction} % 1000 = 0, 3, 6))"
    return F.expr(
        f"string({whole_seconds}) || if({fraction} = 0, '', '.' || {digits}) || '+00'"
    )


def parse_iso_timestamp_sql(text: str) -> str:
    """Build SQL that parses an ISO-8601 timestamp, defaulting to UTC; other text gives null.

    A plain cast would also accept dates, years and zone names, and would use the session time zone.
    """
    full = literal(rf"^{ISO_TIMESTAMP_PATTERN}\z")
    short = literal(rf"^{_TO_MINUTE}(?:{_SECONDS})?{_OFFSET}?\z")
    no_seconds = literal(f"^({_TO_MINUTE})(?!:)")
    no_offset = literal(r"(T[\d:.]+)\z")
    normalized = f"regexp_replace(regexp_replace({text}, {no_seconds}, '$1:00'), {no_offset}, '$1Z')"
    cases = f"WHEN {text} RLIKE {full} THEN {text} WHEN {text} RLIKE {short} THEN {normalized}"
    return f"try_cast(CASE {cases} END AS TIMESTAMP_LTZ)"


def _period_number_sql(timestamp: str, period: timedelta) -> str:
    return f"floor(unix_seconds({timestamp}) / {literal(period.total_seconds())})"
