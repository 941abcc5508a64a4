"""Date and time parsing and arithmetic for report timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Regex patterns for the components of an ISO 8601 date-time.
_DATE_HOUR_MINUTE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _is_digit(text: Column, position: int) -> Column:
    return F.substring(text, position, 1).between("0", "9")


def _has_padded_date(text: Column) -> Column:
    """Check for a ``yyyy-MM-dd`` prefix, as Spark's casts also accept 2024, 2024-1-5 and year 0."""
    has_date_separators = (F.instr(text, "-") == 5) & (F.locate("-", text, 6) == 8)
    return has_date_separators & _is_digit(text, 10) & ~text.startswith("0000")


def written_day(text: Column) -> Column:
    """Parse a timestamp's leading ``yyyy-MM-dd`` date, ignoring its time zone; null if invalid."""
    trimmed = F.trim(text)
    return F.when(_has_padded_date(trimmed), trimmed).try_cast("date")


def _normalize_and_cast_timestamp(text: Column) -> Column:
    """Fill in missing seconds and time zone, then cast without relying on Spark's defaults."""
    normalized = (
        F.when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
    )
    return normalized.try_cast("timestamp")


def instant(text: Column) -> Column:
    """Parse an ISO 8601 date-time, assuming UTC if it has no time zone; null if invalid."""
    # Fast path: nearly all timestamps are whole-second UTC and need no regex or time zone lookup.
    has_time_separators = (F.instr(text, ":") == 14) & (F.locate(":", text, 15) == 17)
    ends_in_seconds = _is_digit(text, 19) & F.substring(text, 20, 2).isin("", "Z")
    is_whole_second_utc = has_time_separators & ends_in_seconds & _has_padded_date(text)
    naive_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    since_epoch = naive_ts - F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = F.timestamp_seconds(since_epoch.cast("long"))
    return F.when(is_whole_second_utc, utc_ts).otherwise(
        _normalize_and_cast_timestamp(F.trim(text))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
