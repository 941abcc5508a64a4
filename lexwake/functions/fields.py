"""Typed parsers for the string columns of a position log. Each returns null for invalid input.

The parsers are cached because building one takes hundreds of calls into the JVM.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexwake.functions import times
from lexwake.functions.numbers import (
    parse_float32,
    number,
    null_outside_half_open_range,
    null_outside_closed_range,
)

# Sentinel values that a transponder sends when a measurement is unavailable.
SPEED_NOT_AVAILABLE = 102.3
COURSE_NOT_AVAILABLE = 360
HEADING_NOT_AVAILABLE = 511

# Codes of the main navigational statuses.
STATUS = {
    "engine": "0",
    "anchored": "1",
    "moored": "5",
    "fishing": "7",
    "sailing": "8",
    "undefined": "15",
}


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


@cache
def day() -> Column:
    """Parse the report's date as written, without time zone conversion."""
    return times.written_day(F.col("timestamp"))


@cache
def instant() -> Column:
    """Parse the timestamp at which the position was recorded."""
    return times.instant(F.col("timestamp"))


def position_text() -> Column:
    """Concatenate the raw longitude and latitude with a comma, skipping nulls."""
    return F.concat_ws(",", "longitude", "latitude")


@cache
def longitude() -> Column:
    """Parse the longitude in degrees east."""
    return null_outside_closed_range(number(F.col("longitude")), -180, 180)


@cache
def latitude() -> Column:
    """Parse the latitude in degrees north."""
    return null_outside_closed_range(number(F.col("latitude")), -90, 90)


@cache
def speed() -> Column:
    """Parse the speed over ground in knots."""
    return null_outside_half_open_range(
        number(F.col("speedoverground")), SPEED_NOT_AVAILABLE
    )


@cache
def course() -> Column:
    """Parse the course over ground (direction of travel) in degrees."""
    return null_outside_half_open_range(number(F.col("courseoverground")), 360)


@cache
def heading() -> Column:
    """Parse the heading (direction of the bow) in degrees."""
    return null_outside_half_open_range(number(F.col("heading")), 360)


def linear_deviation() -> Column:
    """Return the absolute difference between heading and course, parsed as 32-bit floats.

    There is no wraparound (10 vs. 350 gives 340), and the sentinel 511 is not filtered out.
    """
    return F.abs(
        parse_float32(F.col("heading")) - parse_float32(F.col("courseoverground"))
    )
