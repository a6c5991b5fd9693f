"""UTC date and time functions, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    format_string,
    lpad,
    pmod,
    unix_seconds,
    weekday,
    when,
)

from aerolake.functions.numeric import clamp, floor_div

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00, 9999-12-31T23:59:59 and 2100-01-01T00:00:00.
_FIRST_ISO_SECOND = -62_135_596_800
_LAST_ISO_SECOND = 253_402_300_799
MAX_PLAUSIBLE_EPOCH = 4_102_444_800


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return seconds.between(_FIRST_ISO_SECOND, _LAST_ISO_SECOND)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(unix_seconds(instant))


def utc_hour(instant: Column) -> Column:
    """Return the UTC hour of a timestamp as a zero-padded string, ``00`` to ``23``."""
    return lpad(
        floor(pmod(unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
            "string"
        ),
        2,
        "0",
    )


def weekday_number(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(date) - 1).cast("long")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds as text like ``2024-03-04T00:11:21+00:00``.

    An unset clock (null or 0) and a year outside 1 to 9999 give ``?``.
    """
    formatted = format_string(
        "%sT%02d:%02d:%02d+00:00",
        epoch_to_date(seconds).cast("string"),
        floor(pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR),
        floor(pmod(seconds, SECONDS_PER_HOUR) / 60),
        pmod(seconds, 60),
    )
    return when((seconds != 0) & is_valid_epoch(seconds), formatted).otherwise("?")


def epoch_to_period(seconds: Column, period_seconds: int) -> Column:
    """Bucket epoch seconds into periods of ``period_seconds``, returning an index to use as a partition value.

    Implausible timestamps before 1970 or after 2100 are clamped to the first and last period. This
    preserves chronological order while bounding the number of partitions.
    """
    return floor_div(clamp(seconds, 0, MAX_PLAUSIBLE_EPOCH), period_seconds)
