"""Sensor timestamp parsing and UTC date arithmetic. Durations are in seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions.binding import as_column, reusable

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

DATE_PARTS = ("year", "month", "day")

_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = (
    rf"^ *(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}? *\z"
)


@reusable
def event_time(text: Column | str) -> Column:
    """Parse a sensor timestamp string, returning null if it is invalid.

    Requires a full ISO date and time, with optional fractional seconds and offset (UTC by
    default). Spark's cast alone would also accept partial values such as a bare year.
    """
    text = as_column(text)
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    zoned_text = F.when(
        is_utc_session | text.rlike(rf"{_TIMEZONE_PATTERN} *\z"), text
    ).otherwise(F.concat(F.rtrim(text), F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp"))


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(micros))


@reusable
def slot(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


@reusable
def slot_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of width ``seconds`` containing ``time``."""
    return F.timestamp_seconds(slot(time, seconds) * seconds)


@reusable
def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(time, DAY).cast("int"))


@reusable
def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(slot(time, HOUR), F.lit(24)).cast("int")


def hour_of_day_bitmask(time: Column | str) -> Column:
    """Aggregate timestamps into a 24-bit mask with a bit set for each UTC hour present."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), utc_hour(time)))


def count_distinct_hours_of_day(time: Column | str) -> Column:
    """Count the distinct UTC hours of day in a group."""
    return F.bit_count(hour_of_day_bitmask(time))


@reusable
def day_fraction(time: Column | str) -> Column:
    """Return the fraction of the UTC day elapsed at a timestamp, in [0, 1)."""
    return F.pmod(F.unix_micros(time), F.lit(DAY * MICROS_PER_SECOND)) / (
        DAY * MICROS_PER_SECOND
    )


@reusable
def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end``, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Split a date into ``year``, ``month`` and ``day`` columns for ``withColumns``."""
    return dict(zip(DATE_PARTS, (F.year(date), F.month(date), F.dayofmonth(date))))


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns."""
    return F.make_date(*DATE_PARTS)
