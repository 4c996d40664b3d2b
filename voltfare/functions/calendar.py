"""Parsing and bucketing of ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltfare.functions.numeric import as_column, to_indicator

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_ABBREVIATIONS = tuple(name[:3].lower() for name in DAY_NAMES)
MONTH_ABBREVIATIONS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Hour range of each time-of-day bucket, in chronological order.
TIMES_OF_DAY = {
    "night": range(0, 6),
    "morning": range(6, 12),
    "afternoon": range(12, 17),
    "evening": range(17, 22),
    "late_night": range(22, 24),
}

# Partition date for rows with a null timestamp, chosen so that they sort last.
NULL_DATE_SENTINEL = date.max

EPOCH = datetime(1970, 1, 1)

_EXPORT_TIME_PATTERN = (
    rf"(?i)\A(?:{'|'.join(DAY_ABBREVIATIONS)}), \d\d? (?:{'|'.join(MONTH_ABBREVIATIONS)}) (?!0000)\d{{4}} "
    r"\d\d:\d\d:\d\d GMT\z"
)


def parse_export_time(text: Column | str) -> Column:
    """Read text like ``Tue, 04 Mar 2025 09:08:07 GMT``, in any case; null if it is no such time.

    The weekday is not checked against the date. Only the day varies in width, so the other
    fields are cut out by their distance from the end.
    """
    day = F.rtrim(F.substring(text, 6, 2))
    month = F.find_in_set(
        F.lower(F.substring(text, -21, 3)), F.lit(",".join(MONTH_ABBREVIATIONS))
    )
    year = F.substring(text, -17, 4)
    time_part = F.substring(text, -12, 8)
    iso = F.concat_ws(" ", F.concat_ws("-", year, month.cast("string"), day), time_part)
    return F.when(
        as_column(text).rlike(_EXPORT_TIME_PATTERN), iso.try_cast("timestamp_ntz")
    )


def export_day_key(text: Column | str) -> Column:
    """Return a string key shared by all valid export timestamps of a day, without parsing them."""
    day = F.substring(text, 6, F.length(text) - len("Tue,  09:08:07 GMT"))
    return F.ltrim(F.lower(day), F.lit("0"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since :data:`EPOCH`."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(EPOCH)).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return timestamp_ntz_literal(EPOCH) + micros * F.expr("INTERVAL '0.000001' SECOND")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, with one-second precision."""
    return (as_column(end) - as_column(start)).cast("bigint") / 3600


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp``, or :data:`NULL_DATE_SENTINEL` if it is null."""
    return F.coalesce(F.to_date(timestamp), F.lit(NULL_DATE_SENTINEL))


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return to_indicator(F.weekday(timestamp) >= DAY_ABBREVIATIONS.index("sat"))


def label_hours(hour: Column | str, labels: Mapping[str, Iterable[int]]) -> Column:
    """Return the label whose hours include ``hour``, or null if there is no match."""
    hour = as_column(hour)
    return F.coalesce(
        *(F.when(hour.isin(*hours), label) for label, hours in labels.items())
    )


def category_ordinal(label: Column | str, labels: Iterable[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``, for sorting ordered categories."""
    return F.array_position(F.lit(list(labels)), as_column(label)).cast("int")
