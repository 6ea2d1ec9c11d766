"""Expressions for timezone-naive UTC timestamps, all independent of the session time zone."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lpad,
    regexp_replace,
    split,
    trunc,
    try_element_at,
    unix_micros,
    when,
)

from presstone.functions.binding import evaluate_once

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

# RFC 822 month and time zone abbreviations. Each zone maps to a fixed offset all year round.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_ZONE_OFFSETS = {
    "GMT": "+00:00",
    "UT": "+00:00",
    "UTC": "+00:00",
    "Z": "+00:00",
    "EST": "-05:00",
    "EDT": "-04:00",
    "CST": "-06:00",
    "CDT": "-05:00",
    "MST": "-07:00",
    "MDT": "-06:00",
    "PST": "-08:00",
    "PDT": "-07:00",
}

_OFFSET = r"[+-]\d\d:?\d\d"
_ISO_DAY = r"\A\d{4}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DAY}T\d\d:\d\d:\d\d(?:\.\d+)?"
_RFC_822 = (
    rf"\A(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?(\d\d?) ({'|'.join(_MONTHS)}) (\d{{4}})"
    rf" (\d\d:\d\d)(?::(\d\d))? ({_OFFSET}|{'|'.join(_ZONE_OFFSETS)})\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would use the system time zone."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return timestamp - timestamp_literal(_EPOCH)


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / 3600


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return trunc(truncate_to_day(column), "week")


def normalize_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 or RFC 822 string to UTC; return null for other formats or invalid dates.

    For ISO strings, a missing time defaults to midnight and a missing time zone to UTC.
    """
    zoned_iso = (
        when(text.rlike(rf"{_ISO_TIME}(?:Z|{_OFFSET})\z"), text)
        .when(text.rlike(_RFC_822), _rfc_822_to_iso(text))
        .when(text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_ISO_DAY}\z"), concat(text, lit("T00:00:00Z")))
    )
    return evaluate_once(unix_micros(zoned_iso.try_cast("timestamp_ltz")), _from_micros)


def _from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_micros, max_micros = (
        (bound - _EPOCH) // _MICROSECOND for bound in (datetime.min, datetime.max)
    )
    return when(
        micros.between(min_micros, max_micros),
        timestamp_literal(_EPOCH) + micros * lit(_MICROSECOND),
    )


def _rfc_822_to_iso(text: Column) -> Column:
    months = split(lit(" ".join(_MONTHS)), " ")
    offsets = from_json(lit(json.dumps(_ZONE_OFFSETS)), "MAP<STRING, STRING>")

    def format_iso(parts: Column) -> Column:
        day, month, year, hour_minute, seconds, zone = (parts[n] for n in range(6))
        return concat(
            concat_ws("-", year, array_position(months, month).cast("string"), day),
            lit("T"),
            concat_ws(":", hour_minute, lpad(seconds, 2, "0")),
            coalesce(try_element_at(offsets, zone), zone),
        )

    return evaluate_once(
        split(regexp_replace(text, _RFC_822, "$1 $2 $3 $4 $5 $6"), " "), format_iso
    )
