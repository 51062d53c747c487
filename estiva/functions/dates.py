"""Strict date parsing and UTC calendar arithmetic, independent of the session's time zone."""

from __future__ import annotations

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring_index,
    timestamp_add,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from estiva.functions.columns import concat_parts

SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"(?:{_YEAR}-\d\d?-\d\d?|\d\d?/\d\d?/{_YEAR})"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


class SlashDateOrder(Enum):
    """Day and month order for slash-separated dates such as ``1/2/2024``."""

    DAY_FIRST = auto()
    MONTH_FIRST = auto()


def parse_date(
    text: Column, slashes: SlashDateOrder = SlashDateOrder.DAY_FIRST
) -> Column:
    """Parse a ``yyyy-M-d`` or slash-separated date, optionally followed by spaces and ``H:m:s``.

    Returns null if the date or time is invalid, or if there are leading or trailing characters.
    """
    return when(
        _is_well_formed(text, " +"), _extract_date_part(text, slashes)
    ).try_cast("date")


def parse_timestamp(
    text: Column, slashes: SlashDateOrder = SlashDateOrder.MONTH_FIRST
) -> Column:
    """Parse the formats accepted by ``parse_date`` as a UTC timestamp.

    Also accepts ``T`` as the time separator. A missing time defaults to midnight.
    """
    normalized = replace(text, lit("T"), lit(" "))
    time = when(text.contains(":"), substring_index(normalized, " ", -1)).otherwise(
        "0:0:0"
    )
    utc_text = concat_parts(_extract_date_part(normalized, slashes), " ", time, "Z")
    return when(_is_well_formed(text, "(?: +|T)"), utc_text).try_cast("timestamp")


def parse_year_first_timestamp(text: Column) -> Column:
    """Parse like ``parse_timestamp``, but trim spaces and return null for slash-separated dates."""
    return when(~text.contains("/"), parse_timestamp(trim(text)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def _is_well_formed(text: Column, time_separator: str) -> Column:
    return text.rlike(rf"\A{_DATE}(?:{time_separator}{_TIME})?\z")


def _extract_date_part(text: Column, slashes: SlashDateOrder) -> Column:
    """Extract a year-first date from well-formed text. Substrings are far cheaper than a regex."""
    date = substring_index(text, " ", 1)
    first = substring_index(text, "/", 1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    month, day = (
        (second, first) if slashes is SlashDateOrder.DAY_FIRST else (first, second)
    )
    reordered = concat_ws("-", substring_index(date, "/", -1), month, day)
    return when(text.contains("/"), reordered).otherwise(date)
