"""Parse timestamps by inferring each file's date format from its values.

There is no fixed list of formats. Each value is split into three date fields, their separators and
a time. Each field order that gives a valid date yields a candidate *layout*, such as ``d/M/yyyy``
or ``MMM d, yy``, and the layout matching the most values in the file is selected. An ambiguous
date like ``01/02/2024`` is therefore parsed consistently with the file's unambiguous dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    find_in_set,
    floor,
    instr,
    isnotnull,
    last_day,
    length,
    lit,
    lower,
    make_date,
    pmod,
    posexplode,
    regexp_replace,
    repeat,
    split,
    substring,
    timestamp_micros,
    trim,
    unix_date,
    when,
)

from estiva.functions.dates import SECONDS_PER_DAY
from estiva.operators.joins import salted_join
from estiva.operators.versions import get_first_per_key
from estiva.session import materialize

# English and Portuguese month names, and English weekday names. Only full names and three-letter
# abbreviations are recognized.
MONTH_NAMES = (
    "january february march april may june july august september october november december",
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro",
)
WEEKDAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday"

# Candidate orderings of year, month and day. Ties go to the earlier entry.
FIELD_ORDERS = ["Mdy", "dMy", "yMd"]

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

MAX_OFFSET_MINUTES = 18 * 60

_WEEKDAY_PATTERN = "(?:(?:{}),? )?".format(
    "|".join(f"{day}|{day[:3]}" for day in WEEKDAY_NAMES.split())
)
_FIELD_PATTERN = r"(\d{4}|\d\d?|\p{L}{3,9})"
_DATE_PATTERN = (
    rf"{_FIELD_PATTERN}([-/.]| de | ){_FIELD_PATTERN}(\2|,\2(?<=, )){_FIELD_PATTERN}"
)
_CLOCK_PATTERN = r"(\d\d?)[:h](\d\d?)(?::(\d\d?(?:\.\d{1,9})?))?(?: ?([ap]m))?"
_TIMEZONE_PATTERN = r"(?: ?(?:z|utc|gmt|([+-])(\d\d)(?::?(\d\d))?))?"
_TIME_PATTERN = rf"(?:(?:,? |t){_CLOCK_PATTERN}{_TIMEZONE_PATTERN})?"
_PATTERNS = (
    rf"\A{_WEEKDAY_PATTERN}{_DATE_PATTERN}{_TIME_PATTERN}\z",
    rf"\A{_WEEKDAY_PATTERN}(\d\d?)()(\p{{L}}{{3,9}})()(\d{{4}}|\d\d){_TIME_PATTERN}\z",
    rf"\A{_WEEKDAY_PATTERN}(\d{{4}})()(\d\d)()(\d\d){_TIME_PATTERN}\z",
    rf"\A(\d{{4}})()(\d\d)()(\d\d)[ t]?(\d\d)(\d\d)(\d\d)?(){_TIMEZONE_PATTERN}\z",
)

# Capture group names, in the order shared by all patterns.
_CAPTURE_GROUPS = (
    "a gap_1 b gap_2 c hour minute second half sign offset_hour offset_minute".split()
)


def infer_timestamps(
    rows: DataFrame, text: str, file: str, mixed: bool = False
) -> DataFrame:
    """Add the inferred ``layout`` and the ``parsed_at`` timestamp, null for non-matching values.

    Every layout accepts an optional 12- or 24-hour time, assumed UTC unless it has an offset. With
    ``mixed``, a layout is inferred per file and separator style instead of per file.
    """
    tokenized = materialize(_extract_date_fields(rows, text))
    group_keys = [file, "_gaps"] if mixed else [file]
    layout_scores = (
        tokenized.where(isnotnull("_micros"))
        .groupBy(file, "_fields", "_gaps")
        .count()
        .select("*", posexplode(lit(FIELD_ORDERS)).alias("preference", "_order"))
        .transform(_with_epoch_days)
        .groupBy(
            *group_keys, _build_date_format().alias("layout"), "_order", "preference"
        )
        .agg((-F.sum(when(isnotnull("_days"), col("count")))).alias("minus_votes"))
        .where(isnotnull("minus_votes"))
    )
    best_layouts = get_first_per_key(
        layout_scores, group_keys, ["minus_votes", "preference", "layout"]
    )
    timestamp = timestamp_micros(
        col("_days") * (SECONDS_PER_DAY * 10**6) + col("_micros")
    )
    return (
        salted_join(
            tokenized,
            materialize(best_layouts.drop("minus_votes", "preference")),
            group_keys,
            "left",
        )
        .transform(_with_epoch_days)
        .withColumn("parsed_at", when(_build_date_format() == col("layout"), timestamp))
        .select(*rows.columns, "layout", "parsed_at")
    )


def _extract_date_fields(rows: DataFrame, text: str) -> DataFrame:
    """Add the three date ``_fields``, their separators in ``_gaps`` and the time in ``_micros``."""
    value = col("_plain")
    replacement = ";".join(
        f"${group_no}" for group_no in range(1, len(_CAPTURE_GROUPS) + 1)
    )
    matches = [
        when(value.rlike(p), regexp_replace(value, p, replacement)) for p in _PATTERNS
    ]
    normalized = rows.withColumn(
        "_plain", regexp_replace(lower(trim(text)), "  +", " ")
    )
    return normalized.withColumn("_parts", split(coalesce(*matches), ";")).select(
        *rows.columns,
        array(*map(_get_capture_group, ("a", "b", "c"))).alias("_fields"),
        array(*map(_get_capture_group, ("gap_1", "gap_2"))).alias("_gaps"),
        _time_in_micros().alias("_micros"),
    )


def _with_epoch_days(rows: DataFrame) -> DataFrame:
    """Add ``_days`` since the Unix epoch, or null if the fields aren't a valid date in ``_order``."""
    raw_parts = {
        f"_{name}": element_at("_fields", instr("_order", name)) for name in "yMd"
    }
    y, m, d = map(col, raw_parts)
    expanded_year = pmod(_parse_int(y) - CENTURY_PIVOT, 100) + CENTURY_PIVOT + 1900
    is_two_digit_year = (length(y) == 2) & col("_order").endswith("y")
    parsed_parts = {
        "_year": when(length(y) == 4, _parse_int(y)).when(
            is_two_digit_year, expanded_year
        ),
        "_month": when(length(m) <= 2, _parse_int(m)).otherwise(_parse_month_name(m)),
        "_day": when(length(d) <= 2, _parse_int(d)),
    }
    year, month, day = map(col, parsed_parts)
    month_start = when(
        (year > 0) & month.between(1, 12), make_date(year, month, lit(1))
    )
    epoch_days = when(
        day.between(1, F.day(last_day(month_start))), unix_date(month_start) + day - 1
    )
    return (
        rows.withColumns(raw_parts)
        .withColumns(parsed_parts)
        .withColumn("_days", epoch_days)
    )


def _build_date_format() -> Column:
    """Build the date format, such as ``d/M/yyyy``, for the fields when parsed in ``_order``."""
    separators = col("_gaps")

    def build_token(index: int) -> Column:
        """Use one pattern letter, two for a year or undelimited field, plus two for a long field."""
        letter = substring("_order", index + 1, 1)
        is_long = length(col("_fields")[index]) > 2
        is_padded = (letter == "y") | ((separators[0] == "") & ~is_long)
        return repeat(letter, 1 + is_padded.cast("int") + 2 * is_long.cast("int"))

    return concat(
        build_token(0), separators[0], build_token(1), separators[1], build_token(2)
    )


def _parse_month_name(month_name: Column) -> Column:
    names = " ".join(MONTH_NAMES).split()
    position = find_in_set(
        month_name, lit(",".join([*names, *[name[:3] for name in names]]))
    )
    return when(position > 0, (position - 1) % 12 + 1)


def _time_in_micros() -> Column:
    """Return microseconds since midnight UTC: 0 if the time is missing, null if it is invalid."""
    hour, minute, offset_hour, offset_minute = (
        coalesce(_parse_int(_get_capture_group(name)), lit(0))
        for name in ("hour", "minute", "offset_hour", "offset_minute")
    )
    second = concat(lit("0"), _get_capture_group("second")).cast("decimal(12,9)")
    am_pm = _get_capture_group("half")
    pm_hours = (am_pm == "pm").cast("int") * 12
    hour = when(am_pm == "", hour).when(hour.between(1, 12), hour % 12 + pm_hours)
    offset = (offset_hour * 60 + offset_minute) * when(
        _get_capture_group("sign") == "-", -1
    ).otherwise(1)
    micros = floor(((hour * 60 + minute - offset) * 60 + second) * 10**6).cast("bigint")
    is_valid_offset = (offset_minute < 60) & (F.abs(offset) <= MAX_OFFSET_MINUTES)
    return when((hour < 24) & (minute < 60) & (second < 60) & is_valid_offset, micros)


def _parse_int(text: Column) -> Column:
    """Parse an integer, checking for a leading digit first because failed casts are slow."""
    return when(F.ascii(text).between(ord("0"), ord("9")), text.try_cast("int"))


def _get_capture_group(name: str) -> Column:
    return col("_parts")[_CAPTURE_GROUPS.index(name)]
