"""Cast and validate values against relational DDL column types."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from estiva.functions.dates import parse_date, parse_timestamp, utc_date
from estiva.functions.rendering import to_sql_string
from estiva.functions.values import as_number, as_whole_number

_VARCHAR = re.compile(r"VARCHAR\((\d+)\)")

_REJECT_REASONS = {
    "INT": "bad_number",
    "BIGINT": "bad_number",
    "FLOAT": "bad_number",
    "DATE": "bad_date",
    "TIMESTAMP": "bad_date",
}


def stored_as(value: Column, data_type: DataType, ddl_type: str) -> Column:
    """Cast ``value`` to ``ddl_type``, returning null if it is invalid for that type.

    ``INT`` and ``BIGINT`` accept in-range integers, ``FLOAT`` finite numbers, ``DATE`` and
    ``TIMESTAMP`` valid dates, and ``VARCHAR(n)`` up to n characters.
    """
    text = to_sql_string(value, data_type)
    is_numeric = isinstance(data_type, NumericType)
    if ddl_type in ("INT", "BIGINT"):
        integer = when(value % 1 == 0, value) if is_numeric else as_whole_number(text)
        return integer.try_cast(ddl_type)
    if ddl_type == "FLOAT":
        number = value.cast("double")
        return (
            when(F.abs(number) < float("inf"), number)
            if is_numeric
            else as_number(text)
        )
    if ddl_type == "DATE":
        return as_date(value, data_type)
    if ddl_type == "TIMESTAMP":
        return value if isinstance(data_type, TimestampType) else parse_timestamp(text)
    if ddl_type == "VARCHAR(MAX)":
        return text
    if varchar_match := _VARCHAR.fullmatch(ddl_type):
        return when(length(text) <= int(varchar_match[1]), text)
    raise ValueError(f"unknown column type: {ddl_type}")


def is_misfit(value: Column, data_type: DataType, ddl_type: str) -> Column:
    """Return whether ``value`` is invalid for ``ddl_type``. Null is always valid."""
    return value.isNotNull() & stored_as(value, data_type, ddl_type).isNull()


def get_reject_reason(ddl_type: str) -> str:
    """Return the reason code reported for values that are invalid for ``ddl_type``."""
    return _REJECT_REASONS.get(ddl_type, "too_long")


def as_date(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to a date, returning null if it can't be parsed.

    Timestamps use UTC, and slash-separated dates are parsed day-first.
    """
    if isinstance(data_type, TimestampType):
        return utc_date(value)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return value.cast("date")
    return parse_date(value.cast("string"))
