"""Column functions for parsing nulls and numbers from raw string fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

# Missing-value markers commonly written by spreadsheets and data tools.
NULL_TOKENS = (
    "",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIGITS = r"\A *[+-]?[0-9]{1,15}"
_INTEGER = _DIGITS + r" *\z"
_NUMBER = _DIGITS + r"(?:\.[0-9]+)? *\z"
_WHOLE_PART = _DIGITS + r"(?=(?:\.0+)? *\z)"


def null_if_token(text: Column) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null. ``Null`` and `` NA`` are kept."""
    return when(~text.isin(*NULL_TOKENS), text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_number(text: Column) -> Column:
    """Check whether the text is 1 to 15 digits with an optional sign and fractional part.

    Leading and trailing spaces are ignored. ``12,50``, ``.5`` and ``1e3`` do not match.
    """
    return text.rlike(_NUMBER)


def is_integer(text: Column) -> Column:
    """Check whether the text is a number without a decimal point."""
    return text.rlike(_INTEGER)


def is_boolean(text: Column) -> Column:
    """Check whether the text is ``true`` or ``false``, ignoring case."""
    return text.rlike(r"(?i)\A(?:true|false)\z")


def as_number(text: Column, data_type: str = "double") -> Column:
    """Parse the text as a number, or null if invalid. Decimal types round half away from zero."""
    return regexp_substr(text, lit(_NUMBER)).try_cast(data_type)


def as_whole_number(text: Column) -> Column:
    """Parse text such as ``3``, ``003`` or ``3.0`` as a ``bigint``, or null if invalid."""
    return regexp_substr(text, lit(_WHOLE_PART)).try_cast("bigint")
