"""Helpers for records that include their header, so files with different columns union by name.

CSV files and worksheets are both read into rows with ``row_no``, ``header`` and ``fields``; the
last two are string arrays. A file that doesn't match its declared encoding gets an empty header, so
all its records are treated as overlong and quarantined, decoded as one character per byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    size,
    struct,
    when,
)

from estiva.functions.values import null_if_token

_OVERLONG_COLUMN = "_overlong"


class Fields:
    """Header names whose positions are resolved once per file or block instead of per record.

    With ``by_block``, CSV records also include the ``block_no`` of the block they were parsed from.
    """

    def __init__(self, *names: str, by_block: bool = False) -> None:
        self._names = names
        self.by_block = by_block

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add a ``positions`` struct with each name's index in ``header``, if not already present."""
        if "positions" in rows.columns:
            return rows
        return rows.withColumn(
            "positions", struct(*[_position(n).alias(n) for n in self._names])
        )

    def __getitem__(self, name: str) -> Column:
        """Return the same value as ``field``, using the precomputed ``positions``."""
        return null_if_token(get("fields", col("positions")[name]))


def raw_field(name: str) -> Column:
    """Return the raw value of the first column whose header exactly matches ``name``.

    The result is null if the name is missing from the header or the record has too few fields.
    """
    return get("fields", _position(name))


def field(name: str) -> Column:
    """Return ``raw_field`` with null tokens converted to null."""
    return null_if_token(raw_field(name))


def is_overlong() -> Column:
    """Check whether a record has more fields than its header, which makes them all unreliable."""
    return size("fields") > size("header")


def drop_overlong_records(records: DataFrame) -> DataFrame:
    """Drop records that have more fields than their header."""
    return records.where(~is_overlong())


def overlong(records: DataFrame) -> DataFrame:
    """Return the overlong records with the quarantine columns needed to locate and fix them."""
    return records.where(is_overlong()).select(*_quarantine_columns())


def overlong_marker() -> Column:
    """Return a struct of the quarantine columns for an overlong record, otherwise null.

    Keeping this column lets a job drop the raw fields early and still parse the files only once.
    """
    return when(is_overlong(), struct(*_quarantine_columns())).alias(_OVERLONG_COLUMN)


def split_by_marker(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid rows and overlong records using their ``overlong_marker`` column."""
    is_marked = isnotnull(_OVERLONG_COLUMN)
    return rows.where(~is_marked).drop(_OVERLONG_COLUMN), rows.where(is_marked).select(
        f"{_OVERLONG_COLUMN}.*"
    )


def _position(name: str) -> Column:
    return array_position("header", name).cast("int") - 1


def _quarantine_columns() -> list[Column | str]:
    reason = when(size("header") == 0, "wrong encoding").otherwise("too many fields")
    return [
        "file_id",
        "file_name",
        "row_no",
        "header",
        "fields",
        reason.alias("problem"),
    ]
