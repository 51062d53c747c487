"""Parse CSV text into records and fields, and serialize fields back to a line.

Spark's CSV reader applies one schema by position to all files and can't distinguish a short record
from one with empty fields. These expressions preserve each record's field count, so files with
different headers can be read in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from estiva.functions.columns import concat_parts, quote_text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers prevent backtracking, regardless of field length.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_RECORD = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"(?>{_UNQUOTED_RECORD}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+)"
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split text into an array of records, skipping empty lines and preserving quoted newlines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_blocks(text: Column, n_records: int) -> Column:
    """Split text at record boundaries into blocks of ``n_records``. The last may be smaller."""
    return regexp_extract_all(
        text, lit(rf"(?:{_RECORD}(?:\r?\n)*+){{1,{n_records}}}+"), 0
    )


def first_record(text: Column) -> Column:
    """Return the first record in ``text``, or null if there is none."""
    return regexp_substr(text, lit(_RECORD))


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text starting at a record boundary ends in an unterminated quoted field."""
    return text.rlike(rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_QUOTED_FIELD_PREFIX}\z")


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, preserving spaces and backslashes."""
    raw_fields = regexp_extract_all(concat_parts(",", record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def join_fields(fields: Column) -> Column:
    """Build a CSV line with minimal quoting and no line terminator. Nulls become empty fields."""
    escaped_fields = transform(
        fields,
        lambda field: when(field.rlike(r'[,"\r\n]'), quote_text(field, '"')).otherwise(
            field
        ),
    )
    # Quote a single empty field, because an empty line would be skipped on read.
    return regexp_replace(array_join(escaped_fields, ",", ""), r"\A\z", '""')


def _unquote_field(field: Column) -> Column:
    content, suffix = (regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2))
    unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unescaped).otherwise(field)
