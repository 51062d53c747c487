"""Format typed values as strings using Spark or Python conventions."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, rpad, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from estiva.functions.dates import to_utc_timestamp_ntz

# Above this scale, Python formats small decimals in scientific notation.
_MAX_PLAIN_SCALE = 6
_MICROSECOND_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


def to_sql_string(value: Column, data_type: DataType) -> Column:
    """Cast a value to a string using Spark's format, with timestamps in UTC. Preserves nulls."""
    if isinstance(data_type, TimestampType):
        value = to_utc_timestamp_ntz(value)
    return value.cast("string")


def to_python_string(
    value: Column, data_type: DataType, null_text: str = "None"
) -> Column:
    """Format a value like Python's ``str``: ``True``, ``2.5e-05``, ``2024-01-02 03:04:05.120000``.

    Floating-point, binary and nested values use an Arrow UDF, because the JVM doesn't always
    produce the shortest representation of a double. All other types stay in the JVM.
    """
    if isinstance(data_type, BooleanType):
        text = when(value, "True").when(~value, "False")
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        unpadded = to_sql_string(value, data_type)
        text = when(
            unpadded.contains("."), rpad(unpadded, _MICROSECOND_TIMESTAMP_LENGTH, "0")
        ).otherwise(unpadded)
    elif _has_same_string_format(data_type):
        text = value.cast("string")
    else:
        text = arrow_udf(python_texts, StringType())(value)
    return coalesce(text, lit(null_text))


def python_texts(values: pa.Array) -> pa.Array:
    """Format each Arrow array value like ``str``, with timestamps in UTC. Preserves nulls."""
    if pa.types.is_string(values.type) or pa.types.is_integer(values.type):
        return values.cast(pa.string())
    if pa.types.is_floating(values.type):
        return _format_floats(values.cast(pa.float64()))
    if pa.types.is_boolean(values.type):
        return pc.if_else(values, "True", "False")
    if pa.types.is_timestamp(values.type):
        utc_strings = values.cast(pa.timestamp("us")).cast(pa.string())
        return pc.replace_substring(utc_strings, ".000000", "")
    if pa.types.is_decimal(values.type) or pa.types.is_date(values.type):
        return values.cast(pa.string())
    return pa.array(
        [None if v is None else str(v) for v in values.to_pylist()], pa.string()
    )


def _format_floats(values: pa.Array) -> pa.Array:
    """Format floats like Python's ``str``.

    Arrow produces the same shortest digits, but omits the trailing ``.0`` and switches to
    scientific notation at different thresholds.
    """
    arrow_strings = values.cast(pa.string())
    is_integer = pc.and_(pc.equal(pc.floor(values), values), pc.is_finite(values))
    formatted = pc.if_else(
        is_integer, pc.binary_join_element_wise(arrow_strings, "0", "."), arrow_strings
    )
    needs_fallback = pc.or_(
        pc.match_substring(arrow_strings, "e"),
        pc.match_substring(arrow_strings, "0.0000"),
    )
    needs_fallback = needs_fallback.fill_null(False)
    fallback_strings = values.filter(needs_fallback).to_numpy().astype(str)
    return pc.replace_with_mask(
        formatted, needs_fallback, pa.array(fallback_strings, pa.string())
    )


def _has_same_string_format(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale <= _MAX_PLAIN_SCALE
    return isinstance(data_type, (StringType, IntegralType, DateType, NullType))
