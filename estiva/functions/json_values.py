"""Strict, typed access to JSON objects whose keys aren't known in advance.

Spark's JSON functions are lenient: they ignore text after the closing brace, keep the first of any
duplicate keys, parse numbers as doubles and return the same string for ``1`` and ``"1"``. To avoid
this, ``parse_object`` rewrites scalars as type-tagged strings (``"abc"`` as ``":abc"``, ``4.5``
as ``"4.5:"``) and wraps the result in an envelope for ``from_json``. The envelope parses completely
only if the whole document was a single valid object.

An *object* here is an array of tagged ``(key, value)`` entries in document order. ``get_field``
extracts a value from it, and the ``as_*`` functions convert it, returning null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from estiva.functions.columns import concat_parts, evaluate_once
from estiva.functions.values import as_number

_TYPE_MARKER = ":"
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"

_ENVELOPE_SCHEMA = "documents array<map<string,string>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_NUMBER_LIMIT = 10**15


def parse_object(document: Column) -> Column:
    """Parse a document, returning null unless the entire input is a single valid JSON object."""
    tagged = regexp_replace(
        document, f"(?s){_STRING}|{_NUMBER}", f'"$2{_TYPE_MARKER}$1"'
    )
    envelope = from_json(
        concat_parts('{"documents":[', tagged, ',{"end":""}]}'),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["damaged"].isNull() & get(parsed["documents"], 1)["end"].isNotNull()
        )
        return when(is_valid, map_entries(get(parsed["documents"], 0)))

    return evaluate_once(envelope, unwrap)


def get_field(json_object: Column, key: str, *nested_keys: str) -> Column:
    """Return the value at a key path, using the last occurrence of any duplicate key."""
    matches = F.filter(json_object, lambda entry: entry["key"] == _TYPE_MARKER + key)
    value = try_element_at(matches, lit(-1))["value"]
    return get_field(as_object(value), *nested_keys) if nested_keys else value


def keys(json_object: Column) -> Column:
    """Return the object's distinct keys in document order."""
    return array_distinct(
        transform(json_object, lambda entry: _strip_type_marker(entry["key"]))
    )


def members(json_object: Column) -> Column:
    """Return one ``(key, value)`` struct per distinct key, keeping the last value."""

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(get(entries, i + 1)["key"])
        )

    indexed_entries = transform(
        json_object,
        lambda e, i: struct(e["key"].alias("key"), i, e["value"].alias("value")),
    )
    return transform(
        evaluate_once(sort_array(indexed_entries), deduplicate_keys),
        lambda e: struct(
            _strip_type_marker(e["key"]).alias("key"), e["value"].alias("value")
        ),
    )


def is_object(value: Column) -> Column:
    """Return whether the value is a nested object."""
    return value.startswith("{")


def kind(value: Column) -> Column:
    """Return the type: ``null``, ``string``, ``object``, ``array``, ``number`` or ``boolean``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_TYPE_MARKER), "string")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.endswith(_TYPE_MARKER), "number")
        .otherwise("boolean")
    )


def as_json(value: Column) -> Column:
    """Serialize a value of any type back to JSON, preserving numeric precision."""
    tagged_pattern = rf'(?s)("){_TYPE_MARKER}((?:[^"\\]++|\\.)*+")|"([^"{_TYPE_MARKER}]++){_TYPE_MARKER}"'
    is_scalar = kind(value).isin("string", "number")
    serialized = when(is_scalar, btrim(to_json(array(value)), lit("[]"))).otherwise(
        value
    )
    return coalesce(regexp_replace(serialized, tagged_pattern, "$1$2$3"), lit("null"))


def as_object(value: Column) -> Column:
    """Return the entries of a nested object, or null for other types."""
    return evaluate_once(
        value,
        lambda v: when(is_object(v), map_entries(from_json(v, "map<string,string>"))),
    )


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for other types."""
    return evaluate_once(
        value, lambda v: when(v.startswith(_TYPE_MARKER), _strip_type_marker(v))
    )


def as_decimal(value: Column, data_type: str) -> Column:
    """Cast a JSON number with magnitude below 10^15, or a numeric string, to ``data_type``."""

    def parse_number(tagged: Column) -> Column:
        number_text = substring_index(tagged, _TYPE_MARKER, 1)
        magnitude = F.abs(number_text.try_cast("double"))
        is_below_limit = F.abs(number_text.try_cast("decimal(38,18)")) < _NUMBER_LIMIT
        return (
            when(
                tagged.startswith(_TYPE_MARKER),
                as_number(_strip_type_marker(tagged), data_type),
            )
            # Check extreme exponents as doubles, since a decimal cast would expand them.
            .when(magnitude == 0, lit(0).cast(data_type)).when(
                (magnitude <= _NUMBER_LIMIT) & is_below_limit,
                number_text.try_cast(data_type),
            )
        )

    return evaluate_once(value, parse_number)


def _strip_type_marker(text: Column) -> Column:
    return substr(text, lit(len(_TYPE_MARKER) + 1))
