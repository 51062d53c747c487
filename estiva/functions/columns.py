"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    lookup_map = map_from_arrays(
        lit(list(mapping)).cast("array<string>"),
        lit(list(mapping.values())).cast("array<string>"),
    )
    return try_element_at(lookup_map, key)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def collect_ordered_list(value: Column, *order_by: Column | str) -> Column:
    """Aggregate the non-null values into an array sorted by ``order_by``.

    The whole group is collected into one row, so use this only when the list is itself the
    result or its length has a known bound.
    """
    entry = when(value.isNotNull(), struct(*order_by, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def quote_text(text: Column, open_quote: str, close_quote: str | None = None) -> Column:
    """Wrap ``text`` in quotes, escaping embedded closing quotes by doubling them."""
    close_quote = close_quote or open_quote
    escaped = replace(text, lit(close_quote), lit(close_quote * 2))
    return concat(lit(open_quote), escaped, lit(close_quote))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return concat(*[lit(part) for part in parts])
