"""Detect email addresses, IP addresses, card numbers and phone numbers in the JVM.

The patterns use possessive quantifiers and match only at the start of a run of their characters,
so they take linear time and constant stack space, even on a megabyte of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from estiva.llm.corpus import DIGEST_COLUMNS


@dataclass(frozen=True)
class EntityType:
    """An entity type detected by regex. Matches that fail ``is_valid`` are dropped, not rescanned.

    ``canonical`` normalizes equivalent matches to one value. ``mark`` is a substring that every
    match contains.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    mark: str = ""

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match."""
        return text.contains(self.mark) & exists(
            self._matches(text), lambda m: self.is_valid(m)
        )

    def steps(self, text: Column) -> Column:
        """Return each match's canonical ``value`` (if valid), ``length`` and preceding ``gap``."""

        def to_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(self.name).alias("kind"),
                when(self.is_valid(match), self.canonical(match)).alias("value"),
                length(match).alias("length"),
                length(gap).alias("gap"),
            )

        return zip_with(self._matches(text), split(text, self.pattern), to_struct)

    def _matches(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    luhn_terms = transform(
        split(reverse(_extract_digits(match)), "").cast("array<int>"),
        lambda digit, index: when(index % 2 == 0, digit).otherwise(doubled[digit]),
    )
    checksum = aggregate(luhn_terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"

IDENTIFIERS = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        mark="@",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits, mark="+"
    ),
)


def contains_entity(text: Column, entity_types: tuple[EntityType, ...]) -> Column:
    """Return whether the text contains an entity of any given type; false for null text."""
    return coalesce(reduce(or_, [t.occurs_in(text) for t in entity_types]), lit(False))


def find_spans(texts: DataFrame, entity_types: tuple[EntityType, ...]) -> DataFrame:
    """Find entity spans in distinct ``(*DIGEST_COLUMNS, text)`` rows.

    Returns ``(*DIGEST_COLUMNS, kind, value, start, end)``. Matches of one type are leftmost and
    non-overlapping; matches of different types may overlap. Offsets are zero-based code points
    with an exclusive end, computed as running sums of the gap and match lengths.
    """
    matches = concat(*[t.steps(col("text")) for t in entity_types])
    running_window = Window.partitionBy(*DIGEST_COLUMNS, "col.kind").orderBy("pos")
    end = F.sum(col("col.gap") + col("col.length")).over(running_window).cast("int")
    return (
        texts.select(*DIGEST_COLUMNS, posexplode(matches))
        .select(*DIGEST_COLUMNS, "col.*", end.alias("end"))
        .where(isnotnull("value"))
        .select(
            *DIGEST_COLUMNS,
            "kind",
            "value",
            (col("end") - col("length")).alias("start"),
            "end",
        )
    )
