from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from urllib.parse import quote, quote_plus

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StringType

from estiva.functions import dates, values
from estiva.functions.ddl_types import is_misfit
from estiva.functions.urls import percent_encode, build_url
from tests.support import by_hand
from tests.support.awkward_tables import DATES, NUMBERS
from tests.support.compare import evaluate, utc
from tests.support.properties import few_large_examples


def generate_mutations(seeds: list, alphabet: str, count: int) -> list[str]:
    """Generate fuzz inputs by applying one or two random character edits to seed strings."""
    rng, mutations = random.Random(1), []
    for _ in range(count):
        text = rng.choice(seeds) or ""
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        mutations.append(text)
    return mutations


def test_null_tokens_require_exact_case_sensitive_match(spark):
    texts = ["NULL", "", "#N/A N/A", "Null", " NA", "007", None]
    expected = [None, None, None, "Null", " NA", "007", None]
    assert evaluate(spark, values.null_if_token, texts) == expected


def test_number_parsing_matches_reference(spark):
    texts = NUMBERS + generate_mutations(NUMBERS, "09.+- e,", 3000)
    assert evaluate(spark, values.as_number, texts) == list(map(by_hand.double, texts))
    assert evaluate(spark, values.as_whole_number, texts) == list(
        map(by_hand.whole, texts)
    )


def test_decimals_round_half_away_from_zero_at_any_input_precision(spark):
    texts = ["1.005", "-1.005", "1.004" + "9" * 60, "999999999999999.995"]
    prices = evaluate(
        spark, lambda text: values.as_number(text, "decimal(18,2)"), texts
    )
    assert prices == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("1.00"),
        Decimal(10**15),
    ]


def test_date_and_timestamp_parsing_matches_reference(spark):
    texts = DATES + generate_mutations(DATES, "0139/-: T", 5000)
    assert evaluate(spark, dates.parse_date, texts) == list(map(by_hand.day, texts))
    expected_timestamps = [
        by_hand.parse_timestamp(text, "%m/%d/%Y", " T") for text in texts
    ]
    assert evaluate(spark, dates.parse_timestamp, texts) == expected_timestamps


def test_year_first_timestamp_parsing_trims_spaces_and_rejects_slashes(spark):
    texts = [" 2024-2-1T8:30:00 ", "2024-02-01", "01/02/2024", "2024"]
    expected = [utc(2024, 2, 1, 8, 30), utc(2024, 2, 1), None, None]
    assert evaluate(spark, dates.parse_year_first_timestamp, texts) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [utc(2024, 1, 1), utc(1969, 12, 31, 23, 59, 59, 999_999), None]
    actual = evaluate(spark, dates.utc_date, timestamps, "timestamp")
    assert actual == [date(2024, 1, 1), date(1969, 12, 31), None]


def test_flags_values_invalid_for_column_type(spark):
    texts = ["2147483647", "2147483648", "3.0", "3.5", "true", None]
    is_invalid = evaluate(
        spark, lambda text: is_misfit(text, StringType(), "INT"), texts
    )
    assert is_invalid == [False, True, False, True, True, False]
    numbers = [1e308, float("inf"), float("nan"), None]
    is_invalid = evaluate(
        spark, lambda n: is_misfit(n, DoubleType(), "FLOAT"), numbers, "double"
    )
    assert is_invalid == [False, True, True, False]


@few_large_examples
@given(st.lists(st.text(), min_size=50))
def test_percent_encoding(spark, texts):
    texts = [*texts, *map(chr, range(128)), "%7E", "a b/c"]
    assert evaluate(spark, percent_encode, texts) == [quote(text, "") for text in texts]
    assert evaluate(spark, lambda t: percent_encode(t, "+"), texts) == list(
        map(quote_plus, texts)
    )


def test_build_url_treats_null_segment_as_empty(spark):
    urls = evaluate(
        spark, lambda band: build_url("https://x.example/", band, lit("?")), [None]
    )
    assert urls == ["https://x.example//%3F"]
