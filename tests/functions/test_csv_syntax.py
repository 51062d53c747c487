from __future__ import annotations

import csv
import io
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from estiva.functions import csv_syntax
from tests.support import by_hand
from tests.support.compare import evaluate
from tests.support.properties import few_large_examples


def parsed(text):
    return transform(csv_syntax.split_records(text), csv_syntax.split_fields)


def test_parsing_matches_python_csv_reader(spark):
    # Fuzz with random tokens so that most generated files have malformed quoting.
    rng = random.Random(2)
    tokens = ["a", "é", " ", "\\", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(10_000)]
    expected_tables = map(by_hand.csv_table, texts)
    assert evaluate(spark, parsed, texts) == [
        [header, *rows] if header else [] for header, rows in expected_tables
    ]


def test_bare_carriage_return_is_preserved(spark):
    assert evaluate(spark, parsed, ["a\rb,c\r\r\nd"]) == [[["a\rb", "c\r"], ["d"]]]


def test_parses_long_fields_and_wide_records(spark):
    fields = ['"\n,' * 300_000, *["x"] * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    assert evaluate(spark, parsed, [buffer.getvalue()]) == [[fields]]


@few_large_examples
@given(st.lists(st.lists(st.none() | st.text('a ,"\r\n\\'), min_size=1), min_size=100))
def test_join_fields_matches_python_csv_writer(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = evaluate(spark, csv_syntax.join_fields, rows, "array<string>")
    assert "".join(line + "\r\n" for line in lines) == buffer.getvalue()
