from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql.functions import length

from estiva.functions import json_values as js
from tests.functions.test_values_and_dates import generate_mutations
from tests.support.awkward_tables import LYRICS_BODIES, QUOTE_BODIES
from tests.support.compare import evaluate


def parse_strict_json(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_parse_object_accepts_only_valid_json_objects(spark):
    # Deliberately malformed JSON, including injection attempts that close the parser's wrapper.
    edge_cases = [
        '{"a":1},{"end":""}]}',
        '{"a":1}],"documents":[{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{1:2}",
        '{"a":"\\x"}',
        '{"a":["\\x"],"b":1}',
        '{"a":"tab\t"}',
        '{"a":1}"',
        '{"":{"":[]}}',
    ]
    seeds = (
        edge_cases
        + QUOTE_BODIES
        + [body for body in LYRICS_BODIES if "ud83d" not in (body or "")]
    )
    texts = seeds + generate_mutations(seeds, '{}[]",:\\ 01-.etu\n', 20_000)
    expected = [
        None if (d := parse_strict_json(text)) is None else list(d) for text in texts
    ]
    actual = evaluate(spark, lambda text: js.keys(js.parse_object(text)), texts)
    assert [t for t, got, want in zip(texts, actual, expected) if got != want] == []


def test_as_string_extracts_only_json_strings(spark):
    values = [
        '"x"',
        '":"',
        '""',
        '"\\ud83d\\ude00\\n"',
        "1",
        "true",
        "null",
        '{"a":"x"}',
        '["x"]',
    ]
    texts = [f'{{"a":"first","a":{value}}}' for value in values]
    actual = evaluate(
        spark,
        lambda text: js.as_string(js.get_field(js.parse_object(text), "a")),
        texts,
    )
    assert actual == ["x", ":", "", "😀\n", None, None, None, None, None]


def test_as_decimal_preserves_precision(spark):
    expected = {
        "123456789012345.1234565": "123456789012345.123457",
        "0.12345649999999999999": "0.123456",
        "-1.5E2": "-150",
        "999999999999999.99": "999999999999999.99",
        "1e-999999999": "0",
        "1e-300": "0",
        '" 7 "': "7",
        "1e15": None,
        "1e999999999": None,
        '"1e3"': None,
        '"{\\"bid\\":1}"': None,
        "[1]": None,
        "false": None,
    }

    def extract_bid(text):
        return js.as_decimal(
            js.get_field(js.parse_object(text), "a", "bid"), "decimal(24,6)"
        )

    actual = evaluate(
        spark, extract_bid, [f'{{"a":{{"bid":{value}}}}}' for value in expected]
    )
    assert actual == [value and Decimal(value) for value in expected.values()]


def test_get_field_does_not_parse_string_encoded_objects(spark):
    actual = evaluate(
        spark,
        lambda t: js.get_field(js.parse_object(t), "a", "b"),
        ['{"a":"{\\"b\\":1}"}'],
    )
    assert actual == [None]


def test_long_strings_are_not_truncated(spark):
    lyrics = 'la "la"\n' * 200_000
    body = json.dumps({"lyrics": lyrics})

    def get_lyrics_length(text):
        return length(js.as_string(js.get_field(js.parse_object(text), "lyrics")))

    assert evaluate(spark, get_lyrics_length, [body, body[:-2]]) == [len(lyrics), None]
