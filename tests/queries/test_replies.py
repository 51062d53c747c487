"""Validate queries over full HTTP responses against Python's JSON parser and a dict lookup."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from estiva.plans.web import queries as web
from estiva.plans.web.duckdb_sql import HARVEST_URLS
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)

KINDS = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def parsed(text: str | None) -> object:
    try:
        return json.loads(
            text or "", parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return "invalid"


def test_fx_quote_fields(spark, data_dir):
    def get_object_items(value: object) -> list[tuple]:
        return list(value.items()) if isinstance(value, dict) else []

    def describe_value(value: object) -> tuple:
        text = value if isinstance(value, str) else None
        is_number = isinstance(value, Decimal) and abs(value) < 10**15
        number = value if is_number else by_hand.number(text)
        rounded = (
            None if number is None else number.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        )
        return KINDS.get(type(value), "null"), text, rounded, value

    expected = {
        (response.reply_id, currency_pair, name): (
            response.fetched_at,
            *describe_value(value),
        )
        for response in read_table_rows(data_dir, "http_replies")
        if (response.service, response.status_code) == ("quotes", 200)
        for currency_pair, quote in get_object_items(parsed(response.body))
        for name, value in get_object_items(quote)
    }
    actual = collect_rows(web.fx_quote_fields(spark, data_dir))
    assert len(actual) == len(expected)
    for row in actual:
        assert (*row[3:-1], parsed(row[-1])) == expected[row[:3]]


def test_live_api_harvest(spark, data_dir):
    responses = sorted(
        read_table_rows(data_dir, "http_replies"),
        key=lambda r: (r.fetched_at, r.reply_id),
    )
    latest_by_url = {
        r.url: (r.status_code, r.status_code and r.body) for r in responses
    }
    requests = collect_rows(run_sql(data_dir, HARVEST_URLS))
    log_df = web.live_api_harvest(spark, data_dir)
    assert_same_rows(
        log_df.select("service", "url", "status_code", "body"),
        [
            (service, url, *latest_by_url.get(url, (None, None)))
            for service, url in requests
        ],
    )
    assert_same_rows(log_df.select("reply_id"), zip(range(1, len(requests) + 1)))
