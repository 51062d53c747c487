"""Currency quotes. A reply holds one object per pair: ``{"USDBRL": {"bid": "4.40", …}, …}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, max_by, min_by, struct, transform

from estiva.functions import json_values
from estiva.functions.columns import evaluate_once
from estiva.functions.dates import utc_date
from estiva.sinks.store import publish
from estiva.sources import http

SERVICE = "quotes"
QUOTES_URL = "https://quotes.example/last/"
USD_BRL_PAIR = "USDBRL"
RATE_TYPE = "decimal(24,6)"


def extract_bids(responses: DataFrame, pair: str) -> DataFrame:
    """Return each quote response's ``outcome`` and the ``bid`` for ``pair``, if present."""
    bid = json_values.get_field(json_values.parse_object(http.payload()), pair, "bid")
    return responses.where(col("service") == SERVICE).select(
        "reply_id",
        "fetched_at",
        http.outcome().alias("outcome"),
        _parse_rate(bid).alias("bid"),
    )


def flatten(responses: DataFrame, pair: str | None = None) -> DataFrame:
    """Return ``bid`` and ``ask`` per successful response and pair. Any key may be a currency pair.

    If ``pair`` is given, all other pairs are filtered out before their objects are parsed.
    """

    def parse_quote(member: Column) -> Column:
        def build_quote_struct(quote: Column) -> Column:
            rates = [
                _parse_rate(json_values.get_field(quote, side)).alias(side)
                for side in ("bid", "ask")
            ]
            return struct(member["key"].alias("pair"), *rates)

        return evaluate_once(json_values.as_object(member["value"]), build_quote_struct)

    members = json_values.members(json_values.parse_object(col("body")))
    object_members = F.filter(
        members, lambda member: json_values.is_object(member["value"])
    )
    if pair is not None:
        object_members = F.filter(object_members, lambda member: member["key"] == pair)
    return (
        _filter_successful(responses)
        .select(
            "reply_id", "fetched_at", inline(transform(object_members, parse_quote))
        )
        .select("reply_id", "pair", "fetched_at", "bid", "ask")
    )


def explode_quote_fields(responses: DataFrame) -> DataFrame:
    """Return one row per successful response, pair and field, without assuming a fixed schema."""
    value = col("value")
    pairs = json_values.members(json_values.parse_object(col("body")))
    fields = json_values.members(json_values.as_object(col("quote")))
    return (
        _filter_successful(responses)
        .select("reply_id", "fetched_at", inline(pairs).alias("pair", "quote"))
        .select("*", inline(fields).alias("field_name", "value"))
        .select(
            *["reply_id", "pair", "field_name", "fetched_at"],
            json_values.kind(value).alias("value_kind"),
            json_values.as_string(value).alias("text_value"),
            _parse_rate(value).alias("number_value"),
            json_values.as_json(value).alias("json_text"),
        )
    )


def extract_valid_quotes(responses: DataFrame, pair: str | None = None) -> DataFrame:
    """Return quotes with a positive bid, optionally filtered to one ``pair``."""
    return flatten(responses, pair).where(col("bid") > 0).drop("ask")


def publish_flattened(responses: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``quotes`` and quarantine successful responses whose body is not a JSON object."""
    malformed = _filter_successful(responses).where(
        json_values.parse_object(col("body")).isNull()
    )
    return publish(output_dir, "quotes", flatten(responses), quarantine=malformed)


def compute_daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close per pair and UTC day, using aggregates to avoid a sort."""
    order_key = struct(*http.REPLY_ORDER)
    return quotes.groupBy("pair", utc_date(col("fetched_at")).alias("quote_date")).agg(
        min_by("bid", order_key).alias("open_bid"),
        F.max("bid").alias("high_bid"),
        F.min("bid").alias("low_bid"),
        max_by("bid", order_key).alias("close_bid"),
        count("*").alias("n_quotes"),
    )


def _filter_successful(responses: DataFrame) -> DataFrame:
    return responses.where((col("service") == SERVICE) & http.is_ok())


def _parse_rate(value: Column) -> Column:
    return json_values.as_decimal(value, RATE_TYPE)
