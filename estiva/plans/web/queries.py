"""Web queries over the tables in a data directory. HTTP responses are replayed from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estiva.plans.web import harvest, lyrics, quotes, reply_log, weather
from estiva.session import new_run_folder
from estiva.sinks.store import publish
from estiva.sources import http
from estiva.sources.tables import read_table


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_replies")


def _read_song_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_requests")


def _client(spark: SparkSession, data_dir: str, base: str = "") -> http.Client:
    """Create a client limited to URLs under ``base`` to avoid shuffling unrelated responses."""
    return http.RecordedClient(
        _read_replies(spark, data_dir).where(col("url").startswith(base))
    )


def dollar_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the USD/BRL bid from each quote response."""
    bids = quotes.extract_bids(
        _read_replies(spark, data_dir), quotes.USD_BRL_PAIR
    ).withColumnRenamed("bid", "usd_bid")
    return publish(new_run_folder(spark, "dollar"), "dollar_quotes", bids)


def fx_quotes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per quote response and currency pair."""
    return quotes.publish_flattened(
        _read_replies(spark, data_dir), new_run_folder(spark, "quotes")
    )


def fx_quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type and value of every quote field for each currency pair."""
    return quotes.explode_quote_fields(_read_replies(spark, data_dir))


def fx_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low and close per currency pair."""
    return quotes.compute_daily_candles(
        quotes.extract_valid_quotes(_read_replies(spark, data_dir))
    )


def lyrics_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all searches enriched with their lyrics."""
    client = _client(spark, data_dir, lyrics.LYRICS_URL)
    enriched = lyrics.with_lyrics(_read_song_requests(spark, data_dir), client)
    published = publish(new_run_folder(spark, "lyrics"), "searches", enriched)
    return published.select("request_id", "url", "outcome", "letra", "found")


def song_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct band and song, as entered, with its lyrics."""
    songs = _read_song_requests(spark, data_dir).select(*lyrics.SONG_KEY).distinct()
    return lyrics.with_lyrics(songs, _client(spark, data_dir, lyrics.LYRICS_URL)).drop(
        "url"
    )


def lyrics_reply_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status, JSON keys and lyrics from each lyrics response."""
    return lyrics.extract_reply_fields(_read_replies(spark, data_dir))


def lyrics_coverage_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per band, searches that found lyrics and songs with no lyrics found."""
    client = _client(spark, data_dir, lyrics.LYRICS_URL)
    return lyrics.compute_coverage_by_band(_read_song_requests(spark, data_dir), client)


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most searched songs with approximate counts, as candidates for caching."""
    return lyrics.find_frequent_songs(_read_song_requests(spark, data_dir))


def weather_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the weather report for each store's town."""
    sales = read_table(spark, data_dir, "sales_history")
    forecasts = weather.fetch_store_forecasts(
        sales, _client(spark, data_dir, weather.WEATHER_URL)
    )
    return publish(new_run_folder(spark, "weather"), "forecasts", forecasts)


def http_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each URL in the response log and return its stored response or error."""
    urls = _read_replies(spark, data_dir).select("url")
    store_dir = new_run_folder(spark, "answers")
    responses = harvest.fetch_all(
        urls, _client(spark, data_dir), store_dir, n_portions=2
    )
    return responses.drop("fetched_at")


def reply_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the cache of each URL's latest successful response."""
    return reply_log.refresh_cache(
        _read_replies(spark, data_dir), new_run_folder(spark, "reply-cache")
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of consecutive failures for each service."""
    return reply_log.detect_outages(_read_replies(spark, data_dir))


def harvest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct URLs a harvest would request, to estimate its size before running it."""
    sales = read_table(spark, data_dir, "sales_history")
    requests = harvest.build_harvest_requests(
        _read_song_requests(spark, data_dir), sales, harvest.ServiceConfig()
    )
    return requests.distinct()


def live_api_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all quote, lyrics and weather URLs and return the new response log."""
    requests = harvest_urls(spark, data_dir)
    client = _client(spark, data_dir)
    return harvest.harvest(
        requests, client, new_run_folder(spark, "harvest"), "first", n_portions=2
    )


def reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success (with its payload), HTTP error or transport error."""
    return _read_replies(spark, data_dir).select(
        "reply_id",
        "service",
        http.outcome().alias("outcome"),
        http.payload().alias("payload"),
    )


def reply_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the error messages in the JSON bodies of each service's HTTP error responses."""
    return reply_log.count_error_messages(_read_replies(spark, data_dir))


def reply_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's top-level JSON keys and when they were seen, to detect schema drift."""
    return reply_log.build_key_inventory(_read_replies(spark, data_dir))
