"""Fetch URLs in bulk, persisting every response so that a restart fetches only pending URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from estiva.operators.frames import union_all
from estiva.operators.ordered import add_row_number
from estiva.plans.web import lyrics, quotes, weather
from estiva.session import checkpoint, create_local_dataframe
from estiva.sinks.store import Store, subfolder
from estiva.sources import http
from estiva.sources.tables import SCHEMAS

DEFAULT_NUM_CHUNKS = 32


@dataclass(frozen=True)
class ServiceConfig:
    """Base URLs of the three services and the currency pairs to request."""

    quotes_url: str = quotes.QUOTES_URL
    lyrics_url: str = lyrics.LYRICS_URL
    weather_url: str = weather.WEATHER_URL
    pairs: Sequence[str] = ("USD-BRL", "EUR-BRL", "BTC-BRL")


def fetch_all(
    requests: DataFrame,
    client: http.Client,
    store_dir: str,
    n_portions: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Fetch the URLs that have no stored response and return the full ``answers`` table.

    Failures are also stored and are not refetched. Responses are committed in ``n_portions``
    chunks, so an interruption loses at most one chunk.
    """
    store = Store(requests.sparkSession, store_dir)
    schema = StructType([*requests.schema, *StructType.fromDDL(http.RESPONSE_SCHEMA)])
    pending = checkpoint(
        requests.dropDuplicates(["url"]).join(
            store.read("answers", schema), "url", "anti"
        )
    )
    for chunk_index in range(n_portions):
        chunk = pending.where(pmod(xxhash64("url"), n_portions) == chunk_index)
        if not chunk.isEmpty():
            store.append(answers=client.fetch(chunk))
    return store.read("answers", schema)


def build_harvest_requests(
    searches: DataFrame, sales: DataFrame, config: ServiceConfig
) -> DataFrame:
    """Build ``(service, url)`` rows for the quotes, each searched song and each store's town."""
    pairs = ",".join(config.pairs)
    quote_request = (quotes.SERVICE, f"{config.quotes_url.rstrip('/')}/{pairs}")
    songs = searches.select(*lyrics.SONG_KEY).distinct()
    service_requests = [
        create_local_dataframe(
            searches.sparkSession, [quote_request], "service string, url string"
        ),
        songs.select(lit(lyrics.SERVICE), lyrics.lyrics_url(config.lyrics_url)),
        weather.build_weather_requests(sales, config.weather_url).select(
            lit(weather.SERVICE), "url"
        ),
    ]
    return union_all(requests.toDF("service", "url") for requests in service_requests)


def harvest(
    requests: DataFrame,
    client: http.Client,
    base_dir: str,
    run_id: str,
    n_portions: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Fetch ``(service, url)`` rows and append the responses to ``replies`` under ``base_dir``.

    ``run_id`` identifies the run, e.g. by its scheduled hour. Reusing an ID resumes that run, or
    appends nothing if it already finished. Returns the full log with the ``http_replies`` schema.
    """
    log_store = Store(requests.sparkSession, f"{base_dir}/log")
    schema = StructType.fromDDL(SCHEMAS["http_replies"])
    if not log_store.has_label(run_id):
        responses = fetch_all(
            requests, client, subfolder(f"{base_dir}/runs", run_id), n_portions
        )
        last_id = (
            log_store.read("replies", schema).agg(F.max("reply_id")).first()[0] or 0
        )
        numbered = add_row_number(responses, ["fetched_at", "url"])
        log_entries = numbered.withColumn("reply_id", col("place") + last_id)
        log_store.append(run_id, replies=log_entries.select(*schema.names))
    return log_store.read("replies", schema)
