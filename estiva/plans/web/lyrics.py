"""Lyrics lookup by ``banda`` (band) and ``musica`` (song). A response is ``{"lyrics": "..."}``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    lower,
    pmod,
    spark_partition_id,
    to_json,
    trim,
)

from estiva.functions import json_values
from estiva.functions.urls import build_url
from estiva.functions.values import null_to_empty
from estiva.operators.joins import salted_join
from estiva.sources import http

SERVICE = "lyrics"
LYRICS_URL = "https://lyrics.example/v1/"
SONG_KEY = ["banda", "musica"]

SKETCH_GROUPS = 64


def lyrics_url(base_url: str = LYRICS_URL) -> Column:
    """Build the search URL from the band and song exactly as entered."""
    return build_url(base_url, col("banda"), col("musica"))


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the song and ``columns`` once per ``request_id``. Assumes duplicates are identical."""
    return requests.select("request_id", *SONG_KEY, *columns).distinct()


def fetch_lyrics(songs: DataFrame, client: http.Client) -> DataFrame:
    """Add ``outcome``, ``letra`` (lyrics or ``''``) and ``found`` to rows with distinct URLs."""
    lyrics_text = null_to_empty(
        _extract_lyrics(json_values.parse_object(http.payload()))
    )
    return (
        client.fetch(songs)
        .select(
            *songs.columns, http.outcome().alias("outcome"), lyrics_text.alias("letra")
        )
        .withColumn("found", col("letra") != "")
    )


def with_lyrics(
    requests: DataFrame, client: http.Client, base_url: str = LYRICS_URL
) -> DataFrame:
    """Enrich searches with lyrics. Each distinct song is encoded, fetched and parsed only once."""
    song_key = col("_song")
    keyed_requests = requests.withColumn(
        "_song", array(*[null_to_empty(col(name)) for name in SONG_KEY])
    )
    songs = (
        keyed_requests.select(song_key)
        .distinct()
        .withColumn("url", build_url(base_url, song_key[0], song_key[1]))
    )
    return salted_join(keyed_requests, fetch_lyrics(songs, client), ["_song"]).drop(
        "_song"
    )


def extract_reply_fields(responses: DataFrame) -> DataFrame:
    """Extract the top-level keys and lyrics from each lyrics response, regardless of status."""
    return (
        responses.where(col("service") == SERVICE)
        .withColumn("parsed", json_values.parse_object(col("body")))
        .select(
            "reply_id",
            "status_code",
            json_values.keys(col("parsed")).alias("json_keys"),
            _extract_lyrics(col("parsed")).alias("letra"),
        )
    )


def compute_coverage_by_band(
    requests: DataFrame, client: http.Client, base_url: str = LYRICS_URL
) -> DataFrame:
    """Count, per band, searches that found lyrics and songs with no lyrics under any spelling.

    Searches are looked up as entered but grouped ignoring case and leading or trailing spaces.
    """
    band = lower(trim("banda"))
    song = lower(trim("musica"))
    spelling_counts = (
        deduplicate_requests(
            requests.where((trim("banda") != "") & (trim("musica") != ""))
        )
        .groupBy(*SONG_KEY)
        .count()
        .withColumn("url", lyrics_url(base_url))
    )
    return (
        fetch_lyrics(spelling_counts, client)
        .groupBy(band.alias("band"), song)
        .agg(
            F.sum("count").alias("n_requests"),
            F.sum(col("count") * col("found").cast("int")).alias("n_found"),
        )
        .groupBy("band")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_found").alias("n_found"),
            count("*").alias("n_songs"),
            count_if(col("n_found") == 0).alias("n_songs_missing"),
        )
    )


def find_frequent_songs(
    requests: DataFrame, min_share: float = 0.005, epsilon: float = 0.001
) -> DataFrame:
    """Find all songs with at least ``min_share`` of searches and none below ``min_share - epsilon``.

    Each task builds a fixed-size frequent-items sketch, so only sketches are shuffled, regardless
    of song cardinality. The sketches are merged in two stages. The count error is at most
    ``epsilon`` times the number of searches.
    """
    threshold = min_share - epsilon / 2
    # A sketch tracking m items has an error of at most 3.5 / m of the rows; using 10 adds a margin.
    max_items_tracked = lit(math.ceil(10 / epsilon))
    top_k = lit(math.ceil(1 / (min_share - epsilon)))
    searches = requests.where((col("banda") != "") & (col("musica") != ""))
    sketch = call_function(
        "approx_top_k_accumulate", to_json(array(*SONG_KEY)), max_items_tracked
    )
    partial_sketches = (
        searches.withColumn("group", pmod(spark_partition_id(), lit(SKETCH_GROUPS)))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("n_searches"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    song_key = from_json("item", "array<string>")
    return (
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        partial_sketches.groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_searches").alias("n_searches"))
        .select("n_searches", inline(estimates))
        .where(col("count") >= col("n_searches") * threshold)
        .select(song_key[0], song_key[1], "count")
        .toDF(*SONG_KEY, "approx_requests")
    )


def _extract_lyrics(parsed_body: Column) -> Column:
    return json_values.as_string(json_values.get_field(parsed_body, "lyrics"))
