"""Streaming jobs that track the latest FX quotes and requested songs with no lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from estiva.functions.values import null_to_empty
from estiva.plans.web import lyrics, quotes
from estiva.sources import http
from estiva.streaming.job import IncrementalTable, StreamJob, deduplicate_stream


class LatestQuotes(StreamJob):
    """Tracks the latest and previous bid for each currency pair.

    Only the latest two quotes per pair are stored, which is enough to handle late responses.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._latest = IncrementalTable(
            spark, f"{folder}/quotes", _keep_latest_two_quotes
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return quotes.extract_valid_quotes(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._latest.upsert(batch_df.withColumn("n_quotes", lit(1)), label)

    def result(self) -> DataFrame:
        sort_key = struct(*http.REPLY_ORDER)
        return (
            self._latest.read()
            .groupBy("pair")
            .agg(
                max_by("bid", sort_key).alias("bid"),
                F.max("fetched_at").alias("quoted_at"),
                when(count("*") > 1, min_by("bid", sort_key)).alias("previous_bid"),
                F.sum("n_quotes").alias("n_quotes"),
            )
        )


class LyricsMisses(StreamJob):
    """Tracks requested songs with no lyrics, deduplicating requests by ``request_id``.

    Each micro-batch makes one request through ``client`` per distinct song.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        client: http.Client,
        base_url: str = lyrics.LYRICS_URL,
    ) -> None:
        super().__init__(spark, folder)
        self._client = client
        self._base = base_url
        self._misses = IncrementalTable(spark, f"{folder}/misses", _merge_misses)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "request_id")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        songs_df = batch_df.groupBy(
            [null_to_empty(col(name)).alias(name) for name in lyrics.SONG_KEY]
        ).agg(
            count("*").alias("n_requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        requests_df = songs_df.withColumn("url", lyrics.lyrics_url(self._base))
        self._misses.upsert(
            lyrics.fetch_lyrics(requests_df, self._client).where(~col("found")), label
        )

    def result(self) -> DataFrame:
        return self._misses.read()


def _keep_latest_two_quotes(rows: DataFrame) -> DataFrame:
    """Return the latest two quotes per pair, with the pair's total quote count on the latest row.

    Spark applies the window limit in each task before the shuffle, so hot keys do not cause skew.
    """
    recency_window = Window.partitionBy("pair").orderBy(*map(desc, http.REPLY_ORDER))
    counts_df = rows.groupBy("pair").agg(F.sum("n_quotes").alias("n_all"))
    n_quotes = when(col("age") == 1, col("n_all")).otherwise(0)
    return (
        rows.withColumn("age", row_number().over(recency_window))
        .where(col("age") <= 2)
        .join(counts_df, "pair")
        .select("pair", *http.REPLY_ORDER, "bid", n_quotes.alias("n_quotes"))
    )


def _merge_misses(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*lyrics.SONG_KEY).agg(
        max_by("outcome", "last_at").alias("outcome"),
        F.sum("n_requests").alias("n_requests"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
