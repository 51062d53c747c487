"""Response log analysis: the latest successful response per URL, and service outages.

The log is skewed: a polled URL accounts for a large share of it, and there are only a few services.
These jobs therefore avoid sending all responses for one URL or service to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    struct,
    when,
)

from estiva.functions import json_values
from estiva.operators.joins import salted_join
from estiva.operators.ordered import OrderedGroups, running_sum
from estiva.sinks.store import Store
from estiva.sources import http

TOO_MANY_REQUESTS = 429

# JSON paths where the services put their error messages.
REASON_PATHS = (("error",), ("erro", "motivo"))


def refresh_cache(responses: DataFrame, store_dir: str) -> DataFrame:
    """Upsert into the ``cache`` table of each URL's latest successful response and return it.

    A failure count alone can't be corrected for late-arriving successes or duplicates, so the
    ``relevant`` table also keeps each URL's latest success and all subsequent failures. This makes
    the refresh idempotent and independent of arrival order.
    """
    store = Store(responses.sparkSession, store_dir)
    incoming = responses.select(
        "url",
        *http.REPLY_ORDER,
        http.is_ok().alias("is_good"),
        http.payload().alias("body"),
    )
    combined = incoming.unionByName(store.read("relevant", incoming.schema))
    with store.new_version() as version:
        version.write(relevant=_filter_since_last_success(combined))
        version.write(cache=_build_cache_entries(version.read("relevant")))
    return version.read("cache")


def _filter_since_last_success(responses: DataFrame) -> DataFrame:
    order_key = struct(*http.REPLY_ORDER)
    last_success = (
        responses.where("is_good")
        .groupBy("url")
        .agg(F.max(order_key).alias("last_good"))
    )
    return (
        salted_join(responses, last_success, ["url"], "left")
        .where(isnull("last_good") | (order_key >= col("last_good")))
        .drop("last_good")
        .distinct()
    )


def _build_cache_entries(retained_responses: DataFrame) -> DataFrame:
    return retained_responses.groupBy("url").agg(
        F.max("body").alias("body"),
        F.max(when(col("is_good"), col("fetched_at"))).alias("cached_at"),
        F.max("fetched_at").alias("last_tried_at"),
        count_if(~col("is_good")).alias("failures_since"),
    )


def detect_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find each service's runs of consecutive failures and their recovery times.

    A failure is a missing status, a 429 or a server error. Grouping by the number of preceding
    successes (gaps and islands) puts each run in the same group as the success that ends it.
    """
    status = col("status_code")
    failed = col("failed")
    failure_condition = (
        status.isNull() | (status == TOO_MANY_REQUESTS) | (status >= 500)
    )
    flagged = responses.select(
        "service", *http.REPLY_ORDER, status, failure_condition.alias("failed")
    )
    success_flag = (~failed).cast("int")
    return (
        OrderedGroups.of(flagged, order=http.REPLY_ORDER, by=["service"])
        .with_columns(n_successes=running_sum(success_flag))
        .rows()
        .groupBy("service", (col("n_successes") - success_flag).alias("run"))
        .agg(
            min_by("reply_id", struct(*http.REPLY_ORDER)).alias("first_reply_id"),
            F.min("fetched_at").alias("started_at"),
            F.max(when(~failed, col("fetched_at"))).alias("recovered_at"),
            count_if(failed).alias("n_failures"),
            count_if(status.isNull()).alias("n_transport"),
        )
        .where(col("n_failures") >= min_failures)
        .drop("run")
    )


def count_error_messages(responses: DataFrame) -> DataFrame:
    """Count HTTP errors by service, status and reason. The reason is null if none was given."""
    reasons = [
        json_values.as_string(json_values.get_field(col("parsed"), *path))
        for path in REASON_PATHS
    ]
    return (
        responses.where(http.outcome() == http.HTTP_ERROR)
        .withColumn("parsed", json_values.parse_object(col("body")))
        .withColumn("reason", coalesce(*reasons))
        .groupBy("service", "status_code", "reason")
        .agg(count("*").alias("n_replies"))
    )


def build_key_inventory(responses: DataFrame) -> DataFrame:
    """Count top-level keys in successful responses per service, with first and last seen times."""
    keys = json_values.keys(json_values.parse_object(col("body")))
    return (
        responses.where(http.is_ok())
        .select("service", "fetched_at", explode(keys).alias("json_key"))
        .groupBy("service", "json_key")
        .agg(
            count("*").alias("n_replies"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
