"""Fetch HTTP responses for a DataFrame of URLs, either live or from a log of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from estiva.errors import first_line
from estiva.functions.values import null_to_empty
from estiva.operators.versions import get_last_per_key
from estiva.session import checkpoint

OK = "ok"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"

REPLY_ORDER = ("fetched_at", "reply_id")
RESPONSE_SCHEMA = (
    "fetched_at timestamp, status_code int, body string, error_text string"
)

_RESPONSE_ARROW_TYPES = {
    "fetched_at": pa.timestamp("us", "UTC"),
    "status_code": pa.int32(),
    "body": pa.string(),
    "error_text": pa.string(),
}
_MAX_BUFFERED_RESPONSES = 200


def is_ok() -> Column:
    """Check for status 200, the only status whose response body jobs use. Never returns null."""
    return col("status_code").eqNullSafe(200)


def outcome() -> Column:
    """Classify a response as ``ok`` (200), ``transport_error`` (no status) or ``http_error``."""
    return (
        when(isnull("status_code"), TRANSPORT_ERROR)
        .when(is_ok(), OK)
        .otherwise(HTTP_ERROR)
    )


def payload() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return when(is_ok(), col("body"))


class Client(Protocol):
    """Interface for fetching HTTP responses."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add the ``RESPONSE_SCHEMA`` columns to requests, which must have distinct ``url`` values.

        On a transport error, ``status_code`` and ``body`` are null and ``error_text`` is non-null.
        """


@dataclass(frozen=True)
class RecordedClient:
    """Replays the latest recorded response per URL, even if it failed and an earlier one succeeded."""

    replies: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """See ``Client.fetch``. A URL with no recorded response is treated as a transport error."""
        response_log = self.replies.select(
            "url", *REPLY_ORDER, "status_code", "body", "error_text"
        )
        has_response = isnotnull("status_code")
        error_text = when(isnull("reply_id"), "no reply was recorded").when(
            ~has_response, null_to_empty(col("error_text"))
        )
        return (
            requests.join(
                get_last_per_key(response_log, ["url"], REPLY_ORDER), "url", "left"
            )
            .withColumns(
                {"body": when(has_response, col("body")), "error_text": error_text}
            )
            .drop("reply_id")
        )


def open_requests_session() -> Any:
    """Create an HTTP session using the optional ``requests`` package."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "live requests need the 'requests' package on the executors"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class LiveClient:
    """Sends GET requests from the executors, with at most ``max_connections`` running concurrently.

    Each connection waits ``pause`` seconds after a request, which also acts as a rate limit.
    ``open_session`` must be picklable and return an object like ``requests.Session``; use it to
    configure proxies, headers and authentication.
    """

    timeout: float = 30.0
    max_connections: int = 8
    pause: float = 0.0
    open_session: Callable[[], Any] = open_requests_session

    def fetch(self, requests: DataFrame) -> DataFrame:
        """See ``Client.fetch``. Responses are checkpointed so later actions don't resend requests."""
        schema = StructType([*requests.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
        partitioned_requests = requests.repartition(self.max_connections, "url")
        return checkpoint(
            partitioned_requests.mapInArrow(self._fetch_partition, schema)
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.open_session()) as session:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    responses = [
                        self._get(session, url) for url in chunk["url"].to_pylist()
                    ]
                    for (name, arrow_type), values in zip(
                        _RESPONSE_ARROW_TYPES.items(), zip(*responses)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, arrow_type))
                    yield chunk

    def _get(self, session: Any, url: str) -> tuple:
        try:
            response = session.get(url, timeout=self.timeout)
            result = (response.status_code, response.text, None)
        except Exception as error:
            result = (None, None, first_line(error))
        fetched_at = datetime.now(timezone.utc)
        time.sleep(self.pause)
        return fetched_at, *result
