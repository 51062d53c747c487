"""No test opens a socket: the live client runs on ``requests`` with a fake transport adapter."""

from __future__ import annotations

import io
import random
from collections import Counter
from datetime import date

import pytest
import requests
from pyspark import TaskContext

from estiva.plans.web import harvest, lyrics, reply_log
from estiva.plans.web.quotes import (
    compute_daily_candles,
    publish_flattened,
    extract_valid_quotes,
)
from estiva.session import create_local_dataframe
from estiva.sinks.store import Store
from estiva.sources.http import LiveClient
from estiva.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows, utc


@pytest.fixture
def journal(tmp_path):
    """Path of the request log, with one line per request: partition ID, timeout and URL."""
    return tmp_path / "requests.txt"


@pytest.fixture
def client(journal) -> LiveClient:
    class FakeAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout=None, **_):
            with journal.open("a") as file:
                file.write(
                    f"{TaskContext.get().partitionId()} {timeout} {request.url}\n"
                )
            if "slow" in request.url:
                raise requests.Timeout("timed out")
            response = requests.Response()
            response.status_code = 404 if "unknown" in request.url else 200
            response.raw = io.BytesIO('{"lyrics": "lá"}'.encode())
            return response

        def close(self):
            pass

    def open_session():
        session = requests.Session()
        session.mount("https://", FakeAdapter())
        return session

    return LiveClient(timeout=7, max_connections=2, open_session=open_session)


def read_sent_requests(journal) -> list[list[str]]:
    return [line.split() for line in journal.read_text().splitlines()]


def replies(spark, rows: list[tuple]):
    full_rows = [
        (n, "quotes", "u", utc(2024, 1, 1), status, body, None)
        for n, status, body in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMAS["http_replies"])


def test_fetches_each_url_once_and_records_failures_as_rows(spark, client, journal):
    songs = [("a/b", "hit")] * 3000 + [("a", "slow"), ("a", "unknown")]
    enriched_df = lyrics.with_lyrics(
        create_local_dataframe(spark, songs, "banda string, musica string"), client
    )
    for _ in range(2):
        counts = Counter(collect_rows(enriched_df.select("outcome", "letra", "found")))
        assert counts == {
            ("ok", "lá", True): 3000,
            ("transport_error", "", False): 1,
            ("http_error", "", False): 1,
        }
    requested_paths = sorted(
        url.split("v1/")[1] for *_, url in read_sent_requests(journal)
    )
    assert requested_paths == ["a%2Fb/hit", "a/slow", "a/unknown"]


def test_restart_fetches_only_pending_urls(spark, client, journal, tmp_path):
    class FailAfterFirstBatchClient:
        portions = iter([client])

        def fetch(self, urls):
            return next(self.portions).fetch(urls)

    all_urls = [
        f"https://x.example/{kind}{n}" for n in range(15) for kind in ("slow", "fine")
    ]
    urls_df = create_local_dataframe(
        spark, [(url,) for url in all_urls * 2], "url string"
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(StopIteration):
        harvest.fetch_all(
            urls_df, FailAfterFirstBatchClient(), output_dir, n_portions=3
        )
    assert 0 < len(read_sent_requests(journal)) < len(all_urls)
    for _ in range(2):
        responses_df = harvest.fetch_all(urls_df, client, output_dir, 2).select(
            "url", "error_text"
        )
    assert_same_rows(
        responses_df,
        [(url, "timed out" if "slow" in url else None) for url in all_urls],
    )
    partition_ids, timeouts, sent_urls = zip(*read_sent_requests(journal))
    assert (set(partition_ids), set(timeouts), sorted(sent_urls)) == (
        {"0", "1"},
        {"7"},
        sorted(all_urls),
    )


def test_harvest_is_idempotent_per_run(spark, client, journal, tmp_path):
    searches_df = create_local_dataframe(
        spark, [("a", None), ("a", "")], "banda string, musica string"
    )
    sales_df = create_local_dataframe(spark, [("São João",), (None,)], "loja string")
    requests_df = harvest.build_harvest_requests(
        searches_df, sales_df, harvest.ServiceConfig()
    )
    for run_id in ("2024-01-01T08:00", "2024-01-01T08:00", "2024-01-01T09:00"):
        log_df = harvest.harvest(
            requests_df, client, str(tmp_path / "out"), run_id, n_portions=1
        )
    assert len(read_sent_requests(journal)) == 6
    assert sorted(row.reply_id for row in log_df.collect()) == [1, 2, 3, 4, 5, 6]
    assert_same_rows(
        log_df.groupBy("service").count(),
        [("quotes", 2), ("lyrics", 2), ("weather", 2)],
    )


def test_cache_handles_out_of_order_and_duplicate_responses(spark, tmp_path):
    old_success = (1, 200, "old")
    early_failure = (2, 500, None)
    latest_success = (3, 200, "new")
    late_failures = [(4, None, None), (5, 404, "gone")]
    for batch in (
        [early_failure, *late_failures],
        [latest_success],
        [old_success, early_failure],
        [latest_success, *late_failures],
    ):
        cache_df = reply_log.refresh_cache(replies(spark, batch), str(tmp_path))
    assert collect_rows(cache_df.select("body", "failures_since")) == [("new", 2)]


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_outages_across_partitions(spark):
    statuses = [500, 429, 404] + [None] * 2000 + [200] + [503] * 3
    log_df = replies(spark, [(n, status, None) for n, status in enumerate(statuses)])
    outages_df = reply_log.detect_outages(log_df).drop("service", "started_at")
    assert_same_rows(outages_df, [(3, utc(2024, 1, 1), 2000, 2000), (2004, None, 3, 0)])


def test_quarantines_malformed_quote_responses(spark, tmp_path):
    responses = [
        (1, 200, '{"A":{"bid":1}}'),
        (2, 200, '{"A":'),
        (3, 200, None),
        (4, 500, "x"),
        (5, 200, "{}"),
    ]
    assert publish_flattened(replies(spark, responses), str(tmp_path)).count() == 1
    assert_same_rows(
        Store(spark, str(tmp_path)).read("quarantine").select("reply_id"), [(2,), (3,)]
    )


def test_finds_frequent_songs_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"hit": 60_000, "just in": 1000, "just out": 799}
    songs = [
        *Counter(counts).elements(),
        *map(str, range(200_000 - sum(counts.values()))),
    ]
    random.Random(8).shuffle(songs)
    searches_df = create_local_dataframe(
        spark, [("b", song) for song in songs], "banda string, musica string"
    )
    estimates = {
        song: estimate
        for _, song, estimate in collect_rows(lyrics.find_frequent_songs(searches_df))
    }
    assert estimates == pytest.approx({"hit": 60_000, "just in": 1000}, abs=200)


def test_candles_order_quotes_by_timestamp_then_id(spark):
    noon = utc(2024, 3, 1, 12)
    midnight = utc(2024, 3, 2)
    bids = [
        (9, utc(2024, 3, 1), 5),
        (3, noon, 4),
        (2, noon, 7),
        (1, noon, 3),
        (4, noon, 0),
    ]
    responses = [
        (
            reply_id,
            "quotes",
            "",
            timestamp,
            200,
            f'{{"USDBRL": {{"bid": {bid}}}}}',
            None,
        )
        for reply_id, timestamp, bid in [*bids, (5, midnight, 6)]
    ]
    assert_same_rows(
        compute_daily_candles(
            extract_valid_quotes(
                create_local_dataframe(spark, responses, SCHEMAS["http_replies"])
            )
        ),
        [
            ("USDBRL", date(2024, 3, 1), 5, 7, 3, 4, 4),
            ("USDBRL", date(2024, 3, 2), 6, 6, 6, 6, 1),
        ],
    )
