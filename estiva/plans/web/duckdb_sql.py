"""DuckDB SQL equivalents of the web queries."""

from estiva.plans.duckdb_fragments import (
    BODY_OBJECT,
    LATEST_REPLIES,
    LYRICS_URL,
    OUTCOME,
    WEATHER_URL,
    json_member,
    json_rate,
    json_string,
)

FX_QUOTES_FLATTEN = f"""
WITH pairs AS (
    SELECT reply_id, fetched_at, e.key AS pair, arg_max(e.value, e.id) AS quote
    FROM http_replies, json_each({BODY_OBJECT}) e
    WHERE service = 'quotes' AND status_code = 200
    GROUP BY ALL),
sides AS (
    SELECT *, {json_member("quote", "bid")} AS b, {json_member("quote", "ask")} AS a
    FROM pairs WHERE json_type(quote) = 'OBJECT')
SELECT reply_id, pair, fetched_at, {json_rate("b")} AS bid, {json_rate("a")} AS ask FROM sides
"""

DOLLAR_QUOTE = f"""
SELECT r.reply_id, r.fetched_at, {OUTCOME} AS outcome, bid AS usd_bid
FROM http_replies r LEFT JOIN ({FX_QUOTES_FLATTEN}) q ON q.reply_id = r.reply_id AND pair = 'USDBRL'
WHERE service = 'quotes'
"""

FX_DAILY_CANDLES = f"""
SELECT pair, make_timestamp(epoch_us(fetched_at))::DATE AS quote_date,
       first(bid ORDER BY fetched_at, reply_id) AS open_bid, max(bid) AS high_bid,
       min(bid) AS low_bid, last(bid ORDER BY fetched_at, reply_id) AS close_bid,
       count(*) AS n_quotes
FROM ({FX_QUOTES_FLATTEN}) WHERE bid > 0 GROUP BY ALL
"""

LYRICS_REPLY_FIELDS = f"""
WITH parsed AS (SELECT *, {BODY_OBJECT} AS document FROM http_replies WHERE service = 'lyrics')
SELECT reply_id, status_code,
       list_filter(found, lambda k, i: list_position(found, k) = i) AS json_keys,
       {json_string("lyrics")} AS letra
FROM (SELECT *, json_keys(document) AS found, {json_member("document", "lyrics")} AS lyrics
      FROM parsed)
"""

ANSWERED_SEARCHES = f"""
WITH answers AS (SELECT *, {json_member(BODY_OBJECT, "lyrics")} AS lyrics FROM {LATEST_REPLIES})
SELECT s.*, {OUTCOME} AS outcome,
       coalesce(CASE WHEN status_code = 200 THEN {json_string("lyrics")} END, '') AS letra,
       letra <> '' AS found
FROM (SELECT *, {LYRICS_URL} AS url FROM song_requests) s LEFT JOIN answers USING (url)
"""

LYRICS_LOOKUP = (
    f"SELECT request_id, url, outcome, letra, found FROM ({ANSWERED_SEARCHES})"
)

SONG_LYRICS = (
    f"SELECT DISTINCT banda, musica, outcome, letra, found FROM ({ANSWERED_SEARCHES})"
)

LYRICS_COVERAGE_BY_BAND = f"""
WITH searches AS (
    SELECT DISTINCT request_id, lower(trim(banda, ' ')) AS band, lower(trim(musica, ' ')) AS song,
           found
    FROM ({ANSWERED_SEARCHES}))
SELECT band, count(*) AS n_requests, count(*) FILTER (found) AS n_found,
       count(DISTINCT song) AS n_songs,
       count(DISTINCT song) - count(DISTINCT song) FILTER (found) AS n_songs_missing
FROM searches WHERE band <> '' AND song <> '' GROUP BY band
"""

WEATHER_FETCH = f"""
SELECT loja, url, status_code, {OUTCOME} AS outcome,
       CASE WHEN status_code = 200 THEN body END AS forecast
FROM (SELECT DISTINCT loja, {WEATHER_URL} AS url FROM sales_history WHERE loja IS NOT NULL)
LEFT JOIN {LATEST_REPLIES} USING (url)
"""

HTTP_FETCH = f"""
SELECT url, status_code, CASE WHEN status_code IS NOT NULL THEN body END AS body,
       CASE WHEN status_code IS NULL THEN coalesce(error_text, '') END AS error_text
FROM {LATEST_REPLIES}
"""

REPLY_CACHE_REFRESH = """
WITH counted AS (
    SELECT *, count(*) FILTER (status_code = 200)
        OVER (PARTITION BY url ORDER BY fetched_at DESC, reply_id DESC) AS good_from_here
    FROM http_replies)
SELECT url, max(body) FILTER (status_code = 200 AND good_from_here = 1) AS body,
       max(fetched_at) FILTER (status_code = 200) AS cached_at, max(fetched_at) AS last_tried_at,
       count(*) FILTER (good_from_here = 0) AS failures_since
FROM counted GROUP BY url
"""

SERVICE_OUTAGES = """
WITH numbered AS (
    SELECT *, coalesce(status_code = 429 OR status_code >= 500, true) AS failed,
           row_number() OVER by_time AS n, lead(fetched_at) OVER by_time AS next_at
    FROM http_replies WINDOW by_time AS (PARTITION BY service ORDER BY fetched_at, reply_id)),
failures AS (
    SELECT *, n - row_number() OVER (PARTITION BY service ORDER BY n) AS run
    FROM numbered WHERE failed)
SELECT service, first(reply_id ORDER BY n) AS first_reply_id, min(fetched_at) AS started_at,
       last(next_at ORDER BY n) AS recovered_at, count(*) AS n_failures,
       count(*) - count(status_code) AS n_transport
FROM failures GROUP BY service, run HAVING count(*) >= 3
"""

HARVEST_URLS = f"""
SELECT 'quotes' AS service, 'https://quotes.example/last/USD-BRL,EUR-BRL,BTC-BRL' AS url
UNION SELECT 'lyrics', {LYRICS_URL} FROM song_requests
UNION SELECT 'weather', {WEATHER_URL} FROM sales_history WHERE loja IS NOT NULL
"""

REPLY_OUTCOMES = f"""
SELECT reply_id, service, {OUTCOME} AS outcome, CASE WHEN status_code = 200 THEN body END AS payload
FROM http_replies
"""

REPLY_ERROR_MESSAGES = f"""
WITH refusals AS (
    SELECT *, json_extract({BODY_OBJECT}, '$.error') AS plain,
           json_extract({BODY_OBJECT}, '$.erro.motivo') AS nested
    FROM http_replies WHERE status_code <> 200)
SELECT service, status_code, coalesce({json_string("plain")}, {json_string("nested")}) AS reason,
       count(*) AS n_replies
FROM refusals GROUP BY ALL
"""

REPLY_KEY_INVENTORY = f"""
SELECT service, json_key, count(*) AS n_replies, min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at
FROM (SELECT *, unnest(list_distinct(json_keys({BODY_OBJECT}))) AS json_key
      FROM http_replies WHERE status_code = 200)
GROUP BY ALL
"""
