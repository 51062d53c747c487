"""DuckDB SQL that computes each streaming query's final result from the full input."""

from estiva.plans.contacts.duckdb_sql import LATEST_VERSIONS
from estiva.plans.duckdb_fragments import surrogate_key_expr
from estiva.plans.sales.duckdb_sql import PRICED_LINES
from estiva.plans.web.duckdb_sql import ANSWERED_SEARCHES, FX_QUOTES_FLATTEN

STREAM_DAILY_STORE_REVENUE = f"""
SELECT loja, sale_date, count(*) FILTER (NOT late) AS n_lines, count(*) FILTER (late) AS n_late,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS faturamento
FROM (SELECT DISTINCT *, arrived_at > sold_at + INTERVAL 168 HOUR AS late FROM {PRICED_LINES})
WHERE loja IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
"""

STREAM_CONTACTS_UPSERT = f"""
SELECT contact_id, {surrogate_key_expr("contact_id::VARCHAR")} AS sk, ativo, nome, saldo, dt_carga
FROM {LATEST_VERSIONS} WHERE NOT is_deleted
"""

STREAM_LATEST_QUOTES = f"""
SELECT pair, bids[-1] AS bid, quoted_at, bids[-2] AS previous_bid, len(bids) AS n_quotes
FROM (SELECT pair, list(bid ORDER BY fetched_at, reply_id) AS bids, max(fetched_at) AS quoted_at
      FROM ({FX_QUOTES_FLATTEN}) WHERE bid > 0 GROUP BY pair)
"""

STREAM_LYRICS_MISSES = f"""
SELECT coalesce(banda, '') AS banda, coalesce(musica, '') AS musica, outcome,
       count(DISTINCT request_id) AS n_requests, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM ({ANSWERED_SEARCHES}) WHERE NOT found GROUP BY 1, 2, 3
"""
