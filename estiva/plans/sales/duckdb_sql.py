"""DuckDB SQL equivalents of the sales queries."""

from estiva.plans.duckdb_fragments import WEATHER_URL, surrogate_key_expr, to_utc
from estiva.plans.web.duckdb_sql import FX_QUOTES_FLATTEN

PRICED_LINES = f"""(
    SELECT *, quantidade_vendida::DECIMAL(20,0) * preco_unitario AS revenue,
           {to_utc("sold_at")}::DATE AS sale_date
    FROM sales_history)"""

LINE_REVENUE = (
    f"SELECT line_id, loja, produto, revenue AS faturamento FROM {PRICED_LINES}"
)

LINES_BY_REVENUE = f"{LINE_REVENUE} ORDER BY faturamento DESC NULLS LAST, line_id"

QTY_BY_PRODUCT = """
SELECT *, row_number() OVER (ORDER BY quantidade_vendida DESC, produto) AS place
FROM (SELECT produto, coalesce(sum(quantidade_vendida), 0)::BIGINT AS quantidade_vendida
      FROM sales_history WHERE produto IS NOT NULL GROUP BY produto)
ORDER BY place
"""

REVENUE_BY_PRODUCT = f"""
SELECT produto, coalesce(sum(revenue), 0) AS faturamento,
       row_number() OVER (ORDER BY faturamento DESC, produto) AS place
FROM {PRICED_LINES} WHERE produto IS NOT NULL GROUP BY produto ORDER BY place
"""

REVENUE_BY_STORE = f"""
SELECT loja, coalesce(sum(revenue), 0) AS faturamento, row_number() OVER (ORDER BY loja) AS place
FROM {PRICED_LINES} WHERE loja IS NOT NULL GROUP BY loja ORDER BY place
"""

TOP_PRODUCTS_PER_STORE = f"""
SELECT loja, row_number() OVER (PARTITION BY loja ORDER BY faturamento DESC, produto)::INT AS place,
       produto, faturamento
FROM (SELECT loja, produto, coalesce(sum(revenue), 0) AS faturamento
      FROM {PRICED_LINES} WHERE loja IS NOT NULL AND produto IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""

MONTHLY_STORE_REVENUE = f"""
WITH months AS (
    SELECT loja, date_trunc('month', sale_date)::DATE AS month_start,
           coalesce(sum(revenue), 0) AS faturamento
    FROM {PRICED_LINES} WHERE loja IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL)
SELECT m.*, m.faturamento - b.faturamento AS revenue_change,
       sum(m.faturamento) OVER (PARTITION BY m.loja ORDER BY m.month_start) AS running_total
FROM months m
LEFT JOIN months b ON b.loja = m.loja AND b.month_start = m.month_start - INTERVAL 1 MONTH
"""

PRODUCT_REVENUE_PARETO = f"""
SELECT produto, faturamento, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - faturamento) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - faturamento) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, sum(faturamento) OVER (ORDER BY place) AS so_far,
             sum(faturamento) OVER () AS overall
      FROM ({REVENUE_BY_PRODUCT}) WHERE faturamento > 0)
"""

_MEASURES = """count(*) AS n_lines,
    coalesce(sum(quantidade_vendida), 0)::BIGINT AS quantidade_vendida,
    coalesce(sum(revenue), 0) AS faturamento"""

SALES_DASHBOARD_CUBE = f"""
WITH sales AS {PRICED_LINES}
SELECT 'store_product' AS grain, loja, produto, {_MEASURES}
FROM sales WHERE loja IS NOT NULL AND produto IS NOT NULL GROUP BY loja, produto
UNION ALL SELECT 'store', loja, NULL, {_MEASURES} FROM sales WHERE loja IS NOT NULL GROUP BY loja
UNION ALL SELECT 'product', NULL, produto, {_MEASURES}
FROM sales WHERE produto IS NOT NULL GROUP BY produto
UNION ALL SELECT 'all', NULL, NULL, {_MEASURES} FROM sales
"""

SALES_STAR_SCHEMA = f"""
SELECT DISTINCT line_id, {surrogate_key_expr("coalesce(produto, 'None')")} AS product_sk,
       {surrogate_key_expr("coalesce(loja, 'None')")} AS store_sk, sale_date, quantidade_vendida,
       revenue AS faturamento
FROM {PRICED_LINES}
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT DISTINCT line_id, produto, preco_unitario FROM sales_history
    WHERE produto IS NOT NULL AND preco_unitario IS NOT NULL),
medians AS (
    SELECT produto, list_sort(list(preco_unitario))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY produto)
SELECT line_id, produto, preco_unitario, median_price FROM priced JOIN medians USING (produto)
WHERE median_price > 0 AND (preco_unitario > median_price::DECIMAL(30,2) * 5
                            OR preco_unitario::DECIMAL(30,2) * 5 < median_price)
"""

PRICE_ELASTICITY = """
SELECT produto, count(*) AS n_lines,
       regr_slope(ln(quantidade_vendida), ln(preco_unitario)) AS elasticity,
       regr_intercept(ln(quantidade_vendida), ln(preco_unitario)) AS intercept
FROM (SELECT DISTINCT * FROM sales_history
      WHERE produto IS NOT NULL AND quantidade_vendida > 0 AND preco_unitario > 0)
GROUP BY produto
HAVING count(*) >= 30 AND count(DISTINCT preco_unitario) > 1
   AND count(DISTINCT quantidade_vendida) > 1
"""

SALES_IN_DOLLARS = f"""
WITH rates AS (
    SELECT fetched_at, arg_max(bid, reply_id) AS rate FROM ({FX_QUOTES_FLATTEN})
    WHERE pair = 'USDBRL' AND bid > 0 GROUP BY fetched_at)
SELECT loja, sale_date, sum(revenue) AS revenue_brl,
       sum(revenue::DOUBLE / rate::DOUBLE) AS revenue_usd, count(*) - count(rate) AS n_without_rate
FROM {PRICED_LINES} ASOF LEFT JOIN rates ON sold_at >= fetched_at
WHERE loja IS NOT NULL AND sold_at IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
"""

SALES_BY_WEATHER = rf"""
WITH reports AS (
    SELECT *, {to_utc("fetched_at")}::DATE AS sale_date,
           regexp_extract(body, '(?m)^Chuva (\d+(\.\d+)?) mm\r?$', 1) AS rain
    FROM http_replies WHERE status_code = 200),
days AS (
    SELECT url, sale_date, last(rain::DOUBLE ORDER BY fetched_at, reply_id) AS rain
    FROM reports WHERE reports.rain <> '' GROUP BY ALL)
SELECT loja, CASE WHEN rain > 0 THEN 'rain' WHEN rain = 0 THEN 'dry' ELSE 'unknown' END AS weather,
       count(DISTINCT sale_date) AS n_days, coalesce(sum(revenue), 0) AS faturamento
FROM (SELECT *, {WEATHER_URL} AS url FROM {PRICED_LINES}) LEFT JOIN days USING (url, sale_date)
WHERE loja IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
"""
