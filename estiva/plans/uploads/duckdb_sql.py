"""DuckDB SQL equivalents of the upload queries that read rows already split into fields."""

from estiva.plans.duckdb_fragments import nullify_tokens, parse_timestamp_sql, number

_ROWS = f"""(
    SELECT *, ({parse_timestamp_sql("coluna_1")})::DATE AS parsed_date,
           coluna_1 IS NOT NULL AND parsed_date IS NULL AS bad_date,
           coalesce(greatest(length(coluna_2), length(coluna_3)) > 8000, false) AS too_long
    FROM (SELECT row_id, file_name, {nullify_tokens("coluna_1")} AS coluna_1,
                 {nullify_tokens("coluna_2")} AS coluna_2, {nullify_tokens("coluna_3")} AS coluna_3,
                 {nullify_tokens("cpf")} AS cpf
          FROM load_rows))"""

_BATCHED = f"""(
    SELECT *, count(*) OVER batch AS batch_size, bool_or(bad_date OR too_long) OVER batch AS fails
    FROM (SELECT *, ntile(n_batches) OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS batch_no
          FROM (SELECT *, greatest(1, count(*) OVER (PARTITION BY file_name) // 100) AS n_batches
                FROM {_ROWS}))
    WINDOW batch AS (PARTITION BY file_name, batch_no))"""

BATCH_ASSIGN = (
    f"SELECT row_id, file_name, batch_no, batch_size::INT AS batch_size FROM {_BATCHED}"
)

INSERT_PARAMETERS = f"""
SELECT coalesce(parsed_date::VARCHAR, coluna_1) AS coluna_1, coluna_2, coluna_3 FROM {_ROWS}
"""

BATCH_VERDICTS = f"""
SELECT file_name || '#' || batch_no AS batch_id,
       CASE WHEN bool_or(bad_date) THEN 'coluna_1 doesn''t fit DATE'
            WHEN max(length(coluna_2)) > 8000 THEN 'coluna_2 doesn''t fit VARCHAR(8000)'
            WHEN max(length(coluna_3)) > 8000 THEN 'coluna_3 doesn''t fit VARCHAR(8000)'
       END AS error
FROM {_BATCHED} GROUP BY batch_id
"""

DB_RETRY_FAILED = f"""
SELECT file_name, batch_no, count(*)::INT AS n_rows,
       (count(*) FILTER (bad_date OR too_long))::INT AS n_refused,
       CASE WHEN fails OR batch_no % 5 = 1 THEN 2 ELSE 1 END AS attempts,
       CASE WHEN fails THEN 'dead_letter' WHEN batch_no % 5 = 1 THEN 'loaded_on_retry'
            ELSE 'loaded' END AS outcome,
       (count(*) FILTER (NOT fails))::INT AS n_in_target
FROM {_BATCHED} GROUP BY file_name, batch_no, fails
"""

DEAD_LETTER_CSV = f"""
SELECT row_id, file_name, batch_no, coalesce(parsed_date::VARCHAR, coluna_1) AS coluna_1,
       coluna_2, coluna_3, cpf,
       CASE WHEN bad_date THEN 'bad_date' WHEN too_long THEN 'too_long'
            ELSE 'same_batch' END AS reason
FROM {_BATCHED} WHERE fails
"""

LOAD_RESUME = f"""
SELECT row_id, file_name, parsed_date AS coluna_1, coluna_2, coluna_3
FROM {_BATCHED} WHERE NOT fails
"""

LOAD_UPSERT_BY_CPF = f"""
WITH numbered AS (
    SELECT * REPLACE (lpad(digits, 11, '0') AS cpf)
    FROM (SELECT *, regexp_replace(cpf, '[-. ]', '', 'g') AS digits FROM {_ROWS})
    WHERE regexp_full_match(digits, '[0-9]{{1,11}}'))
SELECT cpf, row_id, parsed_date AS coluna_1, coluna_2, coluna_3,
       count(*) OVER (PARTITION BY cpf) AS n_records
FROM numbered QUALIFY row_id = max(row_id) OVER (PARTITION BY cpf)
"""

PARSE_DATE_MULTI = f"""
SELECT row_id, parsed_date, CASE WHEN bad_date THEN coluna_1 END AS unparsed_text FROM {_ROWS}
"""

COERCED_TIMESTAMPS = f"""
SELECT row_id, timezone('UTC', {parse_timestamp_sql("coluna_1", "%m/%d/%Y", " +|T")}) AS parsed_at
FROM load_rows
"""

LOAD_FILE_QUALITY = f"""
SELECT file_name, count(*) AS n_rows,
       count(*) - count(coluna_1 || coluna_2 || coluna_3 || cpf) AS n_incomplete,
       count(*) FILTER (bad_date) AS n_bad_dates,
       count(coluna_3) - count({number("coluna_3")}) AS n_bad_amounts,
       count(*) FILTER (too_long) AS n_too_long,
       count(*) - count(DISTINCT (coluna_1, coluna_2, coluna_3, cpf)) AS n_repeats
FROM {_ROWS} GROUP BY file_name
"""

DATE_ORDER_BY_FILE = f"""
SELECT file_name, count(d) FILTER (m IS NULL) AS n_day_only,
       count(m) FILTER (d IS NULL) AS n_month_only, count(*) FILTER (d <> m) AS n_ambiguous,
       CASE WHEN n_day_only > n_month_only THEN 'day_first'
            WHEN n_day_only < n_month_only THEN 'month_first' ELSE 'unknown' END AS date_order
FROM (SELECT file_name, {parse_timestamp_sql("coluna_1")} AS d, {parse_timestamp_sql("coluna_1", "%m/%d/%Y")} AS m
      FROM load_rows)
GROUP BY file_name
"""
