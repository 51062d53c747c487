"""DuckDB SQL reference implementations of the surrogate key queries."""

from estiva.plans.duckdb_fragments import (
    format_guid,
    surrogate_key_expr,
    single_byte_md5,
    to_utc,
)

_ORDER_TEXTS = f"""(
    SELECT cd_pedido, cd_cliente::VARCHAR AS cd_cliente, nome,
           CASE ie_ativo WHEN true THEN 'True' WHEN false THEN 'False' END AS ie_ativo,
           vlr_total::VARCHAR AS vlr_total,
           replace(strftime({to_utc("criado_em")}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
               AS criado_em,
           altura::VARCHAR AS altura
    FROM lake_orders)"""

ORDER_KEY_PARTS = f"""
SELECT cd_pedido, coalesce(COLUMNS(* EXCLUDE cd_pedido), 'nan') FROM {_ORDER_TEXTS}
"""

ORDER_KEY_TEXTS = f"""
SELECT cd_pedido, cd_cliente || nome || ie_ativo || vlr_total || criado_em || altura AS key_text
FROM (SELECT cd_pedido, coalesce(COLUMNS(* EXCLUDE cd_pedido), 'None') FROM {_ORDER_TEXTS})
"""

SURROGATE_KEY = (
    f"SELECT cd_pedido, {surrogate_key_expr('key_text')} AS sk FROM ({ORDER_KEY_TEXTS})"
)

SURROGATE_KEY_SQL = f"""
SELECT request_id, {surrogate_key_expr("band")} AS band_sk, {surrogate_key_expr("band || song")} AS song_sk,
       {surrogate_key_expr("request_id || band || song")} AS request_sk
FROM (SELECT request_id, coalesce(banda, 'None') AS band, coalesce(musica, 'None') AS song
      FROM song_requests)
"""

SURROGATE_KEY_COLLISIONS = f"""
SELECT key_text, {surrogate_key_expr("key_text")} AS sk, n_pairs, n_rows
FROM (SELECT coalesce(cd_cliente::VARCHAR, 'None') || coalesce(qtd::VARCHAR, 'None') AS key_text,
             count(DISTINCT (cd_cliente, qtd)) AS n_pairs, count(*) AS n_rows
      FROM lake_orders GROUP BY key_text)
WHERE n_pairs > 1
"""

NAME_DIGESTS = (
    f"SELECT cd_pedido, {single_byte_md5('nome')} AS nome_md5 FROM lake_orders"
)

FILE_CONTENT_GUIDS = (
    f"SELECT file_id, {format_guid('md5(xlsx_bytes)')} AS content_guid FROM workbooks"
)
