"""DuckDB SQL reference implementations of the import and export queries."""

from estiva.plans.duckdb_fragments import parse_timestamp_sql, number, to_utc

_COLUMNS_WITH_IMPORT_RULES = """(
    SELECT *,
           CASE WHEN column_type IN ('int', 'bit') THEN 'int'
                WHEN column_type = 'bigint' THEN 'bigint'
                WHEN column_type IN ('varchar', 'nvarchar') THEN 'string'
                WHEN column_type = 'datetime' THEN 'timestamp'
                WHEN column_type = 'float' THEN 'double' END AS spark_type,
           CASE WHEN column_name IS NULL THEN NULL
                WHEN spark_type IN ('int', 'bigint') THEN 'keep'
                WHEN column_type = 'varbinary' THEN 'blank'
                WHEN column_name = 'ORIGEM' THEN 'source_tag'
                WHEN column_name = 'DT_CARGA' AND spark_type = 'string' THEN 'load_time_text'
                WHEN column_name = 'DT_CARGA' AND spark_type = 'timestamp' THEN 'load_time'
                WHEN spark_type IS NOT NULL THEN 'cast' END AS action,
           CASE action WHEN 'keep' THEN ''
                WHEN 'blank' THEN $$'' as $$
                WHEN 'source_tag' THEN $$'SHAREPOINT_CUBO' as $$
                WHEN 'load_time_text' THEN 'cast(_fivetran_synced as string) as '
                WHEN 'load_time' THEN '_fivetran_synced as '
                WHEN 'cast' THEN format('cast({} as {}) as ', column_name, spark_type)
           END || column_name AS select_expr
    FROM source_columns)"""

IMPORT_COLUMN_RULES = (
    f"SELECT row_id, spark_type, select_expr FROM {_COLUMNS_WITH_IMPORT_RULES}"
)

SOURCE_TYPE_COVERAGE = f"""
SELECT column_type, spark_type, count(*) AS n_columns FROM {_COLUMNS_WITH_IMPORT_RULES} GROUP BY ALL
"""

IMPORT_EXPRESSIONS = f"""
SELECT action, select_expr, count(*) AS n_columns FROM {_COLUMNS_WITH_IMPORT_RULES} GROUP BY ALL
"""

SELECT_LIST_BY_TABLE = f"""
SELECT table_name, coalesce(string_agg(select_expr, ', ' ORDER BY row_id), '') AS select_list,
       coalesce(list(column_name ORDER BY row_id)
                FILTER (select_expr IS NULL AND column_name IS NOT NULL), []) AS unmapped_columns,
       count(*) AS n_columns
FROM {_COLUMNS_WITH_IMPORT_RULES} WHERE table_name IS NOT NULL GROUP BY table_name
"""

IMPORT_CONFORM_APPLY = f"""
SELECT sync_id, contact_id, ativo, nome, {number("saldo")} AS saldo,
       timezone('UTC', {parse_timestamp_sql("trim(dt_cadastro, ' ')", "%Y-%m-%d", " +|T")}) AS dt_cadastro,
       'SHAREPOINT_CUBO' AS origem, synced_at AS dt_carga, '' AS foto
FROM raw_contacts
"""

_FIELDS = """(
    SELECT * EXCLUDE field, field.column_name, field.data_type
    FROM (SELECT *, unnest(field_list) AS field, generate_subscripts(field_list, 1)::INT AS ordinal
          FROM lake_tables WHERE NOT is_temporary AND read_error IS NULL)
    WHERE field.column_name IS NOT NULL)"""

SCHEMA_DRIFT_REPORT = f"""
WITH expected AS (
    SELECT lower(replace(table_name, 'FILE_RAW_', '')) AS uc_table,
           lower(column_name) AS column_name, first(spark_type ORDER BY row_id) AS expected_type
    FROM {_COLUMNS_WITH_IMPORT_RULES}
    WHERE table_name IS NOT NULL AND column_name IS NOT NULL AND spark_type IS NOT NULL
    GROUP BY 1, 2),
actual AS (
    SELECT lower(table_name) AS uc_table, lower(column_name) AS column_name,
           first(data_type ORDER BY table_id, ordinal) AS actual_type
    FROM {_FIELDS}
    WHERE catalog_name = 'lago' AND schema_name = 'importado' AND data_type IS NOT NULL
    GROUP BY 1, 2)
SELECT uc_table, column_name, expected_type, actual_type,
       CASE WHEN uc_table NOT IN (SELECT uc_table FROM actual) THEN 'table_missing'
            WHEN uc_table NOT IN (SELECT uc_table FROM expected) THEN 'table_extra'
            WHEN actual_type IS NULL THEN 'column_missing'
            WHEN expected_type IS NULL THEN 'column_extra' ELSE 'type_changed' END AS drift
FROM expected FULL JOIN actual USING (uc_table, column_name)
WHERE expected_type IS DISTINCT FROM actual_type
"""

_FIELDS_WITH_EXPORT_RULES = f"""(
    SELECT *, upper(column_name) AS n, split_part(data_type, '(', 1) AS t,
           CASE WHEN starts_with(n, 'DT_') THEN 'DATE'
                WHEN t IN ('tinyint', 'smallint', 'int', 'decimal', 'double') THEN 'INT'
                WHEN t = 'bigint' THEN 'BIGINT' WHEN t = 'float' THEN 'DOUBLE'
                WHEN t IN ('date', 'timestamp', 'timestamp_ntz') THEN 'DATE'
                ELSE 'STRING' END AS cast_type,
           CASE WHEN n[:3] IN ('CD_', 'NR_', 'IE_') THEN 'INT' WHEN n[:3] = 'DT_' THEN 'DATE'
                WHEN regexp_matches(n, 'VAL|VLR|PRECO|PERCENTUAL|TAXA|CUSTO') THEN 'FLOAT'
                WHEN t IN ('date', 'timestamp', 'timestamp_ntz') THEN 'DATE'
                WHEN t IN ('decimal', 'double', 'float') THEN 'FLOAT'
                ELSE 'VARCHAR(8000)' END AS ddl_type,
           coalesce((t IN ('decimal', 'double') AND cast_type = 'INT')
                    OR t IN ('timestamp', 'timestamp_ntz'), false) AS lossy
    FROM {_FIELDS})"""

EXPORT_COLUMN_TYPES = f"""
SELECT table_id, ordinal, column_name, cast_type, ddl_type, lossy FROM {_FIELDS_WITH_EXPORT_RULES}
"""

CAST_USAGE = f"""
SELECT data_type, cast_type, lossy, count(*) AS n_columns FROM {_FIELDS_WITH_EXPORT_RULES} GROUP BY ALL
"""

TARGET_TYPE_USAGE = f"""
SELECT cast_type, ddl_type, count(*) AS n_columns, min(column_name) AS example
FROM {_FIELDS_WITH_EXPORT_RULES} GROUP BY ALL
"""

EXPORT_REPORT = f"""
WITH fields AS (
    SELECT *, CASE WHEN regexp_full_match(column_name, '[A-Za-z_][A-Za-z0-9_]*') THEN column_name
                   ELSE '`' || replace(column_name, '`', '``') || '`' END AS shown
    FROM {_FIELDS_WITH_EXPORT_RULES}),
lists AS (
    SELECT table_id,
           string_agg(printf('CAST(%s AS %s) AS %s', shown, cast_type, shown), ', '
                      ORDER BY ordinal) AS casts,
           string_agg(printf('[%s] %s', replace(column_name, ']', ']]'), ddl_type), ',\n  '
                      ORDER BY ordinal) AS definitions
    FROM fields GROUP BY table_id)
SELECT table_id,
       printf('`%s`.`%s`.`%s`', replace(catalog_name, '`', '``'), replace(schema_name, '`', '``'),
              replace(table_name, '`', '``')) AS tabela,
       if(read_error IS NULL, '✅ OK', '❌ Erro') AS status,
       split_part(coalesce(read_error, ''), '\n', 1) AS erro,
       if(read_error IS NULL, concat('SELECT ', casts, ' FROM ', tabela, ' ;'), '') AS select_sql,
       coalesce(casts, '') AS colunas,
       printf('[CATALOGO_EXEMPLO].[%s]',
              replace(replace(upper(table_name), 'TBL_EXEMPLO_', 'EXEMPLO_'), ']', ']]'))
           AS nome_ddl,
       if(read_error IS NULL, concat('CREATE TABLE ', nome_ddl, ' (\n  ', definitions, '\n);'), '')
           AS create_sql,
       printf($$IF OBJECT_ID('%s', 'U') IS NOT NULL DROP TABLE %s;$$,
              replace(nome_ddl, $$'$$, $$''$$), nome_ddl) AS drop_sql
FROM lake_tables LEFT JOIN lists USING (table_id) WHERE NOT is_temporary
"""

_READABLE_TABLES = f"({EXPORT_REPORT}) WHERE status = '✅ OK'"

TARGET_TABLE_NAMES = f"SELECT table_id, tabela, nome_ddl FROM {_READABLE_TABLES}"

SELECT_STATEMENTS = f"SELECT table_id, select_sql FROM {_READABLE_TABLES}"

CREATE_STATEMENTS = f"SELECT table_id, create_sql FROM {_READABLE_TABLES}"

DROP_STATEMENTS = f"SELECT DISTINCT nome_ddl, drop_sql FROM {_READABLE_TABLES}"

EXPORT_NAME_CLASHES = """
SELECT replace(upper(table_name), 'TBL_EXEMPLO_', 'EXEMPLO_') AS target_name,
       count(*) AS n_tables, list(table_id ORDER BY table_id) AS table_ids
FROM lake_tables WHERE NOT is_temporary GROUP BY target_name HAVING count(*) > 1
"""

EXPORT_CAST_APPLY = f"""
SELECT * REPLACE (
    ie_ativo::VARCHAR AS ie_ativo,
    ({parse_timestamp_sql("dt_validade")})::DATE AS dt_validade,
    TRY_CAST(trunc(vlr_total) AS INT) AS vlr_total,
    {to_utc("criado_em")}::DATE AS criado_em,
    peso::DOUBLE AS peso,
    TRY_CAST(trunc(altura) AS INT) AS altura,
    parcelas::INT AS parcelas,
    '[' || array_to_string(list_transform(etiquetas, lambda e: coalesce(e, 'null')), ', ') || ']'
        AS etiquetas)
FROM lake_orders
"""

EXPORT_LOSS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(o.{name}) AS n_values,
           count(o.{name}) - count(c.{name}) AS n_failed,
           count(*) FILTER ({untruncated} <> c.{name}) AS n_cut,
           min(cd_pedido) FILTER (o.{name} IS NOT NULL AND coalesce({untruncated} <> c.{name}, true))
               AS first_affected
    FROM lake_orders o JOIN ({EXPORT_CAST_APPLY}) c USING (cd_pedido)
    """
    for name, untruncated in {
        "dt_validade": parse_timestamp_sql("o.dt_validade"),
        "vlr_total": "o.vlr_total",
        "criado_em": to_utc("o.criado_em"),
        "altura": "o.altura",
    }.items()
)

_TYPE_CHECKS = {
    "INT": f"""{number("v", "DECIMAL(38,20)")} % 1 = 0
        AND {number("v")} BETWEEN -2147483648 AND 2147483647""",
    "DATE": "true",
    "FLOAT": f"if(is_text, {number('v')} IS NOT NULL, isfinite(TRY_CAST(v AS DOUBLE)))",
    "VARCHAR(8000)": "length(v) <= 8000",
}

EXPORT_FIT_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{ddl_type}' AS ddl_type, count(*) AS n_values,
           count(*) FILTER (NOT fits) AS n_misfits, min(cd_pedido) FILTER (NOT fits) AS first_misfit
    FROM (SELECT cd_pedido, {name}::VARCHAR AS v, typeof({name}) = 'VARCHAR' AS is_text,
                 coalesce({_TYPE_CHECKS[ddl_type]}, false) AS fits
          FROM ({EXPORT_CAST_APPLY}) WHERE {name} IS NOT NULL)
    """
    for ddl_type, names in {
        "INT": ("cd_pedido", "cd_cliente", "nr_nota", "ie_ativo"),
        "DATE": ("dt_validade", "criado_em"),
        "FLOAT": ("vlr_total", "avaliacao", "peso", "altura"),
        "VARCHAR(8000)": ("nome", "qtd", "parcelas", "etiquetas"),
    }.items()
    for name in names
)

NAN_TO_NULL = """
SELECT cd_pedido, if(isnan(o.peso), NULL, o.peso) AS peso,
       if(isnan(o.altura), NULL, o.altura) AS altura, avaliacao, vlr_total,
       if(isnan(o.peso), 1, 0) + if(isnan(o.altura), 1, 0) AS n_replaced
FROM lake_orders o
"""

LAKE_ORPHAN_KEYS = """
WITH fields AS (
    SELECT table_id, catalog_name, schema_name, upper(unnest(field_list).column_name) AS name,
           generate_subscripts(field_list, 1)::INT AS ordinal
    FROM lake_tables WHERE NOT is_temporary AND read_error IS NULL
), owners AS (
    SELECT catalog_name, schema_name, name, min(table_id) AS parent_id
    FROM fields WHERE ordinal = 1 AND starts_with(name, 'CD_') GROUP BY ALL HAVING count(*) = 1
), cited AS (
    SELECT table_id, ordinal, parent_id, row_id, cells[ordinal] AS cell
    FROM fields JOIN owners USING (catalog_name, schema_name, name)
    LEFT JOIN lake_rows USING (table_id)
    WHERE table_id <> parent_id
), judged AS (
    SELECT *, cell IS NOT NULL AND NOT EXISTS (
        FROM lake_rows held WHERE held.table_id = parent_id AND held.cells[1] = cell) AS is_orphan
    FROM cited
)
SELECT table_id, ordinal, parent_id, count(cell) AS n_references,
       count(*) FILTER (is_orphan) AS n_orphans,
       count(DISTINCT cell) FILTER (is_orphan) AS n_missing_keys,
       min(row_id) FILTER (is_orphan) AS first_orphan
FROM judged GROUP BY ALL
"""
