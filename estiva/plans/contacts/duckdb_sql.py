"""DuckDB SQL reference implementations of the contact queries."""

from estiva.plans.duckdb_fragments import number

LATEST_VERSIONS = f"""(
    SELECT contact_id, ativo, nome, {number("saldo")} AS saldo, synced_at AS dt_carga, is_deleted
    FROM raw_contacts WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY synced_at DESC, sync_id DESC) = 1
)"""

CONTACTS_MERGE = f"""
WITH applied AS (
    SELECT * FROM {LATEST_VERSIONS} v
    WHERE NOT EXISTS (SELECT 1 FROM target_contacts t
                      WHERE t.contact_id = v.contact_id AND t.dt_carga >= v.dt_carga))
SELECT * EXCLUDE is_deleted,
       CASE WHEN contact_id IN (SELECT contact_id FROM target_contacts)
            THEN 'updated' ELSE 'inserted' END AS merge_action
FROM applied WHERE NOT is_deleted
UNION ALL
SELECT *, 'kept' FROM target_contacts WHERE contact_id NOT IN (SELECT contact_id FROM applied)
"""

CONTACTS_HISTORY = """
WITH versions AS (
    SELECT *, (ativo, nome, saldo, is_deleted) AS state FROM raw_contacts
    WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id, synced_at ORDER BY sync_id DESC) = 1),
changes AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY contact_id ORDER BY synced_at))
SELECT contact_id, synced_at AS valid_from,
       lead(synced_at) OVER (PARTITION BY contact_id ORDER BY synced_at) AS valid_to,
       ativo, nome, saldo, valid_to IS NULL AS is_current
FROM changes QUALIFY NOT is_deleted
"""

CONTACTS_RECONCILE = f"""
SELECT contact_id,
       CASE WHEN t.contact_id IS NULL THEN 'only_source'
            WHEN s.contact_id IS NULL THEN 'only_target' ELSE 'changed' END AS difference,
       list_filter([CASE WHEN s.ativo IS DISTINCT FROM t.ativo THEN 'ativo' END,
                    CASE WHEN s.nome IS DISTINCT FROM t.nome THEN 'nome' END,
                    CASE WHEN s.saldo IS DISTINCT FROM t.saldo THEN 'saldo' END],
                   lambda c: c IS NOT NULL AND s.contact_id = t.contact_id) AS changed_columns
FROM (SELECT * FROM {LATEST_VERSIONS} WHERE NOT is_deleted) s
FULL JOIN target_contacts t USING (contact_id)
WHERE difference <> 'changed' OR len(changed_columns) > 0
"""

LOOKUP_FIRST_MATCH = """
SELECT cd_pedido, cd_cliente, sync_id, c.nome
FROM lake_orders LEFT JOIN (
    SELECT * FROM raw_contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY sync_id) = 1
) c ON contact_id = cd_cliente
"""
