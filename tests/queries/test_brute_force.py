"""Compare iterative and other non-SQL queries with pure Python reference implementations."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from estiva.plans.contacts import queries as contacts
from estiva.plans.migration import queries as migration
from estiva.plans.sales import queries as sales
from estiva.plans.uploads import queries as uploads
from estiva.sources.tables import SCHEMAS
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_table_rows


def test_product_name_groups(spark, data_dir):
    def normalize_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name.lower())
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return re.sub(" +", " ", unaccented).strip(" ")

    counts = Counter(
        line.produto for line in read_table_rows(data_dir, "sales_history")
    )
    normalized = {name: normalize_name(name) for name in counts if name is not None}
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if by_hand.within_one_edit(normalized[a], normalized[b])
    ]
    expected = [
        (
            name,
            min(group, key=lambda candidate: (-counts[candidate], candidate)),
            len(group),
        )
        for name, group in by_hand.find_connected_components(normalized, edges).items()
    ]
    assert_same_rows(sales.product_name_groups(spark, data_dir), expected)


def test_migration_waves(spark, data_dir):
    column_keys = {
        table.table_id: [
            (
                table.catalog_name,
                table.schema_name,
                ((f or {}).get("column_name") or "").upper(),
            )
            for f in table.field_list or []
        ]
        for table in read_table_rows(data_dir, "lake_tables")
        if not table.is_temporary and table.read_error is None
    }
    tables_by_first_column = by_hand.group_by(
        filter(column_keys.get, column_keys), lambda table: column_keys[table][0]
    )
    table_by_pk = {
        key: ids[0]
        for key, ids in tables_by_first_column.items()
        if len(ids) == 1 and key[2][:3] == "CD_"
    }
    parents = {
        table: {table_by_pk[k] for k in keys if k in table_by_pk} - {table}
        for table, keys in column_keys.items()
    }
    expected = [
        (table, len(parents[table]), wave)
        for table, wave in by_hand.compute_depths(parents).items()
    ]
    assert_same_rows(migration.migration_waves(spark, data_dir), expected)


def test_dead_letter_bisect(spark, data_dir):
    def is_rejected(row) -> bool:
        has_invalid_date = by_hand.clean(row.coluna_1) and not by_hand.day(row.coluna_1)
        return (
            has_invalid_date
            or max(len(row.coluna_2 or ""), len(row.coluna_3 or "")) > 8000
        )

    def bisect_batch(batch_rows: list, n_splits: int) -> list[tuple]:
        if not any(map(is_rejected, batch_rows)):
            return [(row.row_id, "rescued", n_splits) for row in batch_rows if n_splits]
        if len(batch_rows) == 1:
            return [(batch_rows[0].row_id, "refused", n_splits)]
        mid = (len(batch_rows) + 1) // 2
        return bisect_batch(batch_rows[:mid], n_splits + 1) + bisect_batch(
            batch_rows[mid:], n_splits + 1
        )

    rows = sorted(read_table_rows(data_dir, "load_rows"), key=lambda row: row.row_id)
    expected = [
        row_outcome
        for upload in by_hand.group_by(rows, lambda row: row.file_name).values()
        for batch in by_hand.split_into_batches(upload)
        for row_outcome in bisect_batch(batch, 0)
    ]
    assert_same_rows(uploads.dead_letter_bisect(spark, data_dir), expected)


def test_union_by_name(spark, data_dir):
    def format_timestamp(timestamp) -> str | None:
        return timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip(
            "0"
        ).rstrip(".")

    union_df = contacts.union_by_name(spark, data_dir)
    is_raw = F.col("source_table") == "raw_contacts"
    assert_same_rows(
        union_df.where(is_raw).drop("source_table"),
        [
            (
                r.sync_id,
                r.contact_id,
                r.ativo,
                r.nome,
                r.saldo,
                r.dt_carga,
                r.is_deleted,
            )
            for r in read_table_rows(data_dir, "raw_contacts")
        ],
    )
    assert_same_rows(
        union_df.where(~is_raw).withColumn("saldo", F.col("saldo").cast("double")),
        [
            ("target_contacts", None, r.contact_id, r.ativo, r.nome, r.saldo)
            + (format_timestamp(r.dt_carga), None)
            for r in read_table_rows(data_dir, "target_contacts")
        ],
    )


def test_catalog_columns(spark, data_dir):
    expected = [
        (table, ordinal, *column_ddl.split(), None)
        for table in ("lake_orders", "raw_contacts", "target_contacts", "sales_history")
        for ordinal, column_ddl in enumerate(SCHEMAS[table].split(", "), start=1)
    ]
    assert_same_rows(migration.catalog_columns(spark, data_dir), expected)


def test_import_raw_rows(spark, data_dir):
    def is_int(text: str) -> bool:
        return (
            by_hand.whole(text) is not None and -(2**31) <= by_hand.whole(text) < 2**31
        )

    type_validators = dict.fromkeys(
        ["varchar", "nvarchar", "varbinary"], lambda text: True
    ) | {
        "int": is_int,
        "bit": is_int,
        "bigint": lambda text: by_hand.whole(text) is not None,
        "float": lambda text: by_hand.number(text) is not None,
        "datetime": lambda text: by_hand.parse_timestamp(
            text.strip(" "), "%Y-%m-%d", " T"
        ),
    }
    source_columns = sorted(
        read_table_rows(data_dir, "source_columns"), key=lambda row: row.row_id
    )
    raw_rows_by_table = by_hand.group_by(
        read_table_rows(data_dir, "raw_rows"), lambda row: row.table_name
    )
    expected = {}
    for table, columns in by_hand.group_by(
        source_columns, lambda row: row.table_name
    ).items():
        if table is None or (task := table.replace("FILE_RAW_", "")) in expected:
            continue
        validators = {}
        for name, data_type in [
            (c.column_name, c.column_type) for c in columns if c.column_name is not None
        ]:
            is_audit_column = name == "ORIGEM" or (name, data_type) == (
                "DT_CARGA",
                "datetime",
            )
            data_type = (
                "varchar"
                if is_audit_column and data_type not in ("int", "bit", "bigint")
                else data_type
            )
            if data_type in type_validators:
                validators.setdefault(name, type_validators[data_type])
        has_name_collision = task.lower() in map(str.lower, expected)
        status = "skipped" if has_name_collision else "done" if validators else "failed"
        rows = [
            {
                cell["column_name"]: cell["cell_text"]
                for cell in reversed(row.cells or [])
            }
            for row in raw_rows_by_table[table.lower()] * (status == "done")
        ]
        failed_casts = [
            col
            for row in rows
            for col in validators
            if row.get(col) is not None and not validators[col](row[col])
        ]
        expected[task] = (task, status, len(rows), len(failed_casts))
    assert_same_rows(
        migration.import_raw_rows(spark, data_dir).drop("error"), expected.values()
    )


def lake_value(cell: str | None, data_type: str) -> object:
    base_type = data_type.partition("(")[0]
    if bits := {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}.get(base_type):
        integer = by_hand.whole(cell)
        return (
            Decimal(integer)
            if integer is not None and -(2**bits) <= integer < 2**bits
            else None
        )
    if base_type in ("float", "double"):
        return (
            Decimal(cell)
            if cell in ("NaN", "Infinity", "-Infinity")
            else by_hand.number(cell)
        )
    if base_type == "decimal":
        if (number := by_hand.number(cell)) is None:
            return None
        precision, scale = map(int, re.findall(r"\d+", data_type) or (10, 0))
        unscaled = number.scaleb(scale).to_integral_value(ROUND_HALF_UP)
        return unscaled.scaleb(-scale) if abs(unscaled) < 10**precision else None
    if base_type in ("date", "timestamp", "timestamp_ntz"):
        return by_hand.parse_timestamp(cell, slashes="%Y-%m-%d") and by_hand.day(cell)
    return cell


def is_accepted(value: object, cast_type: str, ddl_type: str) -> bool:
    if cast_type == "DATE":
        value = by_hand.day(str(value))
    elif isinstance(value, Decimal) and not value.is_finite():
        value = None
    elif cast_type == "INT":
        value = int(value) if -(2**31) <= int(value) < 2**31 else None
    if value is None:
        return False
    text = f"{value:f}" if isinstance(value, Decimal) else str(value)
    if ddl_type == "INT":
        return (
            by_hand.whole(text) is not None and -(2**31) <= by_hand.whole(text) < 2**31
        )
    return (
        by_hand.number(text) is not None if ddl_type == "FLOAT" else len(text) <= 8000
    )


def test_export_lake_rows(spark, data_dir):
    def is_valid_row(table, row) -> bool:
        for column in columns_by_table[table.table_id]:
            cell = dict(enumerate(row.cells or [], start=1)).get(column.ordinal)
            value = lake_value(
                cell, table.field_list[column.ordinal - 1]["data_type"] or ""
            )
            if value is not None and not is_accepted(
                value, column.cast_type, column.ddl_type
            ):
                return False
        return True

    column_types = migration.export_column_types(spark, data_dir).collect()
    columns_by_table = by_hand.group_by(column_types, lambda column: column.table_id)
    rows_by_table = by_hand.group_by(
        read_table_rows(data_dir, "lake_rows"), lambda row: row.table_id
    )
    persistent_tables = [
        table
        for table in read_table_rows(data_dir, "lake_tables")
        if not table.is_temporary
    ]
    tables_by_target = by_hand.group_by(
        persistent_tables,
        lambda table: table.table_name.upper().replace("TBL_EXEMPLO_", "EXEMPLO_"),
    )
    expected = []
    for target, tables in tables_by_target.items():
        for table in tables:
            if table.read_error is not None or len(tables) > 1:
                result = "skipped", 0, 0
            elif not columns_by_table[table.table_id]:
                result = "failed", 0, 0
            else:
                counts = Counter(
                    is_valid_row(table, row) for row in rows_by_table[table.table_id]
                )
                result = (
                    "incomplete" if counts[False] else "done",
                    counts[True],
                    counts[False],
                )
            expected.append((table.table_id, target, *result))
    assert_same_rows(
        migration.export_lake_rows(spark, data_dir).drop("error"), expected
    )
