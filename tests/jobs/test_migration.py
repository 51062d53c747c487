from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import inline, lit

from estiva.plans.migration import (
    casts,
    conform,
    drift,
    exporting,
    manifest,
    orphans,
    raw_cells,
)
from estiva.plans.migration.export_rules import ExportRules, resolve_export_columns
from estiva.plans.migration.import_rules import ImportRules, build_select_lists
from estiva.plans.migration.lake_cells import export_dumped_rows
from estiva.plans.migration.statements import Dialect, build_export_statements
from estiva.plans.migration.type_model import suggest_types
from estiva.session import create_local_dataframe
from estiva.sinks.database import DatabaseTarget
from estiva.sinks.store import Store
from estiva.sources.catalog import list_schema, temporary_schema
from estiva.sources.drives import FileSystemDrive
from estiva.sources.tables import SCHEMAS
from tests.sources.test_csv import write_files
from tests.support.compare import assert_same_rows, collect_rows, utc
from tests.support.databases import make_connection_factory, execute
from tests.support.xlsx_builder import workbook

RULES = ImportRules(source_tag="O'TAG", sync_column="synced")


def source_columns(spark, *rows: tuple):
    return create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["source_columns"]
    )


@pytest.fixture
def raw(spark):
    rows = [(1, "2.5", utc(2024, 1, 1)), (2, "2,5", utc(2024, 1, 1))]
    return create_local_dataframe(spark, rows, "id int, saldo string, synced timestamp")


@pytest.fixture
def lake(spark):
    """Yield a schema with a valid table, two with colliding target names and an unreadable view."""
    rows = [("1", Decimal("12.99"), "1/2/2024", "a"), ("x", None, None, "b")]
    orders = create_local_dataframe(
        spark, rows, "cd_a string, vlr decimal(9,2), dt_b string, `o]k` string"
    )
    with temporary_schema(spark, {}) as schema:
        for name in ("pedidos", "tbl_exemplo_x", "exemplo_x", "gone"):
            orders.write.saveAsTable(f"{schema}.{name}")
        spark.sql(f"CREATE VIEW {schema}.broken AS SELECT * FROM {schema}.gone")
        spark.sql(f"DROP TABLE {schema}.gone")
        yield schema


def test_generated_import_select_list_executes(spark, raw):
    declared = [
        ("t", "id", "int"),
        ("t", "ORIGEM", "xml"),
        ("t", "DT_CARGA", "datetime"),
    ]
    select_list = build_select_lists(
        source_columns(spark, *declared), "row_id", rules=RULES
    ).first()[1]
    imported = spark.sql(f"SELECT {select_list} FROM {{raw}}", raw=raw)
    assert collect_rows(imported) == [(n, "O'TAG", utc(2024, 1, 1)) for n in (1, 2)]


def test_conform_reports_omitted_columns_and_failed_casts(spark, raw, tmp_path):
    declared = {
        "ID": "bit",
        "saldo": "float",
        "DT_CARGA": "varchar",
        "limite": "decimal",
    }
    conformed = conform.publish_conformed(raw, declared, str(tmp_path), RULES)
    assert conformed.columns == ["id", "saldo", "DT_CARGA"]
    assert_same_rows(
        conformed, [(1, 2.5, "2024-01-01 00:00:00"), (2, None, "2024-01-01 00:00:00")]
    )
    store = Store(spark, str(tmp_path))
    assert collect_rows(store.read("left_out")) == [("limite",)]
    assert collect_rows(store.read("unconverted").where("n_unconverted > 0")) == [
        ("saldo", 2, 1)
    ]


def test_manifest_reports_omitted_files_columns_and_tables(spark, tmp_path):
    sheet = [
        manifest.METADATA_HEADERS,
        ["FILE_RAW_A", "ID", "int"],
        ["A", "X", "int"],
        ["FILE_RAW_A", "L", "xml"],
    ]
    folder = write_files(
        tmp_path / "in", {"m ã.xlsx": workbook({"s": sheet}), "b é+.xlsx": ""}
    )
    tasks = manifest.publish_manifest(
        FileSystemDrive(spark), folder, str(tmp_path / "out")
    )
    assert collect_rows(tasks.drop("file_id")) == [
        ("A", "a", "file_raw_a", "sharepoint", "ID")
    ]
    store = Store(spark, str(tmp_path / "out"))
    assert collect_rows(store.read("unreadable").select("file_name")) == [
        ("b é+.xlsx",)
    ]
    assert collect_rows(store.read("left_out_columns").drop("file_id")) == [
        ("FILE_RAW_A", "L")
    ]
    assert collect_rows(store.read("shadowed_tables").drop("file_id")) == [("A", "A")]


def test_import_isolates_failures_and_resumes(spark, raw, tmp_path):
    columns = source_columns(
        spark,
        ("FILE_RAW_GOOD", "saldo", "float"),
        ("good", "id", "int"),
        ("FILE_RAW_BAD", "absent", "int"),
        ("FILE_RAW_LATE", "id", "int"),
    )
    with temporary_schema(spark, {}) as schema:
        for name in ("file_raw_good", "good", "file_raw_bad"):
            raw.write.saveAsTable(f"{schema}.{name}")
        unchanged_tasks = [
            ("GOOD", "done", 2, 1, None),
            (
                "good",
                "skipped",
                None,
                None,
                "an earlier task writes the same lake table",
            ),
            ("BAD", "failed", None, None, "the raw table has no column absent"),
        ]
        late_task = ("LATE", "skipped", None, None, "the raw table doesn't exist")
        assert_same_rows(
            conform.import_tables(columns, schema, str(tmp_path), RULES),
            [*unchanged_tasks, late_task],
        )
        raw.write.saveAsTable(f"{schema}.file_raw_late")
        late_task = ("LATE", "done", 2, 0, None)
        assert_same_rows(
            conform.import_tables(columns, schema, str(tmp_path), RULES),
            [*unchanged_tasks, late_task],
        )
    good_store = Store(spark, str(tmp_path / "tables" / "good"))
    assert_same_rows(good_store.read("conformed"), [(2.5,), (None,)])
    assert good_store.superseded_versions() == []


def test_column_name_overrides_prefix_type_only_with_enough_samples(spark):
    label_counts = {
        ("DT_A", "datetime"): 40,
        ("DT_TEXT", "varchar"): 10,
        ("DT_RARE", "varchar"): 9,
    }
    unlabelled = [(name, "xml") for name in ("dt_text", "DT_RARE", "DT_NEW", "NEW")]
    rows = [
        ("t", *column) for column in [*Counter(label_counts).elements(), *unlabelled]
    ]
    suggested = suggest_types(
        source_columns(spark, *rows), held_out=lit(False)
    ).orderBy("row_id")
    assert [row.suggested_type for row in suggested.collect()] == [
        "string",
        *["timestamp"] * 3,
    ]


def test_export_rules_are_configurable(spark):
    df = create_local_dataframe(spark, [], "id_a string, cd_b decimal(9,2), fee string")
    rules = ExportRules(
        {"decimal": "DOUBLE"}, integer_prefixes=["ID_"], money_words=["FEE"]
    )
    resolved = [
        (column.cast_type, column.ddl_type, column.lossy)
        for column in resolve_export_columns(df, rules)
    ]
    assert resolved == [
        ("STRING", "INT", False),
        ("DOUBLE", "FLOAT", False),
        ("STRING", "FLOAT", False),
    ]


def test_strict_casts_fail_on_invalid_values_but_not_on_nulls(spark):
    df = create_local_dataframe(
        spark, [("1/2/2024", -1.5), (None, None), ("x", 3e9)], "dt_a string, b double"
    )
    expected = [(date(2024, 2, 1), -1), (None, None)]
    assert collect_rows(casts.cast_for_export(df.limit(2), strict=True)) == expected
    for name in df.columns:
        with pytest.raises(Exception, match=f"{name} can't be cast"):
            casts.cast_for_export(df.select(name), strict=True).collect()


def test_audit_is_empty_without_lossy_casts(spark):
    assert casts.audit_cast_loss(spark.range(3), key="id").isEmpty()


def test_generated_export_select_executes(spark, lake):
    spark.sql(f"CREATE VIEW {lake}.plain AS SELECT vlr, `o]k` FROM {lake}.pedidos")
    statements = build_export_statements(
        list_schema(spark, lake).where("table_name = 'plain'")
    ).first()
    assert_same_rows(spark.sql(statements.select_sql), [(12, "a"), (None, "b")])


def collect_task_statuses(tasks) -> dict:
    return {
        row.task.split("`")[-2]: (row.status, row.n_rows, row.n_problems)
        for row in tasks.collect()
    }


def test_database_export_replaces_table_and_resumes(spark, lake, tmp_path):
    db_path = tmp_path / "target.db"
    output = str(tmp_path / "out")
    execute(db_path, "CREATE TABLE PEDIDOS AS SELECT 'an earlier export'")
    dialect = Dialect(["main"], drop_template="DROP TABLE IF EXISTS %1$s;", quotes='"')
    destination = exporting.DatabaseDestination(
        make_connection_factory(db_path), dialect
    )
    skipped = dict.fromkeys(
        ["broken", "exemplo_x", "tbl_exemplo_x"], ("skipped", None, None)
    )

    tasks_without_ledger = exporting.export_schema(spark, lake, destination, output)
    assert collect_task_statuses(tasks_without_ledger) == {
        "pedidos": ("failed", None, None),
        **skipped,
    }
    DatabaseTarget(make_connection_factory(db_path), "", []).create_ledger()
    expected = {"pedidos": ("incomplete", 1, 1), **skipped}
    assert (
        collect_task_statuses(exporting.export_schema(spark, lake, destination, output))
        == expected
    )
    assert execute(db_path, "SELECT * FROM PEDIDOS") == [(1, 12.0, "2024-02-01", "a")]
    rejected = Store(spark, f"{output}/rejected/pedidos").read("rows")
    assert collect_rows(rejected) == [("x", None, None, "b", "cd_a")]

    execute(db_path, "UPDATE PEDIDOS SET vlr = 0")
    assert (
        collect_task_statuses(exporting.export_schema(spark, lake, destination, output))
        == expected
    )
    assert execute(db_path, "SELECT vlr FROM PEDIDOS") == [(0,)]


def test_export_skips_tables_when_target_is_source(spark, lake, tmp_path):
    destination = exporting.CatalogDestination(spark, [lake])
    tasks = exporting.export_schema(spark, lake, destination, str(tmp_path))
    assert set(collect_task_statuses(tasks).values()) == {("skipped", None, None)}
    assert spark.table(f"{lake}.pedidos").count() == 2


def test_export_to_jdbc_catalog(spark, lake, tmp_path):
    catalog_key = "spark.sql.catalog.embedded"
    spark.conf.set(
        catalog_key,
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set(f"{catalog_key}.url", "jdbc:derby:memory:exports;create=true")
    destination = exporting.CatalogDestination(spark, ["embedded", "APP"])
    tasks = exporting.export_schema(spark, lake, destination, str(tmp_path))
    assert collect_task_statuses(tasks)["pedidos"] == ("incomplete", 1, 1)
    assert collect_rows(spark.table("embedded.APP.PEDIDOS")) == [
        (1, 12.0, date(2024, 2, 1), "a")
    ]


def make_table_listing(spark, **tables: list[tuple[str, str]]):
    rows = [
        (n, "c", "s", name, False, None, tables[name]) for n, name in enumerate(tables)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["lake_tables"])


def test_detects_every_kind_of_schema_drift(spark):
    declared = [
        ("A", "bit"),
        ("a", "float"),
        ("B", "float"),
        ("C", "int"),
        ("D", "xml"),
    ]
    columns = source_columns(
        spark, *[("FILE_RAW_T", *c) for c in declared], ("U", "X", "bigint")
    )
    lake_tables = make_table_listing(
        spark, t=[("a", "int"), ("b", "string"), ("d", "date")], v=[("y", "int")]
    )
    assert_same_rows(
        drift.detect_schema_drift(columns, lake_tables),
        [
            ("t", "b", "double", "string", "type_changed"),
            ("t", "c", "int", None, "column_missing"),
            ("t", "d", None, "date", "column_extra"),
            ("u", "x", "bigint", None, "table_missing"),
            ("v", "y", None, "int", "table_extra"),
        ],
    )


def test_orphan_counts_are_unaffected_by_duplicate_parent_keys(spark):
    key_columns = [("CD_A", "int")]
    lake_tables = make_table_listing(
        spark,
        a=key_columns,
        b=[("CD_B", "int"), ("cd_a", "int")],
        empty=[("x", "int"), *key_columns],
    )
    child_rows = [["1", "7"], ["2", "07"], ["3", "07"], ["4", "8"], ["5", None], ["6"]]
    rows = [(0, ["7"]), (0, ["7"]), *[(1, cells) for cells in child_rows]]
    df = create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["lake_rows"]
    )
    expected = [(1, 2, 0, 4, 3, 2, 3), (2, 2, 0, 0, 0, 0, None)]
    assert_same_rows(orphans.find_orphan_keys(lake_tables, df), expected)


def test_landed_rows_are_conformed_in_one_job(spark, tmp_path):
    declared = {
        "n": "int",
        "x": "float",
        "ORIGEM": "varchar",
        "DT_CARGA": "datetime",
        "s": "varchar",
    }
    extra_columns = [
        ("FILE_RAW_T", "n", "varchar"),
        ("t", "n", "int"),
        ("U", "n", "xml"),
    ]
    columns = source_columns(
        spark, *[("FILE_RAW_T", *c) for c in declared.items()], *extra_columns
    )
    cells = [
        ("x", "2,5"),
        ("n", "3.0"),
        ("n", "4"),
        ("ORIGEM", "stale"),
        ("unlisted", "?"),
    ]
    landed_rows = [
        (n, table, utc(2024, 1, 1), cells)
        for n, table in enumerate(["file_raw_t", "u", "v"])
    ]
    df = create_local_dataframe(spark, landed_rows, SCHEMAS["raw_rows"])
    assert_same_rows(
        raw_cells.import_landed_rows(columns, df, str(tmp_path), RULES).drop("error"),
        [("T", "done", 1, 1), ("t", "skipped", 0, 0), ("U", "failed", 0, 0)],
    )
    store = Store(spark, str(tmp_path))
    assert collect_rows(store.read("conformed").select(inline("cells"))) == [
        ("n", None, 3, None, None, None),
        ("x", None, None, None, None, "2,5"),
        ("ORIGEM", "O'TAG", None, None, None, None),
        ("DT_CARGA", None, None, None, utc(2024, 1, 1), None),
        ("s", None, None, None, None, None),
    ]
    assert_same_rows(store.read("unclaimed").select("table_name"), zip("uv"))


def test_dumped_rows_are_exported_in_one_job(spark, like_a_cluster, tmp_path):
    types = {
        "cd_a": "bigint",
        "vlr": "decimal(4,2)",
        "dt_b": "string",
        "kg": "float",
        "n": "int",
    }
    text_columns = [("s", "string")]
    lake_tables = make_table_listing(
        spark,
        t=list(types.items()),
        tbl_exemplo_x=text_columns,
        exemplo_x=text_columns,
        bare=[],
    )
    dumped_rows = [
        (0, ["7", "12.995", "1/2/2024", "0.5", "003", "surplus"]),
        (0, ["seven", "99.995"]),
        (0, None),
        (0, ["3000000000", "-1.5", "never", "NaN"]),
        (1, ["clash"]),
        (9, ["unlisted"]),
    ]
    df = create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(dumped_rows)], SCHEMAS["lake_rows"]
    )
    assert_same_rows(
        export_dumped_rows(lake_tables, df, str(tmp_path)).drop("error"),
        [
            (0, "T", "incomplete", 3, 1),
            (1, "EXEMPLO_X", "skipped", 0, 0),
            (2, "EXEMPLO_X", "skipped", 0, 0),
            (3, "BARE", "failed", 0, 0),
        ],
    )
    written = Store(spark, str(tmp_path)).read("rows").orderBy("row_id").collect()
    assert written[0]["values"] == [
        ("cd_a", 7, None, None, None),
        ("vlr", None, 13.0, None, None),
        ("dt_b", None, None, date(2024, 2, 1), None),
        ("kg", None, 0.5, None, None),
        ("n", None, None, None, "3"),
    ]
    assert (
        written[1]["values"]
        == written[2]["values"]
        == [(name, *[None] * 4) for name in types]
    )
    assert [(row.outcome, row.cells, row.misfits) for row in written[3:]] == [
        ("rejected", dumped_rows[3][1], ["cd_a", "dt_b", "kg"]),
        ("unclaimed", ["clash"], None),
        ("unclaimed", ["unlisted"], None),
    ]
    with pytest.raises(ValueError, match="TIMESTAMP"):
        export_dumped_rows(
            lake_tables, df, str(tmp_path), ExportRules({"timestamp": "TIMESTAMP"})
        )
