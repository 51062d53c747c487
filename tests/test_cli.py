"""End-to-end CLI tests, from input files to stored results."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest

from estiva.cli import EXIT_NEEDS_ATTENTION, main
from estiva.plans.workbooks.typed_sheets import read_published_sheet
from estiva.session import create_local_dataframe
from estiva.sinks.store import Store
from estiva.sources.catalog import temporary_schema
from estiva.sources.tables import SCHEMAS, table_path
from estiva.streaming.sales import SalesFolderTotals
from tests.sources.test_csv import write_files
from tests.support import databases
from tests.support.awkward_tables import write_awkward_tables
from tests.support.compare import assert_same_rows, collect_rows, utc
from tests.support.databases import make_connection_factory, execute
from tests.support.xlsx_builder import (
    CUSTOM_DATE,
    build_formula_cell,
    build_styled_cell,
    workbook,
)

pytestmark = pytest.mark.usefixtures("spark")

NORTH_SALES_CSV = "Produto,Loja,Quantidade Vendida,Preco Unitario\nMouse,Norte,10,25.50\na,b,1,12,50\n"
SOUTH_SALES_CSV = (
    "Loja,Preco Unitario,Produto,Quantidade Vendida\nSul,850,Monitor,2\nSul,10,NULL,3\n"
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_sales_report(spark, tmp_path, output, capsys):
    files = {
        "Vendas Norte.csv": NORTH_SALES_CSV,
        "2024 Vendas Sul.txt": SOUTH_SALES_CSV,
    }
    ignored_files = {
        "Devolucoes.csv": NORTH_SALES_CSV,
        "vendas.csv": NORTH_SALES_CSV,
        "Antigos/Vendas.csv": NORTH_SALES_CSV,
    }
    input_dir = write_files(tmp_path / "Vendas", files | ignored_files)
    assert main(["sales-report", input_dir, output]) == 0
    assert collect_rows(Store(spark, output).read("reports")) == [
        ("quantity_by_product", "Mouse", 10, 1),
        ("quantity_by_product", "Monitor", 2, 2),
        ("revenue_by_product", "Monitor", 1700, 1),
        ("revenue_by_product", "Mouse", 255, 2),
        ("revenue_by_store", "Norte", 255, 1),
        ("revenue_by_store", "Sul", 1730, 2),
    ]
    main(["show", output, "overlong"])
    assert "Vendas Norte.csv|     2|" in capsys.readouterr().out
    main(["stack-sales", input_dir, output])
    assert Store(spark, output).read("sales").count() == 3


def test_workbook_sales(spark, tmp_path, output):
    sheet = [line.split(",") for line in NORTH_SALES_CSV.splitlines()[:2]]
    input_dir = write_files(
        tmp_path / "in", {"a.xlsx": workbook({"1": sheet, "2": sheet})}
    )
    main(["workbook-sales", input_dir, output])
    assert Store(spark, f"{output}/first_sheets").read("sales").count() == 1
    totals_df = Store(spark, f"{output}/all_sheets").read("totals")
    assert collect_rows(totals_df) == [("Norte", "Mouse", 2, 20, Decimal(510))]


def test_watch_sales_reads_each_file_once_regardless_of_mtime(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"Vendas 1.csv": NORTH_SALES_CSV})
    main(["watch-sales", input_dir, output])
    write_files(
        tmp_path / "in",
        {"Vendas 2.csv": NORTH_SALES_CSV, "old/Vendas.csv": NORTH_SALES_CSV},
    )
    os.utime(f"{input_dir}/Vendas 2.csv", (86_400, 86_400))
    for _ in range(2):
        main(["watch-sales", input_dir, output])
    expected = [("Norte", "Mouse", 2, 20, Decimal(510))]
    assert collect_rows(SalesFolderTotals(spark, output).result()) == expected


def test_load_with_dead_letters_returns_needs_attention(
    spark, tmp_path, output, capsys
):
    header = "COLUNA_1,COLUNA_2,COLUNA_3,CPF\n"
    files = {
        "good.csv": header + "1/2/2024,,1.5,007",
        "bad.csv": header + "junk,x,dois,008",
    }
    input_dir = write_files(tmp_path / "in", files)
    table_dir = str(tmp_path / "table")
    assert (
        main(["load", input_dir, table_dir, output, "--typed"]) == EXIT_NEEDS_ATTENTION
    )
    (dead_letters_path,) = Store(spark, output).paths("dead_letters")
    assert (
        capsys.readouterr().out
        == f"dead letters: {dead_letters_path}\ndead_letter: 1\nloaded: 1\n"
    )
    main(["watch-uploads", input_dir, table_dir, str(tmp_path / "watched"), "--typed"])
    assert collect_rows(Store(spark, table_dir).read("rows")) == [
        (utc(2024, 1, 2), "nan", 1.5)
    ]


def test_loads_single_file_into_empty_database(tmp_path, output, monkeypatch):
    db_path = tmp_path / "target.db"
    upload_path = tmp_path / "upload.csv"
    execute(db_path, "CREATE TABLE t (coluna_1, coluna_2, coluna_3)")
    monkeypatch.setattr(
        databases, "fresh", make_connection_factory(db_path), raising=False
    )
    upload_path.write_bytes("COLUNA_2\nSão João".encode("latin-1"))
    command = [
        "load",
        str(upload_path),
        "t",
        output,
        f"--connect={databases.__name__}:fresh",
    ]
    assert main(command) == EXIT_NEEDS_ATTENTION
    assert main([*command, "--encoding=latin-1", "--connections=1"]) == 0
    assert execute(db_path, "SELECT * FROM t") == [(None, "São João", None)]


def test_stack_files_preserves_all_columns(spark, tmp_path, output):
    files = {
        "1.csv": "n,ok,row_no\n1,TRUE,x",
        "2.csv": "N,n,\n007,2.5",
        "3.csv": "unused",
    }
    main(["stack-files", write_files(tmp_path / "in", files), output])
    stacked_df = Store(spark, output).read("stacked").drop("file_id", "row_no")
    assert stacked_df.columns == ["n", "ok", "row_no_2", "N_2", "_2", "unused"]
    assert_same_rows(
        stacked_df, [(1.0, True, "x", *[None] * 3), (2.5, None, None, 7, None, None)]
    )


def test_read_sheets_infers_schema_of_first_sheet(spark, tmp_path, output):
    sheet = [
        ["n", None, "n", "when"],
        ["3.0", 1e-9, True, build_styled_cell(45323.5, CUSTOM_DATE), "x"],
        [4],
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.xlsx": workbook({"1": sheet}), "b.xlsx": "no workbook"}
    )
    assert (
        main(["read-sheets", f"{input_dir}/a.xlsx", f"{input_dir}/b.xlsx", output])
        == EXIT_NEEDS_ATTENTION
    )
    sheet_df = read_published_sheet(Store(spark, output), f"file:{input_dir}/a.xlsx")
    assert sheet_df.columns == ["n", "Unnamed: 1", "n_2", "when", "Unnamed: 4"]
    assert [
        dtype for _, dtype in sheet_df.dtypes
    ] == "bigint double boolean timestamp string".split()
    assert collect_rows(sheet_df) == [
        (3, 1e-9, True, utc(2024, 2, 1, 12), "x"),
        (4, *[None] * 4),
    ]


def test_convert_workbooks_writes_one_csv_per_sheet(spark, tmp_path, output):
    cells = [["a", None, 0, False], ['x, "y"', build_formula_cell("1+2", 3)]]
    files = {
        "ação.v2.xlsx": workbook(
            {"100%": cells, "empty": [], "../up": [[1]], "bad": "<"}
        ),
        "below/a-b.xlsx": workbook({"c": [["first"]]}),
        "a.xlsx": workbook(
            {"b-c": [["second"]], "é" * 200: [["long"]], "x" * 200: [["fits"]]}
        ),
        "A-b.xlsx": workbook({"c": [["third"]]}),
        "no.xlsx": "no workbook",
    }
    input_dir = write_files(tmp_path / "in", files)
    assert main(["convert-workbooks", input_dir, output]) == EXIT_NEEDS_ATTENTION
    (csv_dir,) = Store(spark, output).paths("csv")
    paths = [path for path in Path(csv_dir).rglob("*") if path.is_file()]
    written = {
        str(path.relative_to(csv_dir)): path.read_bytes().decode() for path in paths
    }
    report = Store(spark, output).read("sheets").where("outcome = 'ok'").collect()
    assert {row.csv_path: row.csv_text for row in report} == written and len(
        report
    ) == len(written)
    assert written["ação.v2-100%.csv"] == 'a,,0,False\r\n"x, ""y""",=1+2,,\r\n'
    assert written["ação.v2-empty.csv"] == ""
    assert written["ação.v2-.._up.csv"] == "1\r\n"
    assert written["below/a-b-c.csv"] == "first\r\n"
    assert written[f"a-{'x' * 200}.csv"] == "fits\r\n"
    assert {
        row.csv_text.strip(): row.name_problem for row in report if row.name_problem
    } == {
        "1": "characters were replaced",
        "long": "the name is too long",
        "second": "another sheet has the same name",
        "third": "another sheet has the same name",
    }


def test_convert_workbooks_supports_hadoop_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.drive.link./data", tmp_path.as_uri())
    write_files(tmp_path / "in", {"x=1/a.xlsx": workbook({"b 100%": [[1, 2], [3]]})})
    assert (
        main(["convert-workbooks", "viewfs://drive/data/in", "viewfs://drive/data/out"])
        == 0
    )
    csv_path = Store(spark, str(tmp_path / "out")).read("sheets").first().csv_path
    (part_file,) = tmp_path.glob(f"out/*/csv/{csv_path}/part-*")
    assert part_file.read_bytes() == b"1,2\r\n3,\r\n"


def test_import_manifest_and_tables(spark, tmp_path, output):
    metadata = [
        ("table_name", "column_name", "column_type"),
        ("FILE_RAW_T", "ORIGEM", "varchar"),
    ]
    input_dir = write_files(tmp_path / "in", {"m.xlsx": workbook({"1": metadata})})
    main(["import-manifest", input_dir, output, "--source-tag", "CRM"])
    assert (
        Store(spark, output).read("manifest").first().select_list == "'CRM' as ORIGEM"
    )
    columns_df = create_local_dataframe(
        spark, [(1, *metadata[1])], SCHEMAS["source_columns"]
    )
    columns_df.write.parquet(table_path(str(tmp_path), "source_columns"))
    with temporary_schema(spark, {}) as raw_schema:
        spark.range(1).write.saveAsTable(f"{raw_schema}.file_raw_t")
        assert (
            main(
                [
                    "import-tables",
                    str(tmp_path),
                    raw_schema,
                    output,
                    "--source-tag",
                    "CRM",
                ]
            )
            == 0
        )
    assert collect_rows(Store(spark, f"{output}/tables/t").read("conformed")) == [
        ("CRM",)
    ]


def test_harvest_logs_requests_that_cannot_be_sent(spark, made_up_tables, output):
    url_args = [
        f"--{name}-url=unknown-scheme://x/" for name in ("quotes", "lyrics", "weather")
    ]
    main(
        ["harvest", made_up_tables["empty"], output, "first", "--portions=1", *url_args]
    )
    (response,) = Store(spark, f"{output}/log").read("replies").collect()
    assert response.status_code is None and "unknown-scheme" in response.error_text


def test_export_report_and_tables(spark, tmp_path, output):
    with temporary_schema(spark, {}) as lake_schema, temporary_schema(
        spark, {}
    ) as target_schema:
        spark.range(2).toDF("cd_a").write.saveAsTable(f"{lake_schema}.tbl_exemplo_t")
        main(["export-report", lake_schema, output])
        create_sql = Store(spark, output).read("report").first().create_sql
        assert (
            create_sql
            == "CREATE TABLE [CATALOGO_EXEMPLO].[EXEMPLO_T] (\n  [cd_a] INT\n);"
        )
        assert (
            main(
                ["export-tables", lake_schema, target_schema, str(tmp_path / "export")]
            )
            == 0
        )
        assert_same_rows(spark.table(f"{target_schema}.exemplo_t"), [(0,), (1,)])
        spark.sql(f"INSERT INTO {lake_schema}.tbl_exemplo_t VALUES ({2**40})")
        assert (
            main(["export-tables", lake_schema, target_schema, str(tmp_path / "again")])
            == EXIT_NEEDS_ATTENTION
        )


def test_lists_and_runs_queries(spark, tmp_path, output, capsys):
    main(["list"])
    assert "All products ranked by revenue." in capsys.readouterr().out
    write_awkward_tables(tmp_path)
    main(["query", str(tmp_path), "revenue_by_store", "--output", output])
    assert Store(spark, output).read("revenue_by_store").columns == [
        "loja",
        "faturamento",
        "place",
    ]
