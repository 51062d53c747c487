from __future__ import annotations

import random

import pytest

from estiva.session import create_local_dataframe, settings
from estiva.sources.csv import RECORDS_PER_BLOCK, read_csv_files
from estiva.sources.csv_types import read_typed_records
from estiva.sources.drives import ArchivedDrive, FileSystemDrive
from estiva.sources.records import Fields, overlong, drop_overlong_records
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows


def write_files(folder, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def expected_records(contents: dict[str, str]) -> list[tuple]:
    tables = {name: by_hand.csv_table(text) for name, text in contents.items()}
    return [
        (name, row_no, header, fields)
        for name, (header, records) in tables.items()
        for row_no, fields in enumerate(records, start=1)
    ]


def test_filter_matches_file_name_not_path(spark, tmp_path):
    matching = ["Vendas São João 100% a+b.txt", "2024 Vendas [1].csv"]
    non_matching = [
        "vendas.csv",
        "Estoque.csv",
        "Vendas velhas/Vendas.csv",
        "ano=2023/Vendas.csv",
    ]
    folder = write_files(
        tmp_path / "Vendas ã", dict.fromkeys(matching + non_matching, "a\n1\n")
    )
    drive = FileSystemDrive(spark)
    assert_same_rows(
        drive.csv_records(folder + "/", "Vendas").select("file_name"), zip(matching)
    )
    assert_same_rows(
        drive.csv_records(folder, "[1]").select("file_name"), zip(matching[1:])
    )
    assert_same_rows(
        drive.files(folder).select("file_name"), zip(matching + non_matching[:2])
    )


def test_records_are_numbered_across_blocks(spark, tmp_path):
    sizes = [RECORDS_PER_BLOCK - 1, RECORDS_PER_BLOCK, 2 * RECORDS_PER_BLOCK + 1]
    contents = {
        f"{n}.csv": "a,b\n" + "".join(f'{i},"x\n{i:040}"\n\n' for i in range(n))
        for n in sizes
    }
    records_df = FileSystemDrive(spark).csv_records(write_files(tmp_path, contents))
    assert_same_rows(records_df.drop("file_id"), expected_records(contents))


@pytest.mark.parametrize("whole_file_bytes", [100, 10**6])
def test_block_numbers_are_derived_from_row_numbers(spark, tmp_path, whole_file_bytes):
    n_rows = RECORDS_PER_BLOCK + 1
    selected_fields = Fields("a", by_block=True)
    folder = write_files(tmp_path, {"narrow.csv": "\n".join("a" * n_rows)})
    rows_df = read_csv_files(
        spark, folder, wanted=selected_fields, whole_file_bytes=whole_file_bytes
    )
    expected = [(row_no, row_no // RECORDS_PER_BLOCK) for row_no in range(n_rows)]
    assert_same_rows(rows_df.select("row_no", "block_no"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_small_and_split_files_have_same_partitioning(spark, tmp_path, capsys):
    folder = write_files(
        tmp_path, {"large": "a\n" * (RECORDS_PER_BLOCK + 1), "small": "a\n1"}
    )
    rows_df = read_csv_files(
        spark, folder, wanted=Fields("a", by_block=True), whole_file_bytes=100
    )
    counts_df = (
        rows_df.groupBy("file_id", "block_no", "file_name").count().drop("file_id")
    )
    assert_same_rows(
        counts_df, [(0, "large", RECORDS_PER_BLOCK), (1, "large", 1), (0, "small", 2)]
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Union")[0]


@pytest.mark.usefixtures("like_a_cluster")
def test_reads_large_files_in_splits_regardless_of_quoting(spark, tmp_path):
    # Mix tokens at random so the synthetic files have stray quotes and quoted line breaks.
    rng = random.Random(6)
    tokens = ["abc", "é", ",", ",", '"', ',"', '""', "\n", "\n", "\r\n"]
    contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=2500)) + 'x",end\n' for n in range(3)
    }
    contents["header.csv"] = (
        "\ufeff\n\n\n\n\n" + '"a' + "\n" * 20 + 'b",c\r\n' + "1,2\r\n" * 50 + "3"
    )
    contents["small.csv"] = "a\n1"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_csv_files(
            spark,
            write_files(tmp_path, contents),
            whole_file_bytes=100,
            lines_per_block=3,
        ).where("row_no > 0")
        assert_same_rows(records_df.drop("file_id"), expected_records(contents))


def test_columns_forced_to_string_keep_leading_zeros(spark):
    contents = ["id,n,x,flag\n007,1,1,TRUE\n008,NA,2,false", "x,id\n2.5,009"]
    files = [(file_id, "f", text) for file_id, text in enumerate(contents)]
    files_df = create_local_dataframe(
        spark, files, "file_id int, file_name string, content string"
    )
    typed_df = read_typed_records(files_df, ["id", "n", "x", "flag"], ["id"]).drop(
        "file_id", "row_no"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
    ]
    expected = [
        ("007", 1, 1.0, True),
        ("008", None, 2.0, False),
        ("009", None, 2.5, None),
    ]
    assert sorted(collect_rows(typed_df)) == expected


@pytest.mark.parametrize("only_spark_reaches", [False, True])
def test_reads_hidden_and_empty_files_but_skips_tool_artifacts(
    spark, tmp_path, only_spark_reaches
):
    matching = ["Vendas.csv", "_Vendas.csv", ".Vendas"]
    non_matching = ["_Estoque.csv", "_old/Vendas.csv"]
    artifacts = [
        "_SUCCESS",
        "._Vendas.csv",
        ".Vendas 2.csv.crc",
        "_temporary/0/Vendas.csv",
    ]
    folder = write_files(
        tmp_path,
        dict.fromkeys(matching + non_matching + artifacts, "a\n1") | {"empty": ""},
    )
    if only_spark_reaches:
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set("fs.viewfs.mounttable.hidden.link./data", tmp_path.as_uri())
        folder = "viewfs://hidden/data"
    drive = FileSystemDrive(spark)
    assert_same_rows(
        drive.csv_records(folder, "Vendas").select("file_name"), zip(matching)
    )
    assert_same_rows(
        drive.files(folder, recursive=True).select("subfolder", "file_name"),
        [path.rpartition("/")[::2] for path in [*matching, *non_matching, "empty"]],
    )


def test_explicit_file_paths_are_read_once_regardless_of_name(spark, tmp_path):
    names = ["jan [1].csv", "_feb.csv", "in/Vendas.csv", "in/other.csv", "unnamed.csv"]
    write_files(tmp_path, dict.fromkeys(names, "a\n1"))
    archive_rows = [
        (file_id, *name.rpartition("/")[::2], "a\n1")
        for file_id, name in enumerate(names)
    ]
    archive_df = create_local_dataframe(
        spark, archive_rows, "file_id int, folder string, file_name string, text string"
    )
    for drive, root in (
        (FileSystemDrive(spark), f"{tmp_path}/"),
        (ArchivedDrive(archive_df, "text"), ""),
    ):
        assert drive.csv_records(root + names[0]).count() == 1
        records_df = drive.csv_records(
            [root + name for name in [*names[:3], "in"]], "Vendas"
        )
        assert_same_rows(
            records_df.select("file_name"), zip([*names[:2], "Vendas.csv"])
        )
    with pytest.raises(FileNotFoundError):
        FileSystemDrive(spark).files(str(tmp_path / "absent"))


@pytest.mark.parametrize("whole_file_bytes", [5, 1000])
def test_file_is_rejected_unless_read_with_correct_encoding(
    spark, tmp_path, whole_file_bytes
):
    folder = write_files(
        tmp_path, {"old.csv": "loja\nSul\nSão João €\n".encode("cp1252")}
    )

    def read_records(encoding: str):
        rows_df = read_csv_files(
            spark, folder, "*", encoding, None, whole_file_bytes, 1
        )
        return rows_df.where("row_no > 0")

    assert_same_rows(
        overlong(read_records("utf-8")).select("fields", "problem"),
        [(["Sul"], "wrong encoding"), (["São João \x80"], "wrong encoding")],
    )
    assert_same_rows(
        drop_overlong_records(read_records("cp1252")).select("fields"),
        [(["Sul"],), (["São João €"],)],
    )
