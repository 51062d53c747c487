from __future__ import annotations

import csv
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from estiva import filesystem
from estiva.session import create_local_dataframe, new_run_folder, get_shared_folder
from estiva.sinks.csv import read_written_csv, write_csv
from estiva.sinks.store import Store, subfolder
from tests.support.compare import assert_same_rows
from tests.support.properties import few_large_examples


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(numbers=spark.range(100, 101), old=spark.range(1))
    store.replace(numbers=spark.range(1))
    store.append("run-2", numbers=spark.range(1, 2))
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    assert store.has_label("run-2") and not store.has_label("2")
    assert store.read("old", "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("old")
    (superseded,) = store.superseded_versions()
    assert_same_rows(spark.read.parquet(f"{superseded}/numbers"), [(100,)])


def test_commit_lists_only_latest_marker_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("estiva.sinks.store.MARKERS_PER_PAGE", 8)
    store = Store(spark, str(tmp_path))
    for run_no in range(1, 60):
        (store.replace if run_no in (3, 50) else store.append)(f"run{run_no}")
    listed_folders = []
    child_names = filesystem.child_names
    monkeypatch.setattr(
        filesystem,
        "child_names",
        lambda *args: listed_folders.append(args[1]) or child_names(*args),
    )
    store.append("run60")
    assert store.ends_with("run60") and not store.ends_with("run59")
    assert {folder.rpartition("/")[2] for folder in listed_folders} == {
        "_committed",
        "page-00000007",
    }

    def parse_run_numbers(folders: list[str]) -> list[int]:
        return [int(folder.rpartition("-run")[2]) for folder in folders]

    assert parse_run_numbers(store.superseded_versions()) == list(range(1, 50))
    assert parse_run_numbers(store.current_versions()) == list(range(50, 61))
    assert parse_run_numbers(store.current_versions(since="run59")) == [59, 60]
    assert store.has_label("run1") and not store.has_label("run61")


def test_failed_write_leaves_existing_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace(a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace(a=spark.range(9), b=failing_df)
    assert store.read("a").count() == store.read("b").count() == 1
    store.replace(a=spark.range(2))
    assert store.read("a").count() == 2


def test_subfolder_escapes_unsafe_names_without_collisions():
    names = ["ação", "..", "a/b", "a~2f~b", "", "~", "_hidden", "a*"]
    folders = [subfolder("out", name) for name in names]
    assert folders[0] == "out/ação" and len(set(folders)) == len(names)
    assert all(folder.count("/") == 1 and folder[4] not in "._" for folder in folders)


@few_large_examples
@given(st.lists(st.none() | st.text("a ,\"'\r\n\t\\#\0\ufeff😀"), min_size=300))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, texts):
    rows = [(text, number, text) for number, text in enumerate([*texts, "x" * 100_000])]
    df = create_local_dataframe(spark, rows, "first string, number int, last string")
    folder = tmp_path_factory.mktemp("csv") / "out"
    write_csv(df, str(folder))
    assert_same_rows(read_written_csv(spark, str(folder), df.schema), rows)
    stdlib_values = {}
    for part_file in folder.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            stdlib_values |= {
                int(row["number"]): row["last"] for row in csv.DictReader(file)
            }
    assert stdlib_values == {number: text or "" for _, number, text in rows}


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
