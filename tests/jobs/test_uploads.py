"""All taxpayer numbers in these tests are synthetic."""

from __future__ import annotations

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from estiva.operators import frames
from estiva.plans.uploads import csv_load, fields, quality, recovery, taxpayers
from estiva.plans.uploads.layouts import infer_timestamps
from estiva.session import clustered, create_local_dataframe
from estiva.sinks.store import Store
from estiva.sinks.targets import LakeTarget
from estiva.sources.csv import RECORDS_PER_BLOCK
from estiva.sources.drives import ROOT, ArchivedDrive, FileSystemDrive
from estiva.sources.tables import SCHEMAS
from tests.sources.test_csv import write_files
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows, utc

ARCHIVE_SCHEMA = "file_id bigint, file_name string, text string"

FILES = {
    "a.csv": (
        "COLUNA_2,COLUNA_1,CPF\nok,1/2/2024,007\nNA,,1\n1,2,3,4\n x ,3/3/2024,008\nNA,31/02/2024\n"
    ),
    "b.csv": 'COLUNA_1,LOTE,LOTE,cpf\nnever,"a""\nb",second,lower\n',
}


def csv_rows(folders: list[str]) -> list[dict]:
    rows = []
    for part in [part for folder in folders for part in Path(folder).glob("*.csv")]:
        with part.open(newline="", encoding="utf-8") as file:
            rows += [
                {k: v for k, v in row.items() if v} for row in csv.DictReader(file)
            ]
    return rows


def make_text_target(spark, tmp_path) -> LakeTarget:
    return LakeTarget(
        spark, str(tmp_path / "table"), fields.target_types(fields.TEXT_LOAD)
    )


def make_upload_rows(spark, *rows: tuple):
    return create_local_dataframe(spark, rows, SCHEMAS["load_rows"])


def load_archive(spark, tmp_path, *files: tuple, **options):
    archive = create_local_dataframe(spark, files, ARCHIVE_SCHEMA)
    drive = ArchivedDrive(archive, "text")
    target = make_text_target(spark, tmp_path)
    return csv_load.load_files(drive, ROOT, target, str(tmp_path / "out"), **options)


def test_load_is_idempotent_and_routes_each_record_to_one_output(spark, tmp_path):
    folder = write_files(tmp_path / "in", FILES)
    output = str(tmp_path / "out")
    target = make_text_target(spark, tmp_path)
    store = Store(spark, output)
    for _ in range(2):
        csv_load.load_files(
            FileSystemDrive(spark), folder, target, output, batch_size=2
        )
        assert_same_rows(
            target.read(), [(date(2024, 2, 1), "ok", None), (None, None, None)]
        )
        overlong = store.read("overlong").select("file_name", "row_no", "fields")
        assert collect_rows(overlong) == [("a.csv", 3, ["1", "2", "3", "4"])]
        dead_letters = sorted(
            csv_rows(store.paths("dead_letters")), key=lambda row: row["_row_no"]
        )
        assert {row.pop("_error") for row in dead_letters} == {
            "coluna_1 doesn't fit DATE"
        }
        source_locations = [
            [row.pop(f"_{name}") for name in ("file_name", "row_no", "batch_no")]
            for row in dead_letters
        ]
        assert source_locations == [
            ["b.csv", "1", "0"],
            ["a.csv", "4", "1"],
            ["a.csv", "5", "1"],
        ]
        assert dead_letters == [
            {"COLUNA_1": "never", "LOTE": "second", "cpf": "lower"},
            {"COLUNA_1": "3/3/2024", "COLUNA_2": " x ", "CPF": "008"},
            {"COLUNA_1": "31/02/2024", "COLUNA_2": "NA"},
        ]
    (original_header_file,) = Path(*store.paths("dead_letters")).glob("b.csv-*")
    header, record = csv.reader(
        original_header_file.read_text().splitlines(keepends=True)
    )
    assert list(zip(header, record))[1:3] == [("LOTE", 'a"\nb'), ("LOTE", "second")]
    with pytest.raises(ValueError, match="another batch size"):
        csv_load.load_files(
            FileSystemDrive(spark), folder, target, output, batch_size=3
        )


def test_dead_letters_preserve_all_columns_of_wide_upload(spark, tmp_path):
    record = {f"field {number}": str(number) for number in range(300)} | {
        "COLUNA_1": "never"
    }
    text = f"{','.join(record)}\n{','.join(record.values())}"
    folder = write_files(tmp_path / "in", {"w" * 250: text})
    output = str(tmp_path / "out")
    csv_load.load_files(
        FileSystemDrive(spark), folder, make_text_target(spark, tmp_path), output
    )
    (dead_letter,) = csv_rows(Store(spark, output).paths("dead_letters"))
    assert list(dead_letter.items())[:-4] == list(record.items())


def test_modified_file_with_same_name_is_loaded(spark, tmp_path):
    target = make_text_target(spark, tmp_path)
    upload_path = tmp_path / "x.csv"
    for content in ("old", "new\nnewer", "new\nnewer"):
        upload_path.write_text(f"COLUNA_2\n{content}")
        csv_load.load_files(
            FileSystemDrive(spark), str(upload_path), target, str(tmp_path / "out")
        )
    assert_same_rows(target.read().select("coluna_2"), zip(["old", "new", "newer"]))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("full_task_bytes", [frames.FULL_TASK_BYTES, 1])
def test_batching_does_not_shuffle_parsed_records(
    spark, tmp_path, monkeypatch, capsys, full_task_bytes
):
    def explain_and_cluster(df, key):
        df.explain()
        return clustered(df, key)

    monkeypatch.setattr(frames, "FULL_TASK_BYTES", full_task_bytes)
    monkeypatch.setattr(csv_load, "clustered", explain_and_cluster)
    load_archive(spark, tmp_path, (1, "a", "COLUNA_2\nx"))
    plan_after_parsing, _ = re.split(
        r"Generate posexplode\(transform", capsys.readouterr().out
    )
    assert (
        "SortMergeJoin" in plan_after_parsing and "Exchange" not in plan_after_parsing
    )
    assert plan_after_parsing.count("Sort [") == 1


def test_load_reads_each_file_once(spark, tmp_path):
    n_reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    files = create_local_dataframe(
        spark, [(n, *file) for n, file in enumerate(FILES.items())], ARCHIVE_SCHEMA
    )
    drive = ArchivedDrive(files.mapInArrow(count_reads, ARCHIVE_SCHEMA), "text")
    loaded = csv_load.load_files(
        drive, ROOT, make_text_target(spark, tmp_path), str(tmp_path / "out")
    )
    assert len(loaded.collect()) == 5 and n_reads.value == len(FILES)


@pytest.mark.usefixtures("like_a_cluster")
def test_batches_span_blocks_and_skip_overlong_records(spark, tmp_path):
    def make_csv(value: str) -> str:
        row_numbers = range(1, 3 * RECORDS_PER_BLOCK + 70)
        overlong_mask = [
            n % 37 == 0 or n // RECORDS_PER_BLOCK == 1 for n in row_numbers
        ]
        return "\n".join(
            [
                "COLUNA_2",
                *["1,2" if is_overlong else value for is_overlong in overlong_mask],
            ]
        )

    files = [
        (1, "short lines", make_csv("x")),
        (2, "long lines", make_csv('"two\nlong, quoted lines"')),
    ]
    expected = [
        (name, row_no, batch_no)
        for _, name, content in files
        for batch_no, batch in enumerate(
            by_hand.split_into_batches(by_hand.csv_records(content))
        )
        for row_no, _ in batch
    ]
    loaded = load_archive(spark, tmp_path, *files)
    assert_same_rows(loaded.select("file_name", "row_no", "batch_no"), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_archive_load_handles_missing_values_and_duplicate_ids(spark, tmp_path):
    duplicates = [(1, "twice", "COLUNA_2\na\nb")] * 2
    empty_files = [(2, "null", None), (3, "empty", ""), (4, "header", "COLUNA_2\n")]
    missing_metadata = [(5, None, "COLUNA_2\nc"), (None, "no id", "COLUNA_2\nd\n1,2")]
    loaded = load_archive(
        spark, tmp_path, *duplicates, *empty_files, *missing_metadata, batch_size=2
    )
    assert_same_rows(
        loaded.select("file_name", "row_no", "batch_no", "coluna_2"),
        [("twice", 1, 0, "a"), ("twice", 2, 1, "b")] * 2 + [(None, 1, 0, "c")],
    )
    overlong = Store(spark, str(tmp_path / "out")).read("overlong")
    assert collect_rows(overlong.select("file_name", "row_no")) == [("no id", 2)]


def test_no_dead_letter_file_is_written_without_failures(spark, tmp_path):
    batches = recovery.prepare_batches(
        make_upload_rows(spark, (1, "f", "1/2/2024", "a", "1", "7"))
    )
    target = recovery.upload_table(spark, str(tmp_path / "table"))
    assert recovery.publish_dead_letters(
        batches, target, str(tmp_path / "out")
    ).isEmpty()
    assert not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize(
    "deliveries", [["13", "2"], ["2", "123", "13"], ["3", "2", "1"]]
)
def test_taxpayer_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, deliveries
):
    df = make_upload_rows(
        spark,
        (1, "a", "1/2/2024", "old", "1", "000.000.000-07"),
        (2, "b", "bad", "NULL", "2", "7"),
        (3, "a", None, None, None, "x"),
    )
    for ids in deliveries:
        batch_df = df.where(col("row_id").isin(*map(int, ids)))
        taxpayers_df = taxpayers.upsert_taxpayers(
            batch_df.union(batch_df), str(tmp_path)
        )
    assert collect_rows(taxpayers_df) == [("00000000007", 2, None, None, "2", 2)]
    assert collect_rows(
        taxpayers.read_quarantined_rows(spark, str(tmp_path)).select("row_id")
    ) == [(3,)]


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    columns = {
        name: F.hex(col("id") % 10**power)
        for power, name in enumerate(fields.FIELD_NAMES, 2)
    }
    df = spark.range(300_000).withColumns(
        {"file_name": F.hex(col("id") % 3), **columns}
    )
    for row in quality.profile_columns(df).collect():
        exact_count = 10 ** (2 + fields.FIELD_NAMES.index(row.column_name))
        assert row.approx_distinct == pytest.approx(exact_count, rel=0.05)


def collect_guessed_timestamps(spark, files: dict[str, list], **options) -> dict:
    rows = [(name, text) for name, texts in files.items() for text in texts]
    df = create_local_dataframe(spark, rows, "file string, text string")
    return {
        row[:2]: row[2:]
        for row in collect_rows(infer_timestamps(df, "text", "file", **options))
    }


def test_timestamp_formats_are_inferred_per_file(spark):
    first_of_february = utc(2024, 2, 1)
    expected = {
        "d/M/yyyy": {
            "13/01/2024": utc(2024, 1, 13),
            "01/02/2024": first_of_february,
            "2024-02-01": None,
        },
        "M/d/yyyy": {
            "02/01/2024": first_of_february,
            "31/02/2024": None,
            "soon": None,
            None: None,
        },
        "d.M.yy": {
            "31.12.99": utc(1999, 12, 31),
            " 1.2.24 8h30 ": utc(2024, 2, 1, 8, 30),
        },
        "yyyy-M-d": {
            "2024-02-01T08:30:00.25-03:00": utc(2024, 2, 1, 11, 30, 0, 250_000)
        },
        "yyyyMMdd": {
            "20240201": first_of_february,
            "20240201T083000Z": utc(2024, 2, 1, 8, 30),
        },
        "MMM d, yyyy": {
            "February 1, 2024 12:00 AM": first_of_february,
            "Feb 1, 2024 13:00 pm": None,
        },
        "yyyy/M/d": {
            "2024/02/05 10:00:00-03": utc(2024, 2, 5, 13),
            "2024/02/05  10:00:00 UTC": utc(2024, 2, 5, 10),
            "2024/02/05 10:00:00.9999999 +0530": utc(2024, 2, 5, 4, 30, 0, 999_999),
            "2024/02/05 10:00+18:00": utc(2024, 2, 4, 16),
            "2024/02/05 10:00+18:01": None,
            "2024/02/05 10:00+01:60": None,
            "2024/02/05 10:00+99:99": None,
        },
        "d MMM yyyy": {
            "Mon, 05 Feb 2024 10:00:00 GMT": utc(2024, 2, 5, 10),
            "tuesday 3 SETEMBRO 2024": utc(2024, 9, 3),
            "5 Marketing 2024": None,
            "3 Setor 2024": None,
        },
        "ddMMMyyyy": {"05Feb2024": utc(2024, 2, 5), "05Febr2024": None},
        "d de MMM de yyyy": {"1 de março de 2024, 1:05 pm": utc(2024, 3, 1, 13, 5)},
    }
    assert collect_guessed_timestamps(spark, expected) == {
        (date_format, text): (date_format, timestamp)
        for date_format, values in expected.items()
        for text, timestamp in values.items()
    }


def test_mixed_mode_allows_multiple_formats_per_file(spark):
    texts = ["2024-02-01", "2024-02-02", "2024-02-03", "13/01/2024", "01/02/2024"]
    inferred = collect_guessed_timestamps(
        spark, {"mixed": texts, "no dates": ["x"]}, mixed=True
    )
    assert inferred["mixed", "01/02/2024"] == ("d/M/yyyy", utc(2024, 2, 1))
    assert inferred["mixed", "2024-02-01"] == ("yyyy-M-d", utc(2024, 2, 1))
    assert inferred["no dates", "x"] == (None, None)
