"""Test that streaming results match a single pass despite out-of-order data, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import get, raise_error

from estiva.session import create_local_dataframe, settings, get_shared_folder
from estiva.sources.drives import ArchivedDrive
from estiva.sources.files import stream_folder
from estiva.sources.http import RecordedClient
from estiva.sources.tables import read_table, stream_table, table_path
from estiva.streaming import job as stream_job
from estiva.streaming import queries
from estiva.streaming.contacts import CurrentContacts
from estiva.streaming.sales import DailyStoreRevenue, SalesFolderTotals
from estiva.streaming.uploads import UploadLoader
from estiva.streaming.web import LatestQuotes, LyricsMisses
from tests.jobs.test_uploads import csv_rows, make_text_target
from tests.queries.test_csv_files import select_sales_files
from tests.sources.test_csv import write_files
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture
def tables(made_up_tables) -> str:
    return made_up_tables["awkward"]


@pytest.fixture
def run_roughly(spark, tables, tmp_path, monkeypatch):
    """Stream a table in three random batches; fail the second after its write, then replay it."""
    monkeypatch.setattr(stream_job, "MAX_UNMERGED_VERSIONS", 2)

    def run(job_factory, table_name: str, transform=lambda stream: stream):
        table = pq.read_table(table_path(tables, table_name))
        permutation = random.Random(9).sample(range(len(table)), len(table))
        input_dir = Path(table_path(str(tmp_path), table_name))
        input_dir.mkdir()
        for batch_no in range(3):
            pq.write_table(
                table.take(permutation[batch_no::3]), input_dir / f"{batch_no}.parquet"
            )
            stream = transform(stream_table(spark, str(tmp_path), table_name))
            if batch_no == 1:
                with pytest.raises(Exception, match="stopped after writing"):
                    inject_failure(job_factory(str(tmp_path / "job"))).catch_up(stream)
            job = job_factory(str(tmp_path / "job"))
            job.catch_up(stream)
        return job

    return run


def inject_failure(job):
    original_apply = job.apply

    def apply_then_fail(batch, label):
        original_apply(batch, label)
        raise RuntimeError("stopped after writing")

    job.apply = apply_then_fail
    return job


def test_sales_folder(spark, tables, run_roughly):
    job = run_roughly(
        lambda folder: SalesFolderTotals(spark, folder),
        "sales_files",
        lambda stream: ArchivedDrive(stream, "csv_text").files("Vendas"),
    )
    assert_same_rows(
        job.result(), collect_rows(queries.stream_sales_folder(spark, tables))
    )
    texts = [file.csv_text for file in select_sales_files(tables)]
    n_overlong = sum(
        len(by_hand.csv_table(t)[1]) - len(by_hand.csv_records(t)) for t in texts
    )
    assert job.side_table("overlong").count() == n_overlong > 0


def test_daily_store_revenue(spark, tables, run_roughly):
    job = run_roughly(lambda folder: DailyStoreRevenue(spark, folder), "sales_history")
    expected = collect_rows(queries.stream_daily_store_revenue(spark, tables))
    assert_same_rows(job.result(), expected)
    assert job.side_table("late_lines").count() == sum(row[3] for row in expected) > 0


def test_contacts(spark, tables, run_roughly):
    job = run_roughly(lambda folder: CurrentContacts(spark, folder), "raw_contacts")
    assert_same_rows(
        job.result(), collect_rows(queries.stream_contacts_upsert(spark, tables))
    )
    n_null_keys = sum(
        row.contact_id is None for row in read_table_rows(tables, "raw_contacts")
    )
    assert job.side_table("quarantine").count() == n_null_keys > 0


def test_latest_quotes(spark, tables, run_roughly):
    job = run_roughly(lambda folder: LatestQuotes(spark, folder), "http_replies")
    assert_same_rows(
        job.result(), collect_rows(queries.stream_latest_quotes(spark, tables))
    )


def test_lyrics_misses(spark, tables, run_roughly):
    client = RecordedClient(read_table(spark, tables, "http_replies"))
    job = run_roughly(
        lambda folder: LyricsMisses(spark, folder, client), "song_requests"
    )
    assert_same_rows(
        job.result(), collect_rows(queries.stream_lyrics_misses(spark, tables))
    )


def test_uploads(spark, tables, run_roughly, tmp_path):
    target = make_text_target(spark, tmp_path)
    job = run_roughly(
        lambda folder: UploadLoader(spark, folder, target),
        "load_files",
        lambda stream: ArchivedDrive(stream, "csv_text").all_files(),
    )
    summaries = collect_rows(queries.stream_csv_load(spark, tables))
    assert_same_rows(job.result(), summaries)
    n_dead_letters = len(csv_rows(job.loads.paths("dead_letters")))
    stored_counts = [
        target.read().count(),
        n_dead_letters,
        job.loads.read("overlong").count(),
    ]
    assert stored_counts == [
        sum(summary[index] for summary in summaries) for index in (2, 3, 4)
    ]


def test_folder_stream_handles_empty_start_and_cleans_up_temp_files(spark, tmp_path):
    def list_temp_paths() -> set[Path]:
        shared_dir = Path(get_shared_folder(spark))
        return {*shared_dir.glob("estiva/intermediate-*"), *shared_dir.glob("*/rdd-*")}

    (tmp_path / "in").mkdir()
    job = UploadLoader(spark, str(tmp_path / "job"), make_text_target(spark, tmp_path))
    paths_before = list_temp_paths()
    per_file_stream = stream_folder(spark, str(tmp_path / "in"), batch_bytes=1)
    empty_df = job.catch_up(per_file_stream)
    assert empty_df.isEmpty()
    write_files(
        tmp_path / "in",
        {"a": "COLUNA_1\n1/2/2024", "b": "COLUNA_1\nnever", "c": "x\n1,2"},
    )
    summaries = job.catch_up(per_file_stream)
    assert_same_rows(
        summaries, [("a", 1, 1, 0, 0), ("b", 1, 0, 1, 0), ("c", 0, 0, 0, 1)]
    )
    assert summaries.dtypes == empty_df.dtypes and list_temp_paths() <= paths_before


def test_large_streamed_files_are_read_in_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("estiva.sources.files.WHOLE_FILE_BYTES", 100)
    files = {"large": "COLUNA_2\n" + '"two\nlines"\n' * 250, "small": "COLUNA_2\none"}
    job = UploadLoader(spark, str(tmp_path / "job"), make_text_target(spark, tmp_path))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        summaries = job.catch_up(
            stream_folder(spark, write_files(tmp_path / "in", files))
        )
    assert_same_rows(summaries, [("large", 2, 250, 0, 0), ("small", 1, 1, 0, 0)])


def test_replaying_committed_load_skips_parsing(spark, tmp_path):
    def make_loader() -> UploadLoader:
        return UploadLoader(
            spark, str(tmp_path / "job"), make_text_target(spark, tmp_path)
        )

    files = stream_folder(spark, write_files(tmp_path / "in", {"a": "COLUNA_2\nx"}))
    with pytest.raises(Exception, match="stopped after writing"):
        inject_failure(make_loader()).catch_up(files)
    replay_job = make_loader()
    fails_if_parsed = raise_error(get("fields", 0)).cast("string")
    replay_job.prepare = (
        lambda stream: make_loader().prepare(stream).withColumn("trap", fails_if_parsed)
    )
    assert collect_rows(replay_job.catch_up(files)) == [("a", 1, 1, 0, 0)]


@pytest.mark.usefixtures("like_a_cluster")
def test_load_summaries_handle_missing_values_and_duplicate_ids(spark, tmp_path):
    files = [(1, "twice", "COLUNA_2\na")] * 2 + [
        (2, "header", "COLUNA_2"),
        (3, "empty", ""),
    ]
    files += [(4, None, "COLUNA_1\nnever"), (None, "no id", "COLUNA_2\nb\n1,2")]
    files_df = create_local_dataframe(
        spark, files, "file_id bigint, file_name string, csv_text string"
    )
    files_df.write.parquet(table_path(str(tmp_path), "load_files"))
    expected = [("twice", 0, 2, 0, 0), ("header", 0, 0, 0, 0), ("empty", 0, 0, 0, 0)]
    expected += [(None, 1, 0, 1, 0), ("no id", 0, 0, 0, 1)]
    assert_same_rows(queries.stream_csv_load(spark, str(tmp_path)), expected)


def test_empty_micro_batches_add_no_side_table_versions(spark, tmp_path):
    job = DailyStoreRevenue(spark, str(tmp_path))
    for label, n_rows in [("a", 0), ("b", 0), ("c", 2), ("c", 2), ("d", 0)]:
        job.set_aside("late_lines", spark.range(n_rows), label)
    assert job.side_table("late_lines").count() == 2
    assert len(list((tmp_path / "late_lines" / "_committed").glob("0*"))) == 2
