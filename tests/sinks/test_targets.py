"""Verify that lake and database targets provide the same load guarantees."""

from __future__ import annotations

import math
import re
import sqlite3
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from estiva.operators.batches import assign_batches
from estiva.operators.loading import load_with_bisection, load_with_retry
from estiva.session import create_local_dataframe
from estiva.sinks import targets
from estiva.sinks.database import DatabaseTarget
from estiva.sinks.targets import LakeTarget, OutageSimulator
from tests.support.compare import assert_same_rows, collect_rows, utc
from tests.support.databases import make_connection_factory, execute


@pytest.fixture(params=["lake", "database"])
def table(request, spark, tmp_path):
    """Provide a target that rejects notes over three characters and a helper to read its IDs."""
    if request.param == "lake":
        lake = LakeTarget(spark, str(tmp_path), {"id": "BIGINT", "note": "VARCHAR(3)"})
        return SimpleNamespace(
            target=lake, ids=lambda: sorted(r.id for r in lake.read().collect())
        )
    path = tmp_path / "target.db"
    execute(path, "CREATE TABLE t (id INT, note TEXT CHECK (length(note) <= 3))")
    database = DatabaseTarget(
        make_connection_factory(path), "t", ["id", "note"], max_connections=2
    )
    database.create_ledger()
    return SimpleNamespace(
        target=database,
        ids=lambda: sorted(id_ for (id_,) in execute(path, "SELECT id FROM t")),
    )


def make_batches(spark, n_rows: int, bad: list[int], size: int = 100):
    note = when(col("id").isin(bad), "too long").otherwise("ok")
    df = spark.range(n_rows).withColumns({"file": lit("f"), "note": note})
    return assign_batches(df, "file", "id", size)


def test_load_with_retry_is_atomic_per_batch_and_idempotent(spark, table):
    batches_df = make_batches(spark, 302, bad=[301])
    outcomes_df = load_with_retry(
        batches_df, OutageSimulator(table.target, col("batch_no") == 1)
    ).fates()
    summary_df = outcomes_df.select(
        "batch_id", "attempts", "outcome", isnotnull("error")
    )
    expected = [("f#0", 1, "loaded", False), ("f#1", 2, "loaded_on_retry", False)]
    assert_same_rows(summary_df, [*expected, ("f#2", 2, "dead_letter", True)])
    assert table.ids() == list(range(202))

    rerun_df = load_with_retry(batches_df, table.target).fates().orderBy("batch_id")
    assert [row.outcome for row in rerun_df.collect()] == [
        "loaded",
        "loaded",
        "dead_letter",
    ]
    assert table.ids() == list(range(202))


def test_bisection_loads_each_valid_row_exactly_once(spark, table):
    batches_df = make_batches(spark, 10, bad=[7], size=5)
    recovered_rows = [
        (5, "rescued", 2),
        (6, "rescued", 2),
        (8, "rescued", 1),
        (9, "rescued", 1),
    ]
    for _ in range(2):
        outcomes_df = load_with_bisection(batches_df, table.target).select(
            "id", "outcome", "n_splits"
        )
        assert_same_rows(outcomes_df, [*recovered_rows, (7, "refused", 2)])
        assert table.ids() == [0, 1, 2, 3, 4, 5, 6, 8, 9]


def test_connection_failure_dead_letters_batches_without_failing_job(spark, tmp_path):
    target = DatabaseTarget(
        make_connection_factory(tmp_path / "no" / "such.db"), "t", ["id"]
    )
    outcomes_df = load_with_retry(make_batches(spark, 200, bad=[]), target).fates()
    expected = [("dead_letter", "unable to open database file")] * 2
    assert collect_rows(outcomes_df.select("outcome", "error")) == expected


def test_database_target_writes_nan_as_null_and_timestamps_in_utc(spark, tmp_path):
    path = tmp_path / "target.db"
    execute(path, "CREATE TABLE t (amount, at)")
    target = DatabaseTarget(make_connection_factory(path), "t", ["amount", "at"])
    target.create_ledger()
    df = create_local_dataframe(
        spark, [(1, math.nan, utc(2024, 1, 1))], "id int, amount double, at timestamp"
    )
    assert collect_rows(target.insert(assign_batches(df, "id", "id"))) == [
        ("1#0", None)
    ]
    assert execute(path, "SELECT * FROM t") == [(None, "2024-01-01 00:00:00")]


def test_batches_are_deduplicated_by_id_and_content(spark, table):
    first_df = make_batches(spark, 2, bad=[])
    second_df = first_df.withColumn("id", col("id") + 10)
    for batches_df in (first_df, second_df, second_df, first_df):
        assert collect_rows(table.target.insert(batches_df)) == [("f#0", None)]
    assert table.ids() == [0, 1, 10, 11]


@pytest.mark.parametrize("can_be_turned_off", [True, False])
def test_autocommit_never_commits_partial_batch(spark, tmp_path, can_be_turned_off):
    path = tmp_path / "target.db"

    def connect():
        conn = sqlite3.connect(path, timeout=60, isolation_level=None)
        methods = {
            name: getattr(conn, name)
            for name in ("cursor", "commit", "rollback", "close")
        }
        return conn if can_be_turned_off else SimpleNamespace(**methods)

    execute(path, "CREATE TABLE t (id INT, note TEXT CHECK (length(note) <= 3))")
    target = DatabaseTarget(connect, "t", ["id", "note"], max_connections=2)
    for _ in range(2):
        target.create_ledger()
    outcomes_df = load_with_retry(
        make_batches(spark, 6, bad=[4], size=3), target
    ).fates()
    n_loaded = outcomes_df.where("outcome != 'dead_letter'").count()
    assert (
        n_loaded == len(execute(path, "SELECT * FROM load_ledger")) == can_be_turned_off
    )
    assert execute(path, "SELECT id FROM t") == [(0,), (1,), (2,)] * n_loaded


def test_failure_filter_prunes_accepted_partition(spark, tmp_path, capsys):
    lake = LakeTarget(spark, str(tmp_path), {"note": "VARCHAR(3)"})
    failed_df = lake.insert(make_batches(spark, 10, bad=[7], size=2)).where(
        isnotnull("error")
    )
    failed_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and re.search(
        "PartitionFilters:.*NOT accepted", plan
    )
    assert collect_rows(failed_df) == [("f#3", "note doesn't fit VARCHAR(3)")]


@pytest.mark.parametrize("n_bad", [0, 1, 4, 5])
def test_loads_only_valid_batches_with_non_null_id_at_any_failure_rate(
    spark, tmp_path, n_bad
):
    lake = LakeTarget(spark, str(tmp_path), {"id": "BIGINT", "note": "VARCHAR(3)"})
    rows = [(str(n), 0, n, "too long" if n < n_bad else None) for n in range(5)]
    schema = "batch_id string, batch_offset int, id bigint, note string"
    results_df = lake.insert(
        create_local_dataframe(spark, [*rows, (None, 0, 9, "ok")], schema)
    )
    expected = [*[(str(n), n < n_bad) for n in range(5)], (None, False)]
    assert_same_rows(results_df.select("batch_id", isnotnull("error")), expected)
    assert sorted(row.id for row in lake.read().collect()) == list(range(n_bad, 5))


def test_ledger_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(targets, "LEDGER_VERSIONS", 2)
    lake = LakeTarget(spark, str(tmp_path), {"id": "BIGINT"})
    for n_rows in range(1, 7):
        lake.insert(
            spark.range(n_rows).selectExpr("id", "hex(id) batch_id", "0 batch_offset")
        )
    assert_same_rows(lake.read(), zip(range(6)))
    assert (
        len({path.rpartition("/")[0] for path in lake.committed_batches().inputFiles()})
        <= 2
    )
