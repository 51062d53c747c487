"""Tests for materializing intermediate results and running concurrent jobs."""

from __future__ import annotations

import threading
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from estiva.session import (
    run_as_completed,
    run_concurrently,
    materialize,
    write_with_metrics,
    create_paged_dataframe,
    scratch_space,
)
from tests.support.compare import assert_same_rows


def get_input_dir(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_scratch_space_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1))
    with scratch_space(spark):
        with scratch_space(spark) as retain:
            (temp_df,) = run_concurrently(spark, materialize, [spark.range(2)])
            retained_df = retain(temp_df)
        assert not get_input_dir(temp_df).exists() and retained_df.count() == 2
    assert not get_input_dir(retained_df).exists() and existing_df.count() == 1


@pytest.mark.parametrize("n_rows", [0, 5])
def test_collects_metrics_during_write(spark, n_rows):
    stored_df, metrics = write_with_metrics(
        spark.range(n_rows).distinct(), count("*"), F.max("id")
    )
    assert stored_df.count() == n_rows and metrics == [
        n_rows,
        max(range(n_rows), default=None),
    ]


@pytest.mark.parametrize("n_rows", [0, 2, 3, 7])
def test_paged_dataframe_contains_all_rows(spark, n_rows):
    assert_same_rows(
        create_paged_dataframe(spark, zip(range(n_rows)), "n int", page_size=3),
        zip(range(n_rows)),
    )


def test_slow_action_does_not_block_others(spark):
    others_done, results = threading.Event(), []

    def action(number: int) -> int:
        assert number or others_done.wait(30)
        return number

    for completed in run_as_completed(spark, action, range(50), limit=2):
        results += completed
        if len(results) == 49:
            others_done.set()
    assert sorted(results) == list(range(50)) and results[-1] == 0
