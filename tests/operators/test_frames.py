from __future__ import annotations

import math

import pytest

from estiva.operators import per_table
from estiva.operators.frames import replace_nan, union_with_type_coercion
from estiva.session import create_local_dataframe
from tests.support.compare import assert_same_rows, collect_rows, utc


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string(spark):
    left_df = create_local_dataframe(
        spark, [(1, "bad", True)], "n int, `at.x` string, only boolean"
    )
    right_df = create_local_dataframe(
        spark, [(utc(2024, 1, 1, 0, 0, 0, 500_000), 2.5)], "`at.x` timestamp, n double"
    )
    expected = [("l", 1.0, "bad", True), ("r", 2.5, "2024-01-01 00:00:00.5", None)]
    assert_same_rows(union_with_type_coercion({"l": left_df, "r": right_df}), expected)


def test_nan_is_replaced_only_in_floating_point_columns(spark):
    df = create_local_dataframe(
        spark, [(math.nan, math.inf, "NaN")], "a float, `b.c` double, d string"
    )
    assert collect_rows(replace_nan(df, count_as="n")) == [(None, math.inf, "NaN", 1)]
    assert collect_rows(replace_nan(replace_nan(df), count_as="n")) == [
        (None, math.inf, "NaN", 0)
    ]


def test_restart_retries_only_unfinished_tables(spark, tmp_path):
    task_rows = [("a", None), ("b", None), ("c", None), ("d", "ruled out")]
    tasks_df = create_local_dataframe(
        spark, task_rows, "task string, obstacle string"
    ).coalesce(1)
    errors = {"b": ValueError("broken\ndetails"), "c": KeyboardInterrupt()}
    calls = []

    def run_task(task):
        calls.append(task.task)
        if task.task in errors:
            raise errors[task.task]
        return 5, 1

    with pytest.raises(KeyboardInterrupt):
        per_table.run_per_table(tasks_df, run_task, str(tmp_path))
    del errors["c"], calls[:]
    done = ("done", 5, 1, None)
    skipped = ("d", "skipped", None, None, "ruled out")
    result = per_table.run_per_table(tasks_df, run_task, str(tmp_path))
    assert sorted(calls) == ["b", "c"]
    assert_same_rows(
        result,
        [("a", *done), ("b", "failed", None, None, "broken"), ("c", *done), skipped],
    )
    del errors["b"]
    result = per_table.run_per_table(tasks_df, run_task, str(tmp_path))
    assert_same_rows(result, [("a", *done), ("b", *done), ("c", *done), skipped])
