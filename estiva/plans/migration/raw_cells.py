"""Import any number of raw tables in one job, from a landing table that holds all their rows.

A sync tool lands each row as its table name and an array of (column name, string value) pairs.
``conform.import_tables`` runs a Spark job per table, which is expensive for thousands of small
tables. This module represents the rules as data and applies them with a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    count,
    get,
    size,
    struct,
    transform,
    when,
)

from estiva.functions.columns import evaluate_once, total
from estiva.functions.dates import parse_year_first_timestamp, to_utc_timestamp_ntz
from estiva.functions.values import as_number, as_whole_number
from estiva.operators.joins import salted_join
from estiva.operators.per_table import DONE, FAILED, SKIPPED
from estiva.plans.migration import import_rules as actions
from estiva.plans.migration.import_rules import DEFAULT_RULES, ImportRules
from estiva.plans.migration.manifest import build_import_tasks
from estiva.session import materialize
from estiva.sinks.store import Store


def import_landed_rows(
    columns_df: DataFrame,
    rows_df: DataFrame,
    output_path: str,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Conform ``(row_id, table_name, synced_at, cells)`` rows to the declared source column types.

    Writes ``conformed`` (one typed cell per imported column, sorted by lake table within each
    partition), ``unclaimed`` (rows with no runnable task) and ``tasks``, which is also returned.
    ``n_problems`` counts the values that can't be parsed as their declared type. For duplicate
    names among cells or column declarations, the first occurrence is used.
    """
    tasks_df = materialize(_build_tasks(columns_df, rules))
    runnable_df = tasks_df.where(col("status") == DONE).select(
        col("target_table").alias("table_name"), "task", "uc_table", "steps"
    )
    cells = transform("steps", lambda step: _conform_cell(step, rules)).alias("cells")
    matched_df = salted_join(rows_df, runnable_df, ["table_name"])
    conformed_df = matched_df.select("uc_table", "task", "row_id", cells)
    with Store(rows_df.sparkSession, output_path).new_version() as version:
        version.write(
            conformed=conformed_df.sortWithinPartitions("uc_table"),
            unclaimed=salted_join(rows_df, runnable_df, ["table_name"], "anti"),
        )
        n_unconverted = size(array_compact("cells.unconverted")).alias("n_lost")
        version.write(
            tasks=tasks_df.drop("steps", "uc_table", "target_table")
            .unionByName(
                version.read("conformed").select("task", n_unconverted),
                allowMissingColumns=True,
            )
            .groupBy("task")
            .agg(
                F.max("status").alias("status"),
                count("n_lost").alias("n_rows"),
                total("n_lost").alias("n_problems"),
                F.max("error").alias("error"),
            )
        )
    return version.read("tasks")


def _build_tasks(columns_df: DataFrame, rules: ImportRules) -> DataFrame:
    tables_df = actions.build_select_lists(columns_df, "row_id", rules=rules).drop(
        "select_list"
    )
    tasks_df = materialize(build_import_tasks(tables_df, rules=rules))
    first_tasks_df = tasks_df.groupBy("uc_table").agg(
        F.min("first_listed").alias("owner")
    )
    is_duplicate = col("first_listed") != col("owner")
    is_empty = size("steps") == 0
    error = when(is_duplicate, "an earlier task writes the same lake table")
    deduplicated_steps = F.filter(
        "steps",
        lambda step, i: array_position("steps.column_name", step["column_name"])
        == i + 1,
    )
    return tasks_df.join(first_tasks_df, "uc_table").select(
        col("task_name").alias("task"),
        "uc_table",
        "target_table",
        deduplicated_steps.alias("steps"),
        when(is_duplicate, SKIPPED)
        .when(is_empty, FAILED)
        .otherwise(DONE)
        .alias("status"),
        error.when(is_empty, "no column has a mapped type").alias("error"),
    )


def _conform_cell(step: Column, rules: ImportRules) -> Column:
    """Build a struct with the typed value, or the raw string in ``unconverted`` if parsing fails."""
    action, name = step["action"], step["column_name"]
    source_type = when(action.isin(actions.KEEP, actions.CAST), step["spark_type"])

    def to_typed_struct(text: Column) -> Column:
        integer_value = when(source_type == "bigint", as_whole_number(text)).when(
            source_type == "int", as_whole_number(text).try_cast("int")
        )
        double_value = when(source_type == "double", as_number(text))
        parsed_ts = when(source_type == "timestamp", parse_year_first_timestamp(text))
        string_value = (
            when(source_type == "string", text)
            .when(action == actions.BLANK, "")
            .when(action == actions.SOURCE_TAG, rules.source_tag)
            .when(
                action == actions.LOAD_TIME_TEXT,
                to_utc_timestamp_ntz(col("synced_at")).cast("string"),
            )
        )
        parse_failed = (
            (source_type != "string")
            & integer_value.isNull()
            & double_value.isNull()
            & parsed_ts.isNull()
        )
        timestamp_value = when(action == actions.LOAD_TIME, col("synced_at")).otherwise(
            parsed_ts
        )
        return struct(
            name.alias("column_name"),
            string_value.alias("text_value"),
            integer_value.alias("whole_value"),
            double_value.alias("number_value"),
            timestamp_value.alias("time_value"),
            when(parse_failed, text).alias("unconverted"),
        )

    position = array_position("cells.column_name", name).cast("int") - 1
    return evaluate_once(get("cells.cell_text", position), to_typed_struct)
