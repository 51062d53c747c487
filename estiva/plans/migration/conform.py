"""Apply the import rules to raw synced tables: casts, the source tag and the load time."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, lower, when
from pyspark.sql.types import StringType, StructField

from estiva.functions.columns import quote_identifier, column
from estiva.functions.dates import parse_year_first_timestamp
from estiva.functions.rendering import to_sql_string
from estiva.functions.values import as_number
from estiva.operators.joins import salted_join
from estiva.operators.per_table import run_per_table
from estiva.plans.migration import import_rules as actions
from estiva.plans.migration.import_rules import DEFAULT_RULES, ImportRules
from estiva.plans.migration.manifest import build_import_tasks
from estiva.session import create_local_dataframe, materialize, write_with_metrics
from estiva.sinks.store import Store, Version, subfolder
from estiva.sources.catalog import list_table_names

log = logging.getLogger(__name__)


def publish_conformed(
    raw_df: DataFrame,
    source_types: Mapping[str, str],
    output_dir: str,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ``conformed`` table based on the declared source types, along with two reports.

    ``left_out`` lists the columns without a mapped type. ``unconverted`` counts, per column, the
    values that became null because their cast failed.
    """
    source_columns = create_local_dataframe(
        raw_df.sparkSession,
        list(source_types.items()),
        "column_name string, column_type string",
    )
    all_steps = actions.with_import_rules(source_columns, rules).collect()
    steps = [step for step in all_steps if step.action]
    unmapped_columns = [step.column_name for step in all_steps if not step.action]
    if unmapped_columns:
        log.warning("columns left out for their type: %s", ", ".join(unmapped_columns))
    with Store(raw_df.sparkSession, output_dir).new_version() as version:
        _write_conformed(raw_df, steps, unmapped_columns, version, rules)
    return version.read("conformed")


def import_tables(
    source_columns: DataFrame,
    raw_schema: str,
    output_dir: str,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the import task for each table in ``source_columns``, ordering columns by ``row_id``.

    Raw tables are read from the catalog schema ``raw_schema``, and each lake table is published to
    ``output_dir/tables/<uc_table>``. One table's failure doesn't stop the others, and a restart
    skips completed tables. Returns each task's status, with failed casts counted as problems.
    """
    spark = source_columns.sparkSession
    tables = actions.build_select_lists(source_columns, "row_id", rules=rules).drop(
        "select_list"
    )
    tasks = materialize(build_import_tasks(tables, rules=rules))
    raw_tables = list_table_names(spark, raw_schema).select(
        lower("table_name").alias("target_table"), col("table_name").alias("raw_table")
    )
    first_task_per_table = tasks.groupBy("uc_table").agg(
        F.min("first_listed").alias("owner")
    )
    blocked_reason = when(isnull("raw_table"), "the raw table doesn't exist").when(
        col("first_listed") != col("owner"),
        "an earlier task writes the same lake table",
    )

    def import_table(task: Row) -> tuple[int, int]:
        raw_df = spark.table(
            f"{quote_identifier(raw_schema)}.{quote_identifier(task.raw_table)}"
        )
        with Store(
            spark, subfolder(f"{output_dir}/tables", task.uc_table)
        ).new_version() as version:
            return _write_conformed(
                raw_df, task.steps, task.unmapped_columns, version, rules
            )

    planned_tasks = (
        salted_join(tasks, first_task_per_table, ["uc_table"])
        .join(raw_tables.dropDuplicates(["target_table"]), "target_table", "left")
        .withColumns({"task": col("task_name"), "obstacle": blocked_reason})
    )
    return run_per_table(planned_tasks, import_table, f"{output_dir}/progress")


def _write_conformed(
    raw_df: DataFrame,
    steps: Sequence[Row],
    unmapped_columns: Sequence[str],
    version: Version,
    rules: ImportRules,
) -> tuple[int, int]:
    """Write the conformed table, counting rows and failed casts in the same scan."""
    raw_fields = {field.name.lower(): field for field in raw_df.schema}
    column_exprs, failure_count_exprs = {}, []
    for step in steps:
        # Preserve the raw table's column casing. For duplicate declarations, use the first.
        source_field = raw_fields.get(step.column_name.lower())
        name = source_field.name if source_field else step.column_name
        if name in column_exprs:
            continue
        column_exprs[name] = _build_import_column(step, raw_fields, rules)
        is_cast = step.action == actions.CAST
        cast_failed = (
            column(name).isNotNull() & column_exprs[name].isNull()
            if is_cast
            else lit(False)
        )
        failure_count_exprs.append(count_if(cast_failed))
    if not column_exprs:
        raise ValueError("no column has a mapped type")
    conformed_columns = [expr.alias(name) for name, expr in column_exprs.items()]
    _, (n_rows, *failure_counts) = write_with_metrics(
        raw_df,
        count("*"),
        *failure_count_exprs,
        write=lambda df: version.write(conformed=df.select(conformed_columns)),
    )
    spark = raw_df.sparkSession
    report_rows = [(name, n_rows, n) for name, n in zip(column_exprs, failure_counts)]
    version.write(
        unconverted=create_local_dataframe(
            spark, report_rows, "column_name string, n_rows long, n_unconverted long"
        ),
        left_out=create_local_dataframe(
            spark, list(zip(unmapped_columns)), "column_name string"
        ),
    )
    return n_rows, sum(failure_counts)


def _build_import_column(
    step: Row, raw_fields: Mapping[str, StructField], rules: ImportRules
) -> Column:
    if step.action == actions.BLANK:
        return lit("")
    if step.action == actions.SOURCE_TAG:
        return lit(rules.source_tag)
    is_load_time = step.action in (actions.LOAD_TIME, actions.LOAD_TIME_TEXT)
    name = rules.sync_column if is_load_time else step.column_name
    if name.lower() not in raw_fields:
        raise ValueError(f"the raw table has no column {name}")
    field = raw_fields[name.lower()]
    return (
        column(field.name)
        if step.action == actions.KEEP
        else _cast_strictly(field, step.spark_type)
    )


def _cast_strictly(field: StructField, spark_type: str) -> Column:
    """Cast with strict string parsing; Spark's casts accept ``1e3``, ``NaN`` or a bare year."""
    value = column(field.name)
    is_string = isinstance(field.dataType, StringType)
    if spark_type == "string":
        return to_sql_string(value, field.dataType)
    if is_string and spark_type == "double":
        return as_number(value)
    if is_string and spark_type == "timestamp":
        return parse_year_first_timestamp(value)
    return value.try_cast(spark_type)
