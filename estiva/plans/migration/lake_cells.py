"""Export any number of lake tables in one job, from a dump of their rows as string arrays.

``exporting.export_tables`` runs several Spark jobs per table, which suits a few large tables. This
module represents the export rules as data and applies them with a single join, so thousands of
small tables add no per-table overhead. The output is the input for the target's bulk loader.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from estiva.functions.columns import evaluate_once
from estiva.functions.dates import parse_date
from estiva.functions.ddl_types import stored_as
from estiva.functions.values import as_number, as_whole_number, is_number
from estiva.operators.joins import salted_join
from estiva.operators.per_table import DONE, FAILED, SKIPPED
from estiva.plans.migration.export_rules import DEFAULT_RULES, ExportRules
from estiva.plans.migration.exporting import INCOMPLETE
from estiva.session import materialize, scratch_space
from estiva.sinks.store import Store
from estiva.sources.catalog import filter_persistent_tables

EXPORTED = "exported"
REJECTED = "rejected"
UNCLAIMED = "unclaimed"

_CAST_TYPES = {"INT", "BIGINT", "DOUBLE", "DATE", "STRING"}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")
_NON_FINITE_VALUES = ("NaN", "Infinity", "-Infinity")
_DECIMAL_PATTERN = r"\Adecimal\((\d+)(?:, *(\d+))?\)"
_DEFAULT_PRECISION = 10
_MAX_PRECISION = 38

# A cast value is stored in the field that matches its cast type.
_CAST_SCHEMA = StructType(
    [
        StructField("whole", LongType()),
        StructField("real", DoubleType()),
        StructField("day", DateType()),
        StructField("text", StringType()),
    ]
)


def export_dumped_rows(
    catalog_df: DataFrame,
    rows_df: DataFrame,
    output_path: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Cast ``(row_id, table_id, cells)`` rows for export, using the types in a catalog listing.

    Cells map to fields by position. A cell is treated as null if it is missing or can't be parsed
    as the field's type. Writes every row to ``rows``, sorted by target table within each partition,
    with its ``outcome``:

    - ``exported``: ``values`` holds one typed entry per column.
    - ``rejected``: keeps its cells; ``misfits`` lists the columns that fail their cast or are
      invalid for the target type.
    - ``unclaimed``: keeps its cells; the row's table is not exported.

    Also writes and returns ``tasks``: each persistent table's status, as in ``export_tables``, with
    its exported row count (``n_rows``) and rejected row count (``n_problems``).
    """
    if unsupported_types := set(rules.cast_types.values()) - _CAST_TYPES:
        raise ValueError(
            f"dumped rows can't be cast to {', '.join(sorted(unsupported_types))}"
        )
    spark = rows_df.sparkSession
    outcome = col("outcome")
    values = transform("steps", lambda step: _build_export_cell(step, rules))
    invalid_columns = F.filter("values", lambda value: value["is_misfit"])[
        "column_name"
    ]
    failure_outcome = when(isnull("steps"), UNCLAIMED).when(
        size("misfits") > 0, REJECTED
    )
    typed_values = transform("values", lambda value: value.dropFields("is_misfit"))
    with scratch_space(spark), Store(spark, output_path).new_version() as version:
        tasks_df = materialize(_build_export_tasks(catalog_df, rules))
        runnable_df = tasks_df.where(isnull("error")).select(
            "table_id", "target_name", "steps"
        )
        version.write(
            rows=salted_join(rows_df, runnable_df, ["table_id"], "left")
            .withColumn("values", values)
            .withColumn("misfits", invalid_columns)
            .withColumn("outcome", failure_outcome.otherwise(EXPORTED))
            .select(
                "table_id",
                "target_name",
                "row_id",
                outcome,
                when(outcome == EXPORTED, typed_values).alias("values"),
                when(outcome != EXPORTED, col("cells")).alias("cells"),
                "misfits",
            )
            .sortWithinPartitions("target_name", "outcome")
        )
        version.write(tasks=_with_counts(tasks_df, version.read("rows")))
    return version.read("tasks")


def _build_export_tasks(catalog_df: DataFrame, rules: ExportRules) -> DataFrame:
    """Build a task per persistent table, with one step per named field and any blocking ``error``."""

    def build_step(field: Column, position: Column) -> Column:
        name = field["column_name"]
        data_type = field["data_type"]
        precision, scale = (
            coalesce(
                regexp_extract(data_type, _DECIMAL_PATTERN, group).try_cast("int"),
                lit(default),
            )
            for group, default in ((1, _DEFAULT_PRECISION), (2, 0))
        )
        return struct(
            position.alias("position"),
            name.alias("column_name"),
            substring_index(data_type, "(", 1).alias("base_type"),
            scale.alias("scale"),
            F.pow(10, precision - scale).alias("decimal_limit"),
            rules.cast_type(name, data_type).alias("cast_type"),
            rules.ddl_type(name, data_type).alias("ddl_type"),
        )

    tables_df = filter_persistent_tables(catalog_df).withColumn(
        "target_name", rules.target_name()
    )
    steps = F.filter(
        transform("field_list", build_step), lambda s: s["column_name"].isNotNull()
    )
    skip_reason = coalesce(
        substring_index("read_error", "\n", 1),
        when(col("count") > 1, "another table has the same target name"),
    )
    failure_reason = when(get("steps", 0).isNull(), "the table has no columns")
    status = (
        when(skip_reason.isNotNull(), SKIPPED)
        .when(failure_reason.isNotNull(), FAILED)
        .otherwise(DONE)
    )
    return (
        salted_join(
            tables_df, tables_df.groupBy("target_name").count(), ["target_name"]
        )
        .withColumn("steps", steps)
        .withColumns({"status": status, "error": coalesce(skip_reason, failure_reason)})
        .select("table_id", "target_name", "steps", "status", "error")
    )


def _with_counts(tasks_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    counts_df = rows_df.groupBy("table_id").agg(
        count_if(col("outcome") == EXPORTED).alias("n_rows"),
        count_if(col("outcome") == REJECTED).alias("n_problems"),
    )
    status = when(col("n_problems") > 0, INCOMPLETE).otherwise(col("status"))
    return (
        tasks_df.join(counts_df, "table_id", "left")
        .fillna(0, ["n_rows", "n_problems"])
        .select(
            "table_id",
            "target_name",
            status.alias("status"),
            "n_rows",
            "n_problems",
            "error",
        )
    )


def _build_export_cell(step: Column, rules: ExportRules) -> Column:
    """Build a struct with the value in the field for its target type and an ``is_misfit`` flag."""
    ddl_types = {
        "whole_value": "INT",
        "number_value": "FLOAT",
        "date_value": "DATE",
        "text_value": rules.text_type,
    }

    def to_target_struct(cast_value: Column) -> Column:
        def convert_to(ddl_type: str) -> Column:
            candidates = [
                stored_as(cast_value[field.name], field.dataType, ddl_type)
                for field in _CAST_SCHEMA
            ]
            return when(step["ddl_type"] == ddl_type, coalesce(*candidates))

        fields = [
            convert_to(ddl_type).alias(name) for name, ddl_type in ddl_types.items()
        ]
        return struct(step["column_name"].alias("column_name"), *fields)

    def cast_and_validate(value: Column) -> Column:
        def flag_invalid(result: Column) -> Column:
            all_null = reduce(and_, [result[name].isNull() for name in ddl_types])
            return result.withField("is_misfit", value["text"].isNotNull() & all_null)

        return evaluate_once(
            evaluate_once(_cast_cell(value, step["cast_type"]), to_target_struct),
            flag_invalid,
        )

    return evaluate_once(_read(get("cells", step["position"]), step), cast_and_validate)


def _read(cell: Column, step: Column) -> Column:
    """Parse a cell into ``text`` and, for numbers, ``whole`` (truncated) and ``real`` (double)."""

    def to_numeric_struct(value: Column) -> Column:
        types = {"text": "string", "whole": "bigint", "real": "double"}
        return evaluate_once(
            value, lambda v: struct(*[v.try_cast(types[n]).alias(n) for n in types])
        )

    def to_text_struct(text: Column) -> Column:
        return struct(
            text.alias("text"), lit(None).alias("whole"), lit(None).alias("real")
        )

    def null_on_overflow(number: Column) -> Column:
        return when(F.abs(number["whole"]) < step["decimal_limit"], number)

    decimal_value = coalesce(
        *[
            when(
                step["scale"] == n,
                to_numeric_struct(as_number(cell, f"decimal({_MAX_PRECISION},{n})")),
            )
            for n in range(_MAX_PRECISION + 1)
        ]
    )
    base_type = step["base_type"]
    float_text = when(is_number(cell) | cell.isin(*_NON_FINITE_VALUES), cell)
    is_year_first = ~cell.contains("/") & parse_date(cell).isNotNull()
    value = when(
        base_type.isin(*_TEMPORAL_TYPES), to_text_struct(when(is_year_first, cell))
    )
    value = value.when(
        base_type == "decimal", evaluate_once(decimal_value, null_on_overflow)
    )
    for type_name in _INTEGER_TYPES:
        value = value.when(
            base_type == type_name,
            to_numeric_struct(as_whole_number(cell).try_cast(type_name)),
        )
    for type_name in ("float", "double"):
        value = value.when(
            base_type == type_name, to_numeric_struct(float_text.try_cast(type_name))
        )
    return value.otherwise(to_text_struct(cell))


def _cast_cell(value: Column, cast_type: Column) -> Column:
    integer_value = when(cast_type == "INT", value["whole"].try_cast("int"))
    return struct(
        integer_value.when(cast_type == "BIGINT", value["whole"]).alias("whole"),
        when(cast_type == "DOUBLE", value["real"]).alias("real"),
        when(cast_type == "DATE", parse_date(value["text"])).alias("day"),
        when(cast_type == "STRING", value["text"]).alias("text"),
    )
