"""Read the first sheet of any workbook as a typed table with an inferred schema.

Schemas differ between workbooks, so sheets are stored together in long format, one row per cell.
Any one sheet can be pivoted back to its original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    sequence,
    substring,
    when,
)

from estiva.functions.dates import parse_timestamp
from estiva.functions.values import (
    as_whole_number,
    is_boolean,
    is_number,
    null_if_token,
)
from estiva.operators.frames import deduplicate_column_names
from estiva.session import materialize, scratch_space
from estiva.sinks.store import Store, publish
from estiva.sources import workbooks
from estiva.sources.drives import Drive
from estiva.sources.files import Location

# Maps each data type to the column of the cells table that stores its values.
VALUE_COLUMNS = {
    "string": "text_value",
    "bigint": "number_value",
    "double": "number_value",
    "boolean": "bool_value",
    "timestamp": "time_value",
}


def read_first_sheets(drive: Drive, location: Location, output: str) -> DataFrame:
    """Entry point: run ``publish_first_sheets`` on one or more workbooks, or on a folder."""
    return publish_first_sheets(drive.files(location), output)


def publish_first_sheets(files: DataFrame, output: str) -> DataFrame:
    """Publish each first sheet's ``cells`` and ``columns``, and a list of ``unreadable`` inputs.

    Column names come from row 1 and default to ``Unnamed: n``. A column's type is the first of
    timestamp, bigint, double and boolean that fits all its values, falling back to string.
    """
    value = col("value")
    kind = col("kind")
    column_type = col("column_type")
    index = col("column_no") - 1
    key_columns = ["file_id", "column_no"]
    column_name = coalesce(
        nullif(get("header", index), lit("")), concat(lit("Unnamed: "), index)
    )
    inferred_type = (
        when(count(value) == 0, "string")
        .when(count_if(kind == workbooks.DATE) == count(value), "timestamp")
        .when(count(as_whole_number(value)) == count(value), "bigint")
        .when(bool_and((kind == workbooks.NUMBER) | is_number(value)), "double")
        .when(bool_and(is_boolean(value)), "boolean")
        .otherwise("string")
    )
    with scratch_space(files.sparkSession):
        blocks = materialize(workbooks.read_sheet_blocks(files, first_only=True))
        raw_cells = (
            blocks.select(
                "*", posexplode(arrays_zip("rows", "kinds")).alias("offset", "row")
            )
            .withColumn("row_no", col("first_row") + col("offset"))
            .where(col("row_no") > 1)
            .withColumn("column_no", explode(sequence(lit(1), "width")))
            .select(
                *key_columns,
                "row_no",
                column_name.alias("column_name"),
                null_if_token(get("row.rows", index)).alias("value"),
                substring("row.kinds", col("column_no"), 1).alias("kind"),
            )
        )
        columns = materialize(
            raw_cells.groupBy(*key_columns, "column_name").agg(
                inferred_type.alias("column_type")
            )
        )
        is_numeric = column_type.isin("bigint", "double")
        cells = raw_cells.join(columns.drop("column_name"), key_columns).select(
            *["file_id", "row_no", "column_no", "column_name", "column_type"],
            when(column_type == "string", value).alias("text_value"),
            when(is_numeric, value.cast("double")).alias("number_value"),
            when(column_type == "boolean", value.cast("boolean")).alias("bool_value"),
            when(column_type == "timestamp", parse_timestamp(value)).alias(
                "time_value"
            ),
        )
        unreadable = workbooks.unreadable(blocks)
        return publish(output, "cells", cells, columns=columns, unreadable=unreadable)


def read_published_sheet(store: Store, file_id: int | str) -> DataFrame:
    """Pivot one workbook's published cells back into typed columns, in row order."""
    file_filter = col("file_id") == file_id
    # Safe to collect: the workbook format limits a sheet to 16,384 columns.
    columns = store.read("columns").where(file_filter).orderBy("column_no").collect()
    pivot_exprs = [
        F.max(
            when(col("column_no") == c.column_no, col(VALUE_COLUMNS[c.column_type]))
        ).cast(c.column_type)
        for c in columns
    ]
    if not pivot_exprs:
        raise ValueError(
            f"the workbook {file_id} has no readable first sheet with records"
        )
    pivoted = (
        store.read("cells")
        .where(file_filter)
        .groupBy("row_no")
        .agg(*pivot_exprs)
        .orderBy("row_no")
    )
    return pivoted.drop("row_no").toDF(
        *deduplicate_column_names(c.column_name for c in columns)
    )
