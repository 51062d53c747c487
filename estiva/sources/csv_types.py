"""Infer CSV column types from all values, without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, get, posexplode, when

from estiva.functions.values import is_boolean, is_integer, is_number, null_if_token
from estiva.sources.csv import csv_records, csv_rows
from estiva.sources.records import field, drop_overlong_records


def infer_narrowest_type(value: Column) -> Column:
    """Aggregate strings to the name of the narrowest type that fits them all. Dates stay strings."""
    return (
        when(bool_and(is_integer(value)), "bigint")
        .when(bool_and(is_number(value)), "double")
        .when(bool_and(is_boolean(value)), "boolean")
        .otherwise("string")
    )


def infer_column_types(
    files: DataFrame, pinned_to_text: Sequence[str] = ()
) -> DataFrame:
    """Return each file's columns with their 1-based position, type, and non-null and null counts.

    Columns in ``pinned_to_text`` are always typed as strings, which preserves leading zeros in
    identifiers. Overlong records are ignored.
    """
    value = col("value")
    is_record = col("row_no") > 0
    is_pinned = col("column_name").isin(list(pinned_to_text))
    return (
        drop_overlong_records(csv_rows(files))
        .select(
            "file_id",
            "row_no",
            "fields",
            posexplode("header").alias("index", "column_name"),
        )
        .withColumn("value", when(is_record, null_if_token(get("fields", "index"))))
        .groupBy("file_id", (col("index") + 1).alias("column_no"), "column_name")
        .agg(
            when(is_pinned, "string")
            .otherwise(infer_narrowest_type(value))
            .alias("inferred_type"),
            count(value).alias("n_values"),
            count_if(is_record & value.isNull()).alias("n_nulls"),
        )
    )


def read_typed_records(
    files: DataFrame, column_names: Sequence[str], pinned_to_text: Sequence[str] = ()
) -> DataFrame:
    """Read the given columns into one DataFrame, cast to their narrowest type across all files.

    The files are read twice: eagerly for type inference, and again when the result is evaluated.
    """
    records = drop_overlong_records(csv_records(files))
    inferred_types = records.agg(
        *[infer_narrowest_type(field(name)) for name in column_names]
    ).first()
    columns = [
        field(name).cast("string" if name in pinned_to_text else data_type).alias(name)
        for name, data_type in zip(column_names, inferred_types)
    ]
    return records.select("file_id", "row_no", *columns)
