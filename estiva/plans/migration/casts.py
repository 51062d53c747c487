"""Apply export casts to a table, and check beforehand for data loss and target type violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, raise_error, when
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from estiva.functions.columns import column, concat_parts
from estiva.functions.dates import SlashDateOrder, parse_timestamp, to_utc_timestamp_ntz
from estiva.functions.ddl_types import as_date, is_misfit
from estiva.functions.rendering import to_sql_string
from estiva.operators.frames import summarise_columns
from estiva.plans.migration.export_rules import (
    DEFAULT_RULES,
    ExportRules,
    resolve_export_columns,
)
from estiva.session import create_local_dataframe


def cast_for_export(
    df: DataFrame, rules: ExportRules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Cast each column to its export type, truncating numbers toward zero and timestamps to dates.

    A value that can't be cast becomes null, or fails the job if ``strict`` is set.
    """

    def build_cast(spec: Row) -> Column:
        name = spec.column_name
        cast_value = cast_column(df, spec)
        if strict:
            text = column(name).cast("string")
            message = concat_parts(f"{name} can't be cast to {spec.cast_type}: ", text)
            cast_value = coalesce(
                cast_value, when(text.isNotNull(), raise_error(message))
            )
        return cast_value.alias(name)

    return df.select([build_cast(spec) for spec in resolve_export_columns(df, rules)])


def cast_column(df: DataFrame, spec: Row) -> Column:
    """Cast a column using its spec from ``resolve_export_columns``. Failed casts become null."""
    value = column(spec.column_name)
    data_type = df.schema[spec.column_name].dataType
    if spec.cast_type == "DATE":
        return as_date(value, data_type)
    if spec.cast_type == "STRING":
        return to_sql_string(value, data_type)
    return value.try_cast(spec.cast_type)


def audit_cast_loss(
    df: DataFrame, key: str, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count the values that would be nulled or truncated in each column with a lossy cast.

    ``first_affected`` is the lowest ``key`` among the affected rows, as a sample to inspect.
    """

    def build_metrics(spec: Row) -> dict[str, Column]:
        value = column(spec.column_name)
        cast_value = cast_column(df, spec)
        cast_failed = value.isNotNull() & cast_value.isNull()
        is_truncated = cast_value != _untruncated_value(
            df.schema[spec.column_name], spec.cast_type
        )
        return {
            "n_values": count(value),
            "n_failed": count_if(cast_failed),
            "n_cut": count_if(is_truncated),
            "first_affected": F.min(when(cast_failed | is_truncated, column(key))),
        }

    metrics_by_column = {
        spec.column_name: build_metrics(spec)
        for spec in resolve_export_columns(df, rules)
        if spec.lossy or (spec.cast_type == "DATE" and spec.data_type != "date")
    }
    if not metrics_by_column:
        counts_schema = (
            "column_name string, n_values bigint, n_failed bigint, n_cut bigint"
        )
        key_type = dict(df.dtypes)[key]
        return create_local_dataframe(
            df.sparkSession, [], f"{counts_schema}, first_affected {key_type}"
        )
    return summarise_columns(df, metrics_by_column)


def check_target_types(
    df: DataFrame, key: str, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per column, the cast values that the target DDL type would reject."""
    metrics_by_column = {}
    for spec in resolve_export_columns(df, rules):
        cast_value = cast_column(df, spec)
        is_invalid = is_misfit(
            cast_value, DataType.fromDDL(spec.cast_type), spec.ddl_type
        )
        metrics_by_column[spec.column_name] = {
            "ddl_type": lit(spec.ddl_type),
            "n_values": count(cast_value),
            "n_misfits": count_if(is_invalid),
            "first_misfit": F.min(when(is_invalid, column(key))),
        }
    return summarise_columns(df, metrics_by_column)


def _untruncated_value(field: StructField, cast_type: str) -> Column:
    """Return the full-precision value in a type that is comparable with the cast result."""
    value = column(field.name)
    if cast_type != "DATE" or isinstance(field.dataType, TimestampNTZType):
        return value
    if not isinstance(field.dataType, TimestampType):
        value = parse_timestamp(value.cast("string"), SlashDateOrder.DAY_FIRST)
    return to_utc_timestamp_ntz(value)
