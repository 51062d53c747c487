"""Detect schema drift between the import metadata and the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lower, min_by, struct, when

from estiva.operators.frames import having_values
from estiva.operators.joins import salted_join
from estiva.plans.migration.import_rules import DEFAULT_RULES, ImportRules
from estiva.session import checkpoint
from estiva.sources.catalog import explode_table_fields, filter_readable_tables


def detect_schema_drift(
    source_columns: DataFrame,
    lake_tables: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per table column that differs between the schemas, with its ``drift`` type.

    Names are compared case-insensitively. For duplicate columns on either side, the first is used.
    """
    column_name = lower("column_name").alias("column_name")
    expected = (
        source_columns.withColumn("spark_type", rules.spark_type())
        .transform(having_values, "table_name", "column_name", "spark_type")
        .groupBy(lower(rules.task_name()).alias("uc_table"), column_name)
        .agg(min_by("spark_type", "row_id").alias("expected_type"))
    )
    actual = (
        having_values(
            explode_table_fields(filter_readable_tables(lake_tables)),
            "column_name",
            "data_type",
        )
        .groupBy(lower("table_name").alias("uc_table"), column_name)
        .agg(min_by("data_type", struct("table_id", "ordinal")).alias("actual_type"))
    )
    joined = checkpoint(expected.join(actual, ["uc_table", "column_name"], "full"))
    column_counts = joined.groupBy("uc_table").agg(
        count("expected_type").alias("n_expected"),
        count("actual_type").alias("n_actual"),
    )
    drift = (
        when(col("n_actual") == 0, "table_missing")
        .when(col("n_expected") == 0, "table_extra")
        .when(isnull("actual_type"), "column_missing")
        .when(isnull("expected_type"), "column_extra")
        .otherwise("type_changed")
    )
    mismatches = joined.where(~col("expected_type").eqNullSafe(col("actual_type")))
    return salted_join(mismatches, column_counts, ["uc_table"]).select(
        *joined.columns, drift.alias("drift")
    )
