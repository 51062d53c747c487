"""Rules that determine each source column's lake type and import expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    isnotnull,
    lit,
    replace,
    struct,
    when,
)

from estiva.functions.columns import concat_parts, collect_ordered_list, map_lookup

# Maps source type names to Spark types. Matching is exact and case-sensitive: "INT" is unmapped.
TYPE_MAP = {
    "int": "int",
    "bit": "int",
    "bigint": "bigint",
    "varchar": "string",
    "nvarchar": "string",
    "datetime": "timestamp",
    "float": "double",
}

# Column import actions.
KEEP = "keep"
BLANK = "blank"
SOURCE_TAG = "source_tag"
LOAD_TIME = "load_time"
LOAD_TIME_TEXT = "load_time_text"
CAST = "cast"


@dataclass(frozen=True)
class ImportRules:
    """Import configuration. The defaults match the tables imported so far."""

    type_map: Mapping[str, str] = field(default_factory=lambda: dict(TYPE_MAP))
    system: str = "sharepoint"
    source_tag: str = "SHAREPOINT_CUBO"
    sync_column: str = "_fivetran_synced"
    tag_column: str = "ORIGEM"
    load_time_column: str = "DT_CARGA"
    raw_prefix: str = "FILE_RAW_"
    binary_type: str = "varbinary"

    def spark_type(self) -> Column:
        """Return the lake type for ``column_type``, or null if it is unmapped."""
        return map_lookup(col("column_type"), self.type_map)

    def task_name(self) -> Column:
        """Return ``table_name`` with every occurrence of ``raw_prefix`` removed."""
        return replace("table_name", lit(self.raw_prefix))


DEFAULT_RULES = ImportRules()


def with_import_rules(
    columns_df: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``spark_type``, ``action`` and ``select_expr`` to ``(column_name, column_type)`` rows.

    A column with a null name or no matching rule gets a null action and expression.
    """
    name = col("column_name")
    spark_type = col("spark_type")
    is_load_time = name == rules.load_time_column
    tag_literal = "'" + rules.source_tag.replace("\\", "\\\\").replace("'", "\\'") + "'"
    # Rules are evaluated in order; the first match applies.
    cases = [
        (spark_type.isin("int", "bigint"), KEEP, [name]),
        (col("column_type") == rules.binary_type, BLANK, ["'' as ", name]),
        (name == rules.tag_column, SOURCE_TAG, [f"{tag_literal} as ", name]),
        (
            is_load_time & (spark_type == "timestamp"),
            LOAD_TIME,
            [f"{rules.sync_column} as ", name],
        ),
        (
            is_load_time & (spark_type == "string"),
            LOAD_TIME_TEXT,
            [f"cast({rules.sync_column} as string) as ", name],
        ),
        (
            spark_type.isNotNull(),
            CAST,
            ["cast(", name, " as ", spark_type, ") as ", name],
        ),
    ]
    action = select_expr = when(name.isNull(), None)
    for condition, action_name, expr_parts in cases:
        action = action.when(condition, action_name)
        select_expr = select_expr.when(condition, concat_parts(*expr_parts))
    return columns_df.withColumn("spark_type", rules.spark_type()).withColumns(
        {"action": action, "select_expr": select_expr}
    )


def build_select_lists(
    columns_df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each table's SELECT list, ordered by ``order_col``, and collect its unmapped columns.

    Returns one row per ``group_cols`` and ``table_name``. ``steps`` holds the SELECT list as an
    array of structs for ``estiva.plans.migration.conform`` to apply.
    """
    select_expr = col("select_expr")
    step = when(select_expr.isNotNull(), struct("column_name", "action", "spark_type"))
    unmapped_column = when(select_expr.isNull(), col("column_name"))
    return (
        with_import_rules(columns_df.where(isnotnull("table_name")), rules)
        .groupBy(*group_cols, "table_name")
        .agg(
            array_join(collect_ordered_list(select_expr, order_col), ", ").alias(
                "select_list"
            ),
            collect_ordered_list(unmapped_column, order_col).alias("unmapped_columns"),
            count("*").alias("n_columns"),
            collect_ordered_list(step, order_col).alias("steps"),
            F.min(order_col).alias("first_listed"),
        )
    )
