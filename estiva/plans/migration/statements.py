"""Generate export SQL for each table in a catalog listing, without executing it.

Each table's fields are stored in a single array column, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    sort_array,
    substring_index,
    transform,
    when,
)

from estiva.functions.columns import concat_parts, map_lookup, quote_text
from estiva.functions.values import null_to_empty
from estiva.plans.migration.export_rules import DEFAULT_RULES, ExportRules
from estiva.sinks.store import publish
from estiva.sources.catalog import filter_persistent_tables

STATUS_OK = "✅ OK"
STATUS_ERROR = "❌ Erro"


@dataclass(frozen=True)
class Dialect:
    """DDL syntax of the target database. Defaults to Transact-SQL.

    In ``drop_template``, ``%1$s`` is the quoted table name and ``%2$s`` is that name as a string
    literal. ``type_names`` overrides the type names that differ in the target database.
    """

    namespace: Sequence[str] = ("CATALOGO_EXEMPLO",)
    quotes: str = "[]"
    drop_template: str = "IF OBJECT_ID(%2$s, 'U') IS NOT NULL DROP TABLE %1$s;"
    type_names: Mapping[str, str] = field(default_factory=dict)

    def quote(self, name: Column) -> Column:
        """Quote ``name`` as an identifier in this dialect."""
        return quote_text(name, *self.quotes)


DEFAULT_DIALECT = Dialect()


def publish_export_report(
    listing: DataFrame,
    output: str,
    rules: ExportRules = DEFAULT_RULES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Entry point: publish the result of ``build_export_statements`` as the ``report`` table."""
    return publish(output, "report", build_export_statements(listing, rules, dialect))


def build_export_statements(
    listing: DataFrame,
    rules: ExportRules = DEFAULT_RULES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Build each table's SELECT with casts and target CREATE and DROP, or report its read error.

    ``tabela`` is the table name in the lake, ``nome_ddl`` is the name in the target database, and
    ``colunas`` is the SELECT list.
    """

    def build_cast_expr(field: Column) -> Column:
        name = field["column_name"]
        identifier = when(name.rlike(r"\A[A-Za-z_]\w*\z"), name).otherwise(
            quote_text(name, "`")
        )
        cast_type = rules.cast_type(name, field["data_type"])
        return concat_parts("CAST(", identifier, " AS ", cast_type, ") AS ", identifier)

    def build_column_def(field: Column) -> Column:
        ddl_type = rules.ddl_type(field["column_name"], field["data_type"])
        if dialect.type_names:
            ddl_type = coalesce(map_lookup(ddl_type, dialect.type_names), ddl_type)
        return concat_parts(dialect.quote(field["column_name"]), " ", ddl_type)

    def concat_if_readable(*parts: Column | str) -> Column:
        return when(isnull("read_error"), concat_parts(*parts)).otherwise("")

    fields = F.filter("field_list", lambda field: field["column_name"].isNotNull())
    casts = concat_ws(", ", transform(fields, build_cast_expr))
    column_defs = concat_ws(",\n  ", transform(fields, build_column_def))
    source_parts = [
        quote_text(col(part), "`")
        for part in ("catalog_name", "schema_name", "table_name")
    ]
    target_parts = map(
        dialect.quote, [*map(lit, dialect.namespace), rules.target_name()]
    )
    source_table = col("tabela")
    target_table = col("nome_ddl")
    select_list = col("colunas")
    create_sql = concat_if_readable(
        "CREATE TABLE ", target_table, " (\n  ", column_defs, "\n);"
    )
    drop_sql = format_string(
        dialect.drop_template, target_table, quote_text(target_table, "'")
    )
    return (
        filter_persistent_tables(listing)
        .withColumn("tabela", concat_ws(".", *source_parts))
        .withColumn("nome_ddl", concat_ws(".", *target_parts))
        .withColumn("colunas", concat_if_readable(casts))
        .select(
            "table_id",
            source_table,
            when(isnull("read_error"), STATUS_OK)
            .otherwise(STATUS_ERROR)
            .alias("status"),
            null_to_empty(substring_index("read_error", "\n", 1)).alias("erro"),
            concat_if_readable(
                "SELECT ", select_list, " FROM ", source_table, " ;"
            ).alias("select_sql"),
            select_list,
            target_table,
            create_sql.alias("create_sql"),
            drop_sql.alias("drop_sql"),
        )
    )


def find_name_collisions(
    listing: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate target names, where one table's DROP would delete another table's export."""
    return (
        filter_persistent_tables(listing)
        .groupBy(rules.target_name().alias("target_name"))
        .agg(
            count("*").alias("n_tables"),
            sort_array(collect_list("table_id")).alias("table_ids"),
        )
        .where(col("n_tables") > 1)
    )
