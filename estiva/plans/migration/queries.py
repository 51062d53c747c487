"""Import and export jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from estiva.operators.frames import replace_nan
from estiva.plans.migration import (
    casts,
    conform,
    drift,
    lake_cells,
    manifest,
    orphans,
    raw_cells,
    statements,
    type_model,
    waves,
)
from estiva.plans.migration.export_rules import with_export_rules
from estiva.plans.migration.import_rules import (
    ImportRules,
    build_select_lists,
    with_import_rules,
)
from estiva.session import new_run_folder
from estiva.sinks.store import publish
from estiva.sources import catalog
from estiva.sources.drives import ArchivedDrive
from estiva.sources.tables import read_table, table_path

# The types that the source system declares for the synced contact table.
CONTACT_SOURCE_TYPES = {
    "sync_id": "bigint",
    "contact_id": "bigint",
    "ativo": "bit",
    "nome": "nvarchar",
    "saldo": "float",
    "dt_cadastro": "datetime",
    "ORIGEM": "varchar",
    "DT_CARGA": "datetime",
    "foto": "varbinary",
    "limite": "decimal",
}
CONTACT_RULES = ImportRules(sync_column="synced_at")

CATALOGUED_TABLES = ("lake_orders", "raw_contacts", "target_contacts", "sales_history")

# Catalog and schema of the imported lake tables.
IMPORT_CATALOG = "lago"
IMPORT_SCHEMA = "importado"


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_columns")


def _read_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_tables")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_orders")


def _resolve_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    tables_df = catalog.filter_readable_tables(_read_catalog_listing(spark, data_dir))
    return with_export_rules(catalog.explode_table_fields(tables_df))


def _build_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.build_export_statements(
        catalog.filter_readable_tables(_read_catalog_listing(spark, data_dir))
    )


def import_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's lake type and import expression."""
    mapped_df = with_import_rules(_read_source_columns(spark, data_dir))
    return mapped_df.select("row_id", "spark_type", "select_expr")


def source_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns by source type and mapped Spark type to show gaps in the type map."""
    mapped_df = with_import_rules(_read_source_columns(spark, data_dir))
    return mapped_df.groupBy("column_type", "spark_type").agg(
        count("*").alias("n_columns")
    )


def import_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns by import action and expression."""
    mapped_df = with_import_rules(_read_source_columns(spark, data_dir))
    return mapped_df.groupBy("action", "select_expr").agg(count("*").alias("n_columns"))


def select_list_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's import SELECT list and unmapped columns."""
    return build_select_lists(_read_source_columns(spark, data_dir), "row_id").drop(
        "steps", "first_listed"
    )


def import_task_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the import task manifest built from the metadata workbooks."""
    drive = ArchivedDrive(read_table(spark, data_dir, "workbooks"), "xlsx_bytes")
    return manifest.publish_manifest(
        drive, manifest.METADATA_FOLDER, new_run_folder(spark, "manifest")
    )


def import_conform_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw contacts to their declared types and return the published result."""
    raw_df = read_table(spark, data_dir, "raw_contacts")
    output_path = new_run_folder(spark, "conformed")
    return conform.publish_conformed(
        raw_df, CONTACT_SOURCE_TYPES, output_path, CONTACT_RULES
    )


def import_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of all raw tables in one job and return each import task's status."""
    rows_df = read_table(spark, data_dir, "raw_rows")
    output_path = new_run_folder(spark, "landed-import")
    return raw_cells.import_landed_rows(
        _read_source_columns(spark, data_dir), rows_df, output_path
    )


def column_type_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a type for every unmapped column and for a 20% holdout set."""
    is_holdout = col("row_id") % 5 == 0
    output_path = new_run_folder(spark, "type-suggestions")
    suggestions_df = type_model.publish_suggestions(
        _read_source_columns(spark, data_dir), is_holdout, output_path
    )
    return suggestions_df.select("row_id", "held_out", "suggested_type")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the imported lake tables and the import metadata."""
    imported_df = _read_catalog_listing(spark, data_dir).where(
        (col("catalog_name") == IMPORT_CATALOG) & (col("schema_name") == IMPORT_SCHEMA)
    )
    return drift.detect_schema_drift(_read_source_columns(spark, data_dir), imported_df)


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a schema's columns by querying the catalog with only the schema name."""
    paths = {name: table_path(data_dir, name) for name in CATALOGUED_TABLES}
    with catalog.temporary_schema(spark, paths) as schema:
        fields_df = catalog.explode_table_fields(catalog.list_schema(spark, schema))
    return fields_df.select(
        "table_name", "ordinal", "column_name", "data_type", "read_error"
    )


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake column's cast type and target type, and whether the cast is lossy."""
    columns = ["table_id", "ordinal", "column_name", "cast_type", "ddl_type", "lossy"]
    return _resolve_export_fields(spark, data_dir).select(columns)


def cast_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns by lake type, cast type and ``lossy`` flag."""
    by_cast = _resolve_export_fields(spark, data_dir).groupBy(
        "data_type", "cast_type", "lossy"
    )
    return by_cast.agg(count("*").alias("n_columns"))


def target_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns by cast type and target type to show mismatches between the two rule sets."""
    by_target = _resolve_export_fields(spark, data_dir).groupBy("cast_type", "ddl_type")
    return by_target.agg(
        count("*").alias("n_columns"), F.min("column_name").alias("example")
    )


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a report of each table's export statements or error."""
    return statements.publish_export_report(
        _read_catalog_listing(spark, data_dir), new_run_folder(spark, "report")
    )


def target_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable table's lake name and target name."""
    return _build_statements(spark, data_dir).select("table_id", "tabela", "nome_ddl")


def select_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SELECT statement that applies each readable table's export casts."""
    return _build_statements(spark, data_dir).select("table_id", "select_sql")


def create_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CREATE statement for each readable table."""
    return _build_statements(spark, data_dir).select("table_id", "create_sql")


def drop_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleanup script: one DROP statement per target table the export would create."""
    return _build_statements(spark, data_dir).select("nome_ddl", "drop_sql").distinct()


def export_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake tables that map to the same target table."""
    return statements.find_name_collisions(_read_catalog_listing(spark, data_dir))


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an export wave to each readable lake table."""
    return waves.assign_export_waves(_read_catalog_listing(spark, data_dir))


def lake_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each inferred foreign key, count the rows whose key is missing from the parent table."""
    return orphans.find_orphan_keys(
        _read_catalog_listing(spark, data_dir), read_table(spark, data_dir, "lake_rows")
    )


def export_cast_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the orders to their export types and return the published result."""
    cast_df = casts.cast_for_export(_read_orders(spark, data_dir))
    return publish(new_run_folder(spark, "export"), "lake_orders", cast_df)


def export_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rows of all lake tables in one job and return each table's export status."""
    rows_df = read_table(spark, data_dir, "lake_rows")
    output_path = new_run_folder(spark, "dumped-export")
    return lake_cells.export_dumped_rows(
        _read_catalog_listing(spark, data_dir), rows_df, output_path
    )


def export_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the orders table that the export casts would nullify or truncate."""
    return casts.audit_cast_loss(_read_orders(spark, data_dir), key="cd_pedido")


def export_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported values from the orders table that the target column types would reject."""
    return casts.check_target_types(_read_orders(spark, data_dir), key="cd_pedido")


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the order measures and count the replacements per row."""
    cleaned_df = replace_nan(_read_orders(spark, data_dir), count_as="n_replaced")
    return cleaned_df.select(
        "cd_pedido", "peso", "altura", "avaliacao", "vlr_total", "n_replaced"
    )
