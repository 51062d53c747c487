"""Build a *catalog listing* of the tables in a live catalog schema, as input for the export jobs.

A listing has one row per table, with the columns of the ``lake_tables`` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode_outer

from estiva.errors import first_line
from estiva.functions.columns import quote_identifier
from estiva.session import run_concurrently, create_paged_dataframe, new_run_folder
from estiva.sources.tables import SCHEMAS

TABLES_PER_PAGE = 500


def list_table_names(
    spark: SparkSession, schema: str, catalog: str | None = None
) -> DataFrame:
    """Return the ``table_name`` of every table in a schema, excluding temporary views."""
    namespace = ".".join(quote_identifier(part) for part in (catalog, schema) if part)
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(?)", args=[namespace])
    return tables.where(~col("isTemporary")).select(
        col("tableName").alias("table_name")
    )


def list_schema(
    spark: SparkSession, schema: str, catalog: str | None = None
) -> DataFrame:
    """List the tables in a schema and their fields without reading any table data.

    If a table can't be resolved, ``read_error`` holds the first line of the error message. Tables
    are described and written out one page at a time.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    namespace = f"{quote_identifier(catalog)}.{quote_identifier(schema)}"
    names = (
        list_table_names(spark, schema, catalog).orderBy("table_name").toLocalIterator()
    )

    def describe_table(indexed_name: tuple[int, Row]) -> tuple:
        table_id, (name,) = indexed_name
        try:
            table_schema = spark.table(f"{namespace}.{quote_identifier(name)}").schema
            error, fields = None, [
                (field.name, field.dataType.simpleString()) for field in table_schema
            ]
        except Exception as exc:
            error, fields = first_line(exc), None
        return table_id, catalog, schema, name, False, error, fields

    indexed_names = enumerate(names, start=1)
    pages = iter(lambda: list(islice(indexed_names, TABLES_PER_PAGE)), [])
    tables = (
        table
        for page in pages
        for table in run_concurrently(spark, describe_table, page)
    )
    return create_paged_dataframe(
        spark, tables, SCHEMAS["lake_tables"], TABLES_PER_PAGE
    )


def filter_persistent_tables(listing: DataFrame) -> DataFrame:
    """Return the non-temporary tables in a listing."""
    return listing.where(~col("is_temporary"))


def filter_readable_tables(listing: DataFrame) -> DataFrame:
    """Return the persistent tables whose schema was read successfully."""
    return filter_persistent_tables(listing).where(isnull("read_error"))


def explode_table_fields(listing: DataFrame) -> DataFrame:
    """Return one row per field, with the table metadata, 1-based ``ordinal``, name and type.

    A table without fields produces one row with ordinal 0 and a null name and type.
    """
    return (
        listing.select("*", posexplode_outer("field_list").alias("ordinal", "field"))
        .withColumn("ordinal", coalesce(col("ordinal") + 1, lit(0)))
        .select("*", "field.*")
        .drop("field", "field_list")
    )


@contextmanager
def temporary_schema(spark: SparkSession, tables: Mapping[str, str]) -> Iterator[str]:
    """Register Parquet paths as external tables in a new schema and yield the schema name.

    The schema is dropped on exit. The tables are external, so their files are left untouched.
    """
    schema = f"estiva_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {{folder}}",
        folder=new_run_folder(spark, "schema"),
    )
    try:
        run_concurrently(
            spark,
            lambda name: spark.catalog.createTable(
                f"{schema}.{quote_identifier(name)}", tables[name], "parquet"
            ),
            tables,
        )
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
