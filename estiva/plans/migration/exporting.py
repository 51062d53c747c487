"""Export each listed table to a database by running its generated DROP, CREATE and SELECT."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    upper,
    when,
)
from pyspark.sql.types import DataType

from estiva.functions.columns import column
from estiva.functions.ddl_types import stored_as
from estiva.operators.joins import salted_join
from estiva.operators.loading import load_with_retry
from estiva.operators.per_table import DONE, run_per_table
from estiva.plans.migration.casts import cast_column
from estiva.plans.migration.export_rules import (
    DEFAULT_RULES,
    ExportRules,
    resolve_export_columns,
)
from estiva.plans.migration.statements import (
    DEFAULT_DIALECT,
    Dialect,
    build_export_statements,
)
from estiva.session import checkpoint, write_with_metrics, create_paged_dataframe
from estiva.sinks.database import DatabaseTarget
from estiva.sinks.store import publish, subfolder
from estiva.sources.catalog import list_schema, list_table_names

# Status of a table that was exported with some rows rejected.
INCOMPLETE = "incomplete"

_TABLE_KEY = ["catalog_name", "schema_name", "table_name"]


class Destination(Protocol):
    """A database that tables are exported to."""

    dialect: Dialect

    def execute(self, statement: str) -> None:
        """Run one DDL statement."""

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert all rows of ``df`` into ``table`` (a quoted name), raising on failure."""

    def count(self, table: str) -> int:
        """Return the row count of ``table`` (a quoted name)."""


class CatalogDestination:
    """A destination schema in a Spark catalog. Supports any JDBC database via Spark's JDBC catalog."""

    def __init__(self, spark: SparkSession, namespace: Sequence[str]) -> None:
        self._spark = spark
        # Map FLOAT to DOUBLE: FLOAT is 8 bytes in the export rules but only 4 in Spark.
        self.dialect = Dialect(
            namespace, "`", "DROP TABLE IF EXISTS %1$s;", {"FLOAT": "DOUBLE"}
        )

    def execute(self, statement: str) -> None:
        """See ``Destination.execute``."""
        self._spark.sql(statement)

    def insert(self, table: str, df: DataFrame) -> None:
        """See ``Destination.insert``."""
        df.write.insertInto(table)

    def count(self, table: str) -> int:
        """See ``Destination.count``."""
        return self._spark.table(table).count()


@dataclass(frozen=True)
class DatabaseDestination:
    """A destination accessed through DB-API. Requires the ledger table used by ``DatabaseTarget``."""

    connect: Callable[[], Any]
    dialect: Dialect = DEFAULT_DIALECT
    max_connections: int = 8
    batch_size: int = 5_000

    def execute(self, statement: str) -> None:
        """See ``Destination.execute``."""
        with closing(self.connect()) as connection:
            connection.cursor().execute(statement)
            connection.commit()

    def insert(self, table: str, df: DataFrame) -> None:
        """See ``Destination.insert``. Each export recreates the table, so it uses new batch IDs."""
        opening_quote = self.dialect.quotes[0]
        closing_quote = self.dialect.quotes[-1]
        quoted_names = [
            opening_quote
            + name.replace(closing_quote, closing_quote * 2)
            + closing_quote
            for name in df.columns
        ]
        batch_index = floor(col("batch_offset") / self.batch_size)
        batched_df = checkpoint(
            df.toDF(*quoted_names)
            .withColumn("batch_offset", monotonically_increasing_id())
            .withColumn("batch_id", concat_ws("#", lit(uuid.uuid4().hex), batch_index))
        )
        target = DatabaseTarget(
            self.connect, table, quoted_names, max_connections=self.max_connections
        )
        if failure := load_with_retry(batched_df, target).dead_letters().first():
            raise RuntimeError(failure.error)

    def count(self, table: str) -> int:
        """See ``Destination.count``."""
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(f"SELECT COUNT(*) FROM {table}")
            return cursor.fetchone()[0]


def export_schema(
    spark: SparkSession,
    schema: str,
    destination: Destination,
    output_path: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Entry point: run ``export_tables`` on all tables currently in a catalog schema."""
    return export_tables(list_schema(spark, schema), destination, output_path, rules)


def export_tables(
    catalog_df: DataFrame,
    destination: Destination,
    output_path: str,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Drop, recreate and load the target table for every table in a catalog listing.

    Tables that are unreadable, missing or have a target name collision are skipped before anything
    is dropped. The SELECT runs on valid rows only. Rows with a value that fails its cast or is
    invalid for the target type are written to ``<output_path>/rejected/<table>``, and the table is
    marked ``incomplete``. A failed table doesn't stop the others, and a restart skips finished ones.

    Returns each table's status, target row count and rejected row count (``n_problems``).
    """
    spark = catalog_df.sparkSession

    def export_table(task: Row) -> tuple[int, int]:
        source_df = spark.table(task.tabela)
        if source_df.dtypes != [tuple(field) for field in task.field_list]:
            raise ValueError("the table's columns have changed since it was listed")
        column_specs = resolve_export_columns(source_df, rules)
        valid_df, rejected_df = _split_valid_and_rejected(source_df, column_specs)
        rejected_path = subfolder(f"{output_path}/rejected", task.table_name)
        _, (n_rejected,) = write_with_metrics(
            rejected_df, F.count("*"), write=partial(publish, rejected_path, "rows")
        )
        target_exprs = [
            _to_target_type(c, column(c.column_name)).alias(c.column_name)
            for c in column_specs
        ]
        export_df = _run_select(task, valid_df).select(target_exprs)
        destination.execute(task.drop_sql)
        destination.execute(task.create_sql)
        destination.insert(task.nome_ddl, export_df)
        return destination.count(task.nome_ddl), n_rejected

    statements_df = build_export_statements(catalog_df, rules, destination.dialect)
    skip_reason = coalesce(
        when(isnotnull("read_error"), col("erro")),
        when(col("count") > 1, "another table has the same target name"),
        when(isnull("exists"), "the table doesn't exist"),
        when(
            upper("tabela").endswith(upper("nome_ddl")),
            "the target is the table itself",
        ),
    )
    tasks_df = (
        salted_join(
            statements_df, statements_df.groupBy("nome_ddl").count(), ["nome_ddl"]
        )
        .join(
            catalog_df.join(_list_existing_tables(catalog_df), _TABLE_KEY, "left"),
            "table_id",
        )
        .withColumns({"task": col("tabela"), "obstacle": skip_reason})
    )
    is_incomplete = (col("status") == DONE) & (col("n_problems") > 0)
    return run_per_table(tasks_df, export_table, f"{output_path}/progress").withColumn(
        "status", when(is_incomplete, INCOMPLETE).otherwise(col("status"))
    )


def _list_existing_tables(catalog_df: DataFrame) -> DataFrame:
    """Return the tables currently in the listed schemas, with one catalog call per schema."""

    def iter_table_keys() -> Iterator[tuple]:
        for catalog, schema in (
            catalog_df.select(*_TABLE_KEY[:2]).distinct().toLocalIterator()
        ):
            with suppress(AnalysisException):
                names = list_table_names(
                    catalog_df.sparkSession, schema, catalog
                ).toLocalIterator()
                yield from ((catalog, schema, name) for (name,) in names)

    schema = catalog_df.select(*_TABLE_KEY).schema
    return create_paged_dataframe(
        catalog_df.sparkSession, iter_table_keys(), schema
    ).withColumn("exists", lit(True))


def _split_valid_and_rejected(
    source_df: DataFrame, column_specs: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows, and rejected rows with their original values and invalid column names.

    Columns exported as dates are already converted in the valid rows, because a plain cast can't
    parse day-first dates and depends on the session time zone.
    """
    select_exprs, invalid_columns = [], []
    for spec in column_specs:
        name = spec.column_name
        cast_expr = cast_column(source_df, spec)
        select_exprs.append(
            cast_expr.alias(name) if spec.cast_type == "DATE" else column(name)
        )
        invalid_columns.append(
            when(
                column(name).isNotNull() & _to_target_type(spec, cast_expr).isNull(),
                name,
            )
        )
    flagged_df = source_df.withColumn(
        "_misfit_columns", concat_ws(", ", *invalid_columns)
    )
    is_valid = col("_misfit_columns") == ""
    return flagged_df.where(is_valid).select(select_exprs), flagged_df.where(~is_valid)


def _run_select(task: Row, df: DataFrame) -> DataFrame:
    """Run the task's generated SELECT against ``df`` instead of the source table."""
    view_name = f"fitting_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return df.sparkSession.sql(
            task.select_sql.removesuffix(f"{task.tabela} ;") + view_name
        )
    finally:
        df.sparkSession.catalog.dropTempView(view_name)


def _to_target_type(spec: Row, cast_expr: Column) -> Column:
    return stored_as(cast_expr, DataType.fromDDL(spec.cast_type), spec.ddl_type)
