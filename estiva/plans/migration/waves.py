"""Group lake tables into export waves, so each is exported after the tables it references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, upper

from estiva.operators.graphs import dependency_depths
from estiva.operators.joins import salted_join
from estiva.session import checkpoint
from estiva.sources.catalog import explode_table_fields, filter_readable_tables

KEY_PREFIX = "CD_"


def infer_foreign_keys(listing: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Return ``(node, ordinal, parent)`` for fields named after another table's primary key.

    Names are matched within a schema. A table's first field is treated as its primary key if the
    name starts with ``key_prefix`` and no other table's first field has the same name.
    """
    join_keys = ["catalog_name", "schema_name", "key"]
    key_fields = (
        explode_table_fields(filter_readable_tables(listing))
        .withColumn("key", upper("column_name"))
        .where(col("key").startswith(key_prefix))
        .select(*join_keys, "ordinal", col("table_id").alias("node"))
    )
    primary_keys = (
        key_fields.where(col("ordinal") == 1)
        .groupBy(*join_keys)
        .agg(F.min("node").alias("parent"), count("*").alias("n_claims"))
        .where(col("n_claims") == 1)
    )
    foreign_keys = salted_join(key_fields, primary_keys, join_keys).where(
        col("node") != col("parent")
    )
    return foreign_keys.select("node", "ordinal", "parent")


def assign_export_waves(listing: DataFrame, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Return each readable table's parent count and ``wave`` (null if blocked by a cycle)."""
    edges = checkpoint(
        infer_foreign_keys(listing, key_prefix).drop("ordinal").distinct()
    )
    nodes = filter_readable_tables(listing).select(col("table_id").alias("node"))
    return (
        dependency_depths(nodes, edges)
        .join(edges.groupBy("node").count(), "node", "left")
        .select(
            col("node").alias("table_id"),
            coalesce("count", lit(0)).cast("int").alias("n_parents"),
            col("depth").alias("wave"),
        )
    )
