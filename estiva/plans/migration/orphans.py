"""Check referential integrity across all lake tables before export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from estiva.functions.columns import total
from estiva.operators.frames import having_values
from estiva.operators.joins import salted_join
from estiva.plans.migration.waves import KEY_PREFIX, infer_foreign_keys
from estiva.session import materialize


def find_orphan_keys(
    catalog_df: DataFrame, rows_df: DataFrame, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Count the total and orphaned references for each inferred foreign key.

    ``rows_df`` holds ``(row_id, table_id, cells)`` for the tables in ``catalog_df``. Cells are
    compared as raw strings. Both sides are reduced to distinct keys before the join, so frequently
    referenced keys don't cause skew.
    """
    fk_cols = ["table_id", "ordinal", "parent_id"]
    foreign_keys_df = materialize(
        infer_foreign_keys(catalog_df, key_prefix).toDF(*fk_cols)
    )
    child_keys_df = (
        salted_join(rows_df, foreign_keys_df, ["table_id"])
        .withColumn("key", get("cells", col("ordinal") - 1))
        .transform(having_values, "key")
        .groupBy(*fk_cols, "key")
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("first_row"))
    )
    parent_keys_df = (
        rows_df.select(col("table_id").alias("parent_id"), get("cells", 0).alias("key"))
        .distinct()
        .withColumn("is_held", lit(True))
    )
    is_orphan = isnotnull("key") & isnull("is_held")
    return (
        child_keys_df.join(parent_keys_df, ["parent_id", "key"], "left")
        .unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy(*fk_cols)
        .agg(
            total("n_rows").alias("n_references"),
            total(when(is_orphan, col("n_rows"))).alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_keys"),
            F.min(when(is_orphan, col("first_row"))).alias("first_orphan"),
        )
    )
