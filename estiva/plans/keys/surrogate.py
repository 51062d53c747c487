"""Generate surrogate keys by hashing a row's concatenated key values into a GUID.

Keys are deterministic, so tables can be keyed independently and still be joined.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull

from estiva.functions.columns import column
from estiva.functions.guid import guid_of
from estiva.functions.rendering import to_python_string
from estiva.sinks.store import Store

log = logging.getLogger(__name__)

NULL_TEXT = "None"


def key_text(df: DataFrame, key_columns: Sequence[str], separator: str = "") -> Column:
    """Build the hash input by concatenating the values as Python strings, with null as ``None``.

    Existing keys use no separator, so ``(1, 23)`` and ``(12, 3)`` collide. Pass a separator for
    new tables that don't need to be compatible with them.
    """
    fields = [df.schema[name] for name in key_columns]
    key_parts = [
        to_python_string(column(field.name), field.dataType, NULL_TEXT)
        for field in fields
    ]
    return concat_ws(separator, *key_parts)


def with_surrogate_key(
    df: DataFrame,
    key_columns: Sequence[str],
    output_column: str = "sk",
    separator: str = "",
) -> DataFrame:
    """Add a surrogate key column. The key is null if its hash input has no single-byte encoding."""
    return (
        df.withColumn("_key_text", key_text(df, key_columns, separator))
        .withColumn(output_column, guid_of(col("_key_text")))
        .drop("_key_text")
    )


def publish_keyed_table(
    df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    output_column: str = "sk",
) -> DataFrame:
    """Write the ``keyed`` table and a ``summary`` with its row count and null key count."""
    with Store(df.sparkSession, output_dir).new_version() as version:
        version.write(keyed=with_surrogate_key(df, key_columns, output_column))
        version.write(
            summary=version.read("keyed").agg(
                count("*").alias("n_rows"),
                count_if(isnull(output_column)).alias("n_without_key"),
            )
        )
    log.info("%s rows were written, %s without a key", *version.read("summary").first())
    return version.read("keyed")


def find_key_collisions(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find keys shared by distinct value combinations when concatenated without a separator."""
    return (
        df.groupBy(*map(column, key_columns))
        .agg(count("*").alias("_n_rows"))
        .groupBy(key_text(df, key_columns).alias("key_text"))
        .agg(count("*").alias("n_pairs"), F.sum("_n_rows").alias("n_rows"))
        .where(col("n_pairs") > 1)
        .select("key_text", guid_of(col("key_text")).alias("sk"), "n_pairs", "n_rows")
    )
