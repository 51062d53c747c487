"""Sales star schema: product and store dimensions and a fact table with GUID surrogate keys.

Keys are derived deterministically from names, so the fact table needs no dimension lookup and
keys are stable across rebuilds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from estiva.functions.guid import guid_of
from estiva.operators.frames import having_values, union_all
from estiva.plans.keys.surrogate import NULL_TEXT
from estiva.plans.sales.lines import distinct_lines, revenue, sale_date
from estiva.session import materialize
from estiva.sinks.store import Store, Version

# Each dimension's table, key column and name column.
DIMENSIONS = (("products", "product_sk", "produto"), ("stores", "store_sk", "loja"))


def publish_star_schema(sales: DataFrame, output: str) -> DataFrame:
    """Write ``facts``, ``products``, ``stores`` and ``names_without_key``; return the facts.

    Nothing is published unless every non-null foreign key matches exactly one dimension row.
    """
    names = materialize(_build_dimension_keys(sales))
    with Store(sales.sparkSession, output).new_version() as version:
        version.write(
            facts=build_sales_facts(sales),
            names_without_key=names.where(isnull("key")).drop("key"),
            **{
                dimension[0]: _build_dimension(names, *dimension)
                for dimension in DIMENSIONS
            },
        )
        _validate_foreign_keys(version)
    return version.read("facts")


def build_sales_facts(sales: DataFrame) -> DataFrame:
    """Build one fact row per distinct sale line, with a null key where none can be derived."""
    columns = ["produto", "loja", "sold_at", "quantidade_vendida", "preco_unitario"]
    return distinct_lines(sales, *columns).select(
        "line_id",
        *[_dimension_key(name).alias(key) for _, key, name in DIMENSIONS],
        sale_date(),
        "quantidade_vendida",
        revenue().alias("faturamento"),
    )


def _dimension_key(name: str) -> Column:
    return guid_of(coalesce(name, lit(NULL_TEXT)))


def _build_dimension_keys(sales: DataFrame) -> DataFrame:
    """Return the distinct ``(dimension, name, key)`` rows of all dimensions in a single scan."""
    tables, _, columns = zip(*DIMENSIONS)
    names = explode(map_from_arrays(lit(list(tables)), array(*columns)))
    distinct_names = sales.select(names.alias("dimension", "name")).distinct()
    return distinct_names.withColumn("key", _dimension_key("name"))


def _build_dimension(names: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """Build one dimension row per key. Names can collide: null and the string ``None`` do."""
    keyed_names = names.where((col("dimension") == table) & isnotnull("key"))
    return keyed_names.groupBy("key").agg(F.min("name")).toDF(key, name)


def _validate_foreign_keys(version: Version) -> None:
    violations = []
    for table, key, _ in DIMENSIONS:
        fact_keys = having_values(version.read("facts"), key).select(key).distinct()
        unique_dim_keys = (
            version.read(table).groupBy(key).count().where(col("count") == 1)
        )
        violations.append(fact_keys.join(unique_dim_keys, key, "anti").toDF("key"))
    if violation := union_all(violations).first():
        raise ValueError(
            f"the fact key {violation.key} is not in its dimension exactly once"
        )
