"""Schema-driven operations on whole DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnan, isnotnull, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from estiva.functions.columns import column, total
from estiva.functions.rendering import to_sql_string
from estiva.session import estimate_size_bytes, get_shuffle_partitions

# Lower and upper targets for the input size of a single task.
MIN_TASK_BYTES = 2**15
FULL_TASK_BYTES = 2**27


def spread(rows: DataFrame, *key: str, always: bool = False) -> DataFrame:
    """Repartition rows for expensive processing, unless the scan already has enough parallelism.

    Set ``always`` when a later join or aggregation on the key would otherwise shuffle the rows
    after they have grown.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    if always or rows.isStreaming:
        return rows.repartition(n_partitions, *key)
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= n_partitions * FULL_TASK_BYTES:
        return rows
    return rows.repartition(min(n_partitions, 2 + size_bytes // MIN_TASK_BYTES), *key)


def having_values(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(DataFrame.where, map(isnotnull, names), rows)


def sum_by(rows: DataFrame, *key: str) -> DataFrame:
    """One row per key, with every other column summed under its own name; 0 without values."""
    sums = [total(column(name)).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sums)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_type_coercion(
    tables: Mapping[str, DataFrame], origin: str = "source_table"
) -> DataFrame:
    """Union tables with different schemas, recording each row's source table in ``origin``.

    Numeric types are widened. Columns with any other type conflict are converted to strings,
    because Spark's implicit cast would parse the string side and fail on the first invalid value.
    """
    types_by_column = defaultdict(set)
    for table in tables.values():
        for field in table.schema:
            types_by_column[field.name].add(field.dataType)
    conflicts = {
        name
        for name, data_types in types_by_column.items()
        if len({data_type.simpleString() for data_type in data_types}) > 1
        and not all(isinstance(data_type, NumericType) for data_type in data_types)
    }

    def coerce_column(field: StructField) -> Column:
        value = column(field.name)
        return (
            to_sql_string(value, field.dataType).alias(field.name)
            if field.name in conflicts
            else value
        )

    return union_all(
        table.select(lit(name).alias(origin), *map(coerce_column, table.schema))
        for name, table in tables.items()
    )


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to empty or duplicate column names, comparing case-insensitively."""
    seen, result = {""}, []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        result.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(result[-1].lower())
    return result


def replace_nan(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace NaN with null in every floating-point column, since databases reject NaN.

    If ``count_as`` is given, add a column of that name with the number of replacements per row.
    """
    names = [
        f.name for f in rows.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    is_nan = {name: isnan(column(name)) for name in names}
    updates = {name: when(~is_nan[name], column(name)) for name in names}
    if count_as:
        updates[count_as] = sum((flag.cast("int") for flag in is_nan.values()), lit(0))
    return rows.withColumns(updates)


def summarise_columns(
    rows: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate multiple columns in one pass and return one row per column.

    ``measures`` maps each ``column_name`` to its named aggregates. Every column must use the same
    aggregate names.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"), *[m.alias(k) for k, m in aggregates.items()]
        )
        for name, aggregates in measures.items()
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
