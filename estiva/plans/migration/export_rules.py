"""Rules that determine each lake column's export cast and its type in the target database.

Column name rules take precedence over data type rules, because the company's naming prefixes define
a column's meaning. The default casts truncate decimals and doubles to integers and timestamps to
dates; ``lossy`` flags the affected columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    lit,
    replace,
    startswith,
    substring_index,
    upper,
    when,
)

from estiva.functions.columns import map_lookup
from estiva.session import create_local_dataframe

# Maps Spark base types (without parameters) to cast types. All other types are cast to STRING.
CAST_TYPES = {
    "tinyint": "INT",
    "smallint": "INT",
    "int": "INT",
    "bigint": "BIGINT",
    "decimal": "INT",
    "float": "DOUBLE",
    "double": "INT",
    "date": "DATE",
    "timestamp": "DATE",
    "timestamp_ntz": "DATE",
}

_TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")
_FRACTIONAL_TYPES = ("decimal", "float", "double")


@dataclass(frozen=True)
class ExportRules:
    """Export configuration. Prefixes and keywords are matched against the upper-cased name."""

    cast_types: Mapping[str, str] = field(default_factory=lambda: dict(CAST_TYPES))
    # Prefixes for codes, numbers, indicators and dates; keywords for amounts, prices, rates and costs.
    integer_prefixes: Sequence[str] = ("CD_", "NR_", "IE_")
    date_prefixes: Sequence[str] = ("DT_",)
    money_words: Sequence[str] = ("VAL", "VLR", "PRECO", "PERCENTUAL", "TAXA", "CUSTO")
    text_type: str = "VARCHAR(8000)"
    lake_prefix: str = "TBL_EXEMPLO_"
    target_prefix: str = "EXEMPLO_"

    def cast_type(self, name: Column, data_type: Column) -> Column:
        """Return the Spark type that the column is cast to."""
        mapped_type = coalesce(
            map_lookup(_base_type(data_type), self.cast_types), lit("STRING")
        )
        return when(
            _name_matches(name, startswith, self.date_prefixes), "DATE"
        ).otherwise(mapped_type)

    def ddl_type(self, name: Column, data_type: Column) -> Column:
        """Return the column's DDL type in the target table."""
        base_type = _base_type(data_type)
        return (
            when(_name_matches(name, startswith, self.integer_prefixes), "INT")
            .when(_name_matches(name, startswith, self.date_prefixes), "DATE")
            .when(_name_matches(name, contains, self.money_words), "FLOAT")
            .when(base_type.isin("date", *_TIMESTAMP_TYPES), "DATE")
            .when(base_type.isin(*_FRACTIONAL_TYPES), "FLOAT")
            .otherwise(self.text_type)
        )

    def target_name(self) -> Column:
        """Return the unquoted target table name for ``table_name``."""
        return replace(
            upper("table_name"), lit(self.lake_prefix), lit(self.target_prefix)
        )


DEFAULT_RULES = ExportRules()


def with_export_rules(
    fields_df: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``cast_type``, ``ddl_type`` and ``lossy``, dropping fields with a null ``column_name``."""
    name = col("column_name")
    data_type = col("data_type")
    cast_type = col("cast_type")
    truncates_fraction = _base_type(data_type).isin(
        *_FRACTIONAL_TYPES
    ) & cast_type.isin("INT", "BIGINT")
    truncates_time = _base_type(data_type).isin(*_TIMESTAMP_TYPES) & (
        cast_type == "DATE"
    )
    return (
        fields_df.where(name.isNotNull())
        .withColumn("cast_type", rules.cast_type(name, data_type))
        .withColumn("ddl_type", rules.ddl_type(name, data_type))
        .withColumn("lossy", coalesce(truncates_fraction | truncates_time, lit(False)))
    )


def resolve_export_columns(
    df: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> list[Row]:
    """Return the export spec for each column of ``df``, using only its schema."""
    fields_df = create_local_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return with_export_rules(fields_df, rules).collect()


def _base_type(data_type: Column) -> Column:
    return substring_index(data_type, "(", 1)


def _name_matches(
    name: Column, predicate: Callable[[Column, Column], Column], terms: Sequence[str]
) -> Column:
    upper_name = upper(name)
    return reduce(or_, (predicate(upper_name, lit(term)) for term in terms), lit(False))
