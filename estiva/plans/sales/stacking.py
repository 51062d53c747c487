"""Union CSV files into one typed table whose schema merges all of their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, posexplode, struct, when

from estiva.functions.values import null_if_token
from estiva.operators.frames import deduplicate_column_names
from estiva.operators.joins import salted_join
from estiva.plans.sales.folder import SALES_WORD
from estiva.session import create_local_dataframe, materialize
from estiva.sinks.store import Store
from estiva.sources.csv_types import infer_narrowest_type
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.records import field, overlong, drop_overlong_records

_RECORD_KEY = ["file_id", "row_no"]
_COLUMN_METADATA_SCHEMA = (
    "column_no int, column_name string, column_type string, stored_as string"
)


def union_all_columns(
    drive: Drive, location: Location, output: str, name_contains: str = SALES_WORD
) -> DataFrame:
    """Entry point: write the files' records to the ``stacked`` table and return one row per cell.

    Columns are ordered by first appearance, cast to the narrowest type that fits their values
    across all files, and null for files that lack them. The ``columns`` table holds their metadata,
    including the ``stored_as`` alias that resolves names differing only in case. Records with too
    many fields are quarantined in ``overlong``. Only cells in a record's own header are returned.
    """
    rows = materialize(drive.csv_rows(location, name_contains))
    records = drop_overlong_records(rows).where(col("row_no") > 0)
    value = col("value")
    first_seen = F.min(when(col("row_no") == 0, struct("file_id", "position")))
    # Collect the inferred schema, which the driver needs to build the output table.
    inferred_schema = (
        _explode_cells(drop_overlong_records(rows))
        .groupBy("column_name")
        .agg(
            infer_narrowest_type(when(col("row_no") > 0, value)),
            first_seen.alias("first_seen"),
        )
        .orderBy("first_seen")
        .collect()
    )
    aliases = deduplicate_column_names(
        [*_RECORD_KEY, *[name for name, *_ in inferred_schema]]
    )[len(_RECORD_KEY) :]
    metadata = [
        (n, *row[:2], alias)
        for n, (row, alias) in enumerate(zip(inferred_schema, aliases), 1)
    ]
    metadata_df = create_local_dataframe(
        rows.sparkSession, metadata, _COLUMN_METADATA_SCHEMA
    )
    typed_columns = [
        field(name).cast(data_type).alias(alias)
        for _, name, data_type, alias in metadata
    ]
    Store(rows.sparkSession, output).replace(
        stacked=records.select(*_RECORD_KEY, *typed_columns),
        columns=metadata_df,
        overlong=overlong(rows.where(col("row_no") > 0)),
    )

    def cast_if_type_in(*types: str) -> Column:
        return when(col("column_type").isin(*types), value.cast(types[-1]))

    return salted_join(_explode_cells(records), metadata_df, ["column_name"]).select(
        *[*_RECORD_KEY, "column_no", "column_name", "column_type"],
        cast_if_type_in("string").alias("text_value"),
        cast_if_type_in("bigint", "double").alias("number_value"),
        cast_if_type_in("boolean").alias("bool_value"),
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    """Explode to one row per record and header name, keeping the first of any duplicate names."""
    return (
        rows.select("*", posexplode("header").alias("position", "column_name"))
        .where(array_position("header", col("column_name")) == col("position") + 1)
        .withColumn("value", null_if_token(get("fields", "position")))
    )
