from __future__ import annotations

from estiva.sources.catalog import list_schema, explode_table_fields, temporary_schema
from tests.support.compare import collect_rows


def test_empty_schema_returns_empty_listing(spark):
    spark.range(1).createOrReplaceTempView("passing_by")
    with temporary_schema(spark, {}) as schema:
        assert list_schema(spark, schema).isEmpty()


def test_unreadable_table_returns_single_error_row(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(3).write.parquet(path)
    with temporary_schema(spark, {"gone": path, "kept": path}) as schema:
        spark.sql(f"CREATE VIEW {schema}.broken AS SELECT * FROM {schema}.gone")
        spark.sql(f"DROP TABLE {schema}.gone")
        fields_df = explode_table_fields(list_schema(spark, schema))
    error_row, valid_row = collect_rows(
        fields_df.select("table_name", "ordinal", "column_name", "read_error")
    )
    assert error_row[:3] == ("broken", 0, None)
    assert "gone" in error_row[3] and "\n" not in error_row[3]
    assert valid_row == ("kept", 1, "id", None)
    assert not spark.catalog.databaseExists(schema)
    assert spark.read.parquet(path).count() == 3
