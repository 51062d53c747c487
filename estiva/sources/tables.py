"""Declared schemas and batch and streaming readers for the retailer's data lake tables.

A data directory stores each table as ``<name>.parquet``, either one file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "sales_history": (
        "line_id bigint, sold_at timestamp, arrived_at timestamp, loja string, produto string,"
        " quantidade_vendida bigint, preco_unitario decimal(18,2)"
    ),
    "sales_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, csv_text string"
    ),
    "load_files": "file_id bigint, file_name string, modified_at timestamp, csv_text string",
    "load_rows": (
        "row_id bigint, file_name string, coluna_1 string, coluna_2 string, coluna_3 string,"
        " cpf string"
    ),
    "workbooks": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, xlsx_bytes binary"
    ),
    "source_columns": "row_id bigint, table_name string, column_name string, column_type string",
    "lake_tables": (
        "table_id bigint, catalog_name string, schema_name string, table_name string,"
        " is_temporary boolean, read_error string,"
        " field_list array<struct<column_name:string,data_type:string>>"
    ),
    "lake_orders": (
        "cd_pedido bigint, cd_cliente bigint, nr_nota string, ie_ativo boolean, dt_validade string,"
        " vlr_total decimal(12,2), avaliacao string, criado_em timestamp, nome string, peso float,"
        " altura double, qtd int, parcelas smallint, etiquetas array<string>"
    ),
    "raw_contacts": (
        "sync_id bigint, contact_id bigint, ativo int, nome string, saldo string,"
        " dt_cadastro string, origem string, dt_carga string, foto binary, limite decimal(12,2),"
        " is_deleted boolean, synced_at timestamp"
    ),
    "target_contacts": (
        "contact_id bigint, ativo int, nome string, saldo double, dt_carga timestamp"
    ),
    "http_replies": (
        "reply_id bigint, service string, url string, fetched_at timestamp, status_code int,"
        " body string, error_text string"
    ),
    "song_requests": "request_id bigint, requested_at timestamp, banda string, musica string",
    "raw_rows": (
        "row_id bigint, table_name string, synced_at timestamp,"
        " cells array<struct<column_name:string,cell_text:string>>"
    ),
    "lake_rows": "row_id bigint, table_id bigint, cells array<string>",
    "stamp_rows": "row_id bigint, file_name string, coluna_1 string",
}

MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream a table as files are added, reading about ``batch_bytes`` per micro-batch."""
    # The streaming source requires a plain path to be a directory; a glob can match a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        build_stream_reader(spark, batch_bytes).schema(SCHEMAS[name]).parquet(pattern)
    )


def build_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a streaming reader that also accepts new files with old modification times.

    By default Spark silently skips files over a week older than the newest one, as copies often are.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
