"""Surrogate key jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from estiva.functions.guid import format_guid, single_byte_md5
from estiva.functions.rendering import to_python_string
from estiva.plans.keys import surrogate
from estiva.plans.keys.sql_function import register_key_function
from estiva.session import new_run_folder
from estiva.sources.tables import read_table

ORDER_KEY = ("cd_cliente", "nome", "ie_ativo", "vlr_total", "criado_em", "altura")

REQUEST_KEYS_STATEMENT = """
SELECT request_id,
       funcao_cria_pk(banda) AS band_sk,
       funcao_cria_pk(banda, musica) AS song_sk,
       funcao_cria_pk(request_id, banda, musica) AS request_sk
FROM {requests}
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders with a surrogate key over mixed-type columns and return the keys."""
    orders = read_table(spark, data_dir, "lake_orders")
    keyed_orders = surrogate.publish_keyed_table(
        orders, ORDER_KEY, new_run_folder(spark, "keyed-orders")
    )
    return keyed_orders.select("cd_pedido", "sk")


def surrogate_key_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-, two- and three-column keys for each song request using the SQL UDF."""
    register_key_function(spark)
    return spark.sql(
        REQUEST_KEYS_STATEMENT, requests=read_table(spark, data_dir, "song_requests")
    )


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate key collisions between distinct (contact, quantity) pairs."""
    orders = read_table(spark, data_dir, "lake_orders")
    return surrogate.find_key_collisions(orders, ["cd_cliente", "qtd"])


def order_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's key values as strings, rendering nulls as ``nan`` like a typed load."""
    orders = read_table(spark, data_dir, "lake_orders")
    key_parts = [
        to_python_string(col(c), orders.schema[c].dataType, "nan").alias(c)
        for c in ORDER_KEY
    ]
    return orders.select("cd_pedido", *key_parts)


def order_key_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash input of each order's key, for debugging key mismatches between systems."""
    orders = read_table(spark, data_dir, "lake_orders")
    return orders.select(
        "cd_pedido", surrogate.key_text(orders, ORDER_KEY).alias("key_text")
    )


def name_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 of each order's name, matching a database with a single-byte encoding."""
    orders = read_table(spark, data_dir, "lake_orders")
    return orders.select("cd_pedido", single_byte_md5(col("nome")).alias("nome_md5"))


def file_content_guids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the MD5 of each workbook's bytes as a GUID, for use as a content ID."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return workbooks.select(
        "file_id", format_guid(md5("xlsx_bytes")).alias("content_guid")
    )
