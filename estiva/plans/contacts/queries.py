"""Contact jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estiva.operators.frames import union_with_type_coercion
from estiva.operators.joins import join_first_match
from estiva.plans.contacts import merge
from estiva.plans.contacts.versions import build_validity_periods
from estiva.session import new_run_folder
from estiva.sinks.store import publish
from estiva.sources.tables import read_table


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_contacts")


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_contacts")


def contacts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the synced versions into a stored copy of the contacts table and return the result."""
    run_dir = new_run_folder(spark, "contacts")
    merge.initialize_contacts_table(_read_contacts(spark, data_dir), run_dir)
    return merge.merge_into_contacts_table(_read_versions(spark, data_dir), run_dir)


def contacts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history table of each contact's validity periods."""
    periods = build_validity_periods(_read_versions(spark, data_dir))
    return publish(new_run_folder(spark, "contact-history"), "history", periods)


def contacts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the synced source and the contacts table."""
    return merge.reconcile_contacts(
        _read_contacts(spark, data_dir), _read_versions(spark, data_dir)
    )


def lookup_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the name from its contact's first synced version."""
    orders = read_table(spark, data_dir, "lake_orders").select(
        "cd_pedido", "cd_cliente"
    )
    versions = _read_versions(spark, data_dir).select(
        col("contact_id").alias("cd_cliente"), "sync_id", "nome"
    )
    matched = join_first_match(orders, versions, on=["cd_cliente"], order=["sync_id"])
    return matched.select("cd_pedido", "cd_cliente", "sync_id", "nome")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the synced versions and the contacts table, allowing different columns and types."""
    table_names = ("raw_contacts", "target_contacts")
    unioned = union_with_type_coercion(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return unioned.select(
        "source_table", "sync_id", "contact_id", *merge.STORED_COLUMNS, "is_deleted"
    )
