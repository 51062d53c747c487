"""Merge synced contact versions into the contacts table, or reconcile the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from estiva.plans.contacts.versions import (
    ATTRIBUTES,
    to_target_schema,
    newest_versions,
    get_versions_missing_contact_id,
)
from estiva.session import checkpoint
from estiva.sinks.store import Store

STORED_COLUMNS = [*ATTRIBUTES, "dt_carga"]


def initialize_contacts_table(contacts: DataFrame, store_dir: str) -> None:
    """Initialize the stored ``contacts`` table with a copy of an existing table."""
    Store(contacts.sparkSession, store_dir).replace(contacts=contacts)


def merge_into_contacts_table(versions: DataFrame, store_dir: str) -> DataFrame:
    """Atomically merge the versions into the stored ``contacts`` table.

    Versions without a ``contact_id`` are added to ``quarantine``. Returns the merged table with
    each row's ``merge_action``. The merge is idempotent: rerunning it changes no stored value.
    """
    store = Store(versions.sparkSession, store_dir)
    merged = checkpoint(merge_contacts(store.read("contacts"), versions))
    invalid_versions = get_versions_missing_contact_id(versions).union(
        store.read("quarantine", versions.schema)
    )
    quarantine = invalid_versions.dropDuplicates(["sync_id"])
    store.replace(contacts=merged.drop("merge_action"), quarantine=quarantine)
    return merged


def merge_contacts(contacts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the contacts table with inserts, updates and deletes applied.

    A version is applied only if it is newer than the row's last write, so stale syncs don't
    overwrite manual edits.
    """
    source, target = col("source"), col("target")
    is_stale = coalesce(target["dt_carga"] >= source["dt_carga"], lit(False))
    should_apply = source.isNotNull() & ~is_stale
    action = (
        when(~should_apply, "kept")
        .when(target.isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        _join_source_and_target(to_target_schema(newest_versions(versions)), contacts)
        .where(~(should_apply & col("is_deleted")))
        .withColumn("row", when(should_apply, source).otherwise(target))
        .select("contact_id", "row.*", action.alias("merge_action"))
    )


def reconcile_contacts(contacts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return contacts that exist on only one side or whose attributes differ (null-safe)."""
    source, target = col("source"), col("target")
    in_both = source.isNotNull() & target.isNotNull()
    changed_columns = [
        when(in_both & ~source[name].eqNullSafe(target[name]), name)
        for name in ATTRIBUTES
    ]
    unmatched_label = when(target.isNull(), "only_source").otherwise("only_target")
    difference = when(in_both, "changed").otherwise(unmatched_label)
    current_versions = to_target_schema(newest_versions(versions)).where(
        ~col("is_deleted")
    )
    return (
        _join_source_and_target(current_versions, contacts)
        .withColumn("changed_columns", array_compact(array(*changed_columns)))
        .where(~in_both | (size("changed_columns") > 0))
        .select("contact_id", difference.alias("difference"), "changed_columns")
    )


def _join_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join on ``contact_id``. The key is unique on both sides, so there is no skew."""
    row = struct(*STORED_COLUMNS)
    return source.select("contact_id", "is_deleted", row.alias("source")).join(
        target.select("contact_id", row.alias("target")), "contact_id", "full"
    )
