"""Maintain the current contacts table from the stream of synced contact versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estiva.plans.contacts.merge import STORED_COLUMNS
from estiva.plans.contacts.versions import (
    to_target_schema,
    newest_versions,
    get_versions_missing_contact_id,
)
from estiva.plans.keys.surrogate import with_surrogate_key
from estiva.streaming.job import IncrementalTable, StreamJob


class CurrentContacts(StreamJob):
    """Maintains the latest version of each contact, with a GUID surrogate key.

    Versions without a contact ID are written to ``quarantine``. Deletes are stored as tombstones
    so that a late-arriving older version cannot restore a deleted contact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._newest = IncrementalTable(spark, f"{folder}/contacts", newest_versions)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.set_aside("quarantine", get_versions_missing_contact_id(batch_df), label)
        self._newest.upsert(batch_df, label)

    def result(self) -> DataFrame:
        current_df = to_target_schema(self._newest.read().where(~col("is_deleted")))
        keyed_df = with_surrogate_key(current_df, ["contact_id"])
        return keyed_df.select("contact_id", "sk", *STORED_COLUMNS)
