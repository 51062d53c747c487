"""Process the contact change log. Versions may be duplicated, share a timestamp or arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from estiva.functions.values import as_number
from estiva.operators.frames import having_values
from estiva.operators.ordered import OrderedGroups, next_value, previous_non_null
from estiva.operators.versions import get_last_per_key

ATTRIBUTES = ["ativo", "nome", "saldo"]
VERSION_ORDER = ["synced_at", "sync_id"]


def get_versions_missing_contact_id(versions: DataFrame) -> DataFrame:
    """Return the versions with a null ``contact_id``, to be quarantined."""
    return versions.where(isnull("contact_id"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each contact's latest version by ``synced_at``, breaking ties by highest ``sync_id``.

    Deleted versions are retained, so this can run incrementally: applying it to a previous result
    plus new versions is equivalent to applying it to the full log.
    """
    return get_last_per_key(
        _select_valid_versions(versions), ["contact_id"], VERSION_ORDER
    )


def to_target_schema(versions: DataFrame) -> DataFrame:
    """Convert versions to the contacts table schema, plus ``is_deleted``."""
    return versions.select(
        "contact_id",
        "ativo",
        "nome",
        as_number(col("saldo")).alias("saldo"),
        col("synced_at").alias("dt_carga"),
        "is_deleted",
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a contact existed unchanged.

    Each period ends at the next change, so periods never overlap and a delete leaves a gap.
    """
    deduplicated = get_last_per_key(
        _select_valid_versions(versions), ["contact_id", "synced_at"], ["sync_id"]
    )
    state = struct(*ATTRIBUTES, "is_deleted")
    return (
        OrderedGroups.of(deduplicated, order=["synced_at"], by=["contact_id"])
        .with_columns(state_before=previous_non_null(state))
        .where(~state.eqNullSafe(col("state_before")))
        .with_columns(valid_to=next_value(col("synced_at")))
        .rows()
        .where(~col("is_deleted"))
        .select(
            "contact_id",
            col("synced_at").alias("valid_from"),
            "valid_to",
            *ATTRIBUTES,
            isnull("valid_to").alias("is_current"),
        )
    )


def _select_valid_versions(versions: DataFrame) -> DataFrame:
    return having_values(versions, "contact_id").select(
        "contact_id", *VERSION_ORDER, *ATTRIBUTES, "is_deleted"
    )
