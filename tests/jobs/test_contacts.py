from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, raise_error

from estiva.plans.contacts import merge
from estiva.plans.contacts.versions import build_validity_periods
from estiva.session import create_local_dataframe
from estiva.sinks.store import Store
from estiva.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows, utc

VERSION_SCHEMA = (
    "sync_id bigint, contact_id bigint, ativo int, nome string, saldo string, is_deleted boolean,"
    " synced_at timestamp"
)


def day(offset: int):
    return utc(2024, 1, 1) + timedelta(offset)


def make_change_log(spark, *versions: tuple):
    rows = [
        (n, contact_id, 1, name, "1", name is None, day(offset))
        for n, (contact_id, name, offset) in enumerate(versions)
    ]
    return create_local_dataframe(spark, rows, VERSION_SCHEMA)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    rows = [(contact_id, 1, "old", 1.0, day(5)) for contact_id in (1, 2, 3)]
    merge.initialize_contacts_table(
        create_local_dataframe(spark, rows, SCHEMAS["target_contacts"]), str(tmp_path)
    )
    return Store(spark, str(tmp_path))


def test_merge_is_idempotent(spark, store, tmp_path):
    versions = make_change_log(
        spark,
        (1, "new", 6),
        (2, "stale", 5),
        (3, None, 6),
        (4, "new", 0),
        (None, "x", 0),
    )
    merged = merge.merge_into_contacts_table(versions, str(tmp_path))
    expected = [(1, "new", "updated"), (2, "old", "kept"), (4, "new", "inserted")]
    assert_same_rows(merged.select("contact_id", "nome", "merge_action"), expected)
    assert collect_rows(store.read("quarantine").select("nome")) == [("x",)]
    rows_before = collect_rows(store.read("contacts"))
    merge.merge_into_contacts_table(versions, str(tmp_path))
    assert_same_rows(store.read("contacts"), rows_before)


def test_quarantine_retains_rows_from_earlier_merges(spark, store, tmp_path):
    versions = make_change_log(spark, (None, "x", 0), (None, "y", 0), (1, "z", 6))
    for names in ("x", "z", "xy"):
        merge.merge_into_contacts_table(
            versions.where(col("nome").isin(*names)), str(tmp_path)
        )
        assert ("x",) in collect_rows(store.read("quarantine").select("nome"))
    assert_same_rows(store.read("quarantine").select("nome"), zip("xy"))


def test_failed_merge_leaves_table_unchanged(spark, store, tmp_path):
    rows_before = collect_rows(store.read("contacts"))
    # Only the quarantine write evaluates this column, so the merge fails after writing contacts.
    failing_changes = make_change_log(spark, (1, "new", 6), (None, "x", 0)).repartition(
        1
    )
    failing_changes = failing_changes.withColumn(
        "extra", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        merge.merge_into_contacts_table(failing_changes, str(tmp_path))
    assert_same_rows(store.read("contacts"), rows_before)


@pytest.mark.usefixtures("like_a_cluster")
def test_validity_periods_for_contact_spanning_many_partitions(spark):
    names = ["a"] * 1500 + [None] * 900 + ["a"] * 599 + ["b"]
    periods = build_validity_periods(
        make_change_log(
            spark, *[(1, name, offset) for offset, name in enumerate(names)]
        )
    )
    expected = [
        ("a", day(0), day(1500)),
        ("a", day(2400), day(2999)),
        ("b", day(2999), None),
    ]
    assert_same_rows(periods.select("nome", "valid_from", "valid_to"), expected)
