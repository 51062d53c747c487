"""Load targets: tables with atomic, idempotent batch inserts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from estiva.functions.columns import column
from estiva.functions.ddl_types import get_reject_reason, stored_as
from estiva.operators.frames import having_values, union_all
from estiva.session import materialize, write_with_metrics, settings
from estiva.sinks.store import Store

# Compact the ledger after this many appends to cap the number of versions a read opens.
LEDGER_VERSIONS = 16

_WHOLE_LEDGER = "whole_ledger"


class Target(Protocol):
    """The interface that loaders require of a target table."""

    def insert(self, batches: DataFrame) -> DataFrame:
        """Insert the rows eagerly, committing each ``batch_id`` atomically.

        A batch already committed with the same content is skipped and counts as a success.
        Different content under an existing ID is a new batch. Returns one ``(batch_id, error)`` row
        per batch, with a null error on success; evaluating the result triggers no further inserts.
        """


def content_digest(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for an order-sensitive hash of a batch's values."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = [
        expr for name in columns for expr in (column(name).isNull(), column(name))
    ]
    return bit_xor(xxhash64("batch_offset", *hash_inputs)).alias("digest")


class LakeTarget:
    """A Parquet table that enforces its column types as a database would.

    Rows and the ledger of committed batches are appended in one version, so they stay consistent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, column_types: Mapping[str, str]
    ) -> None:
        self._store = Store(spark, folder)
        self._column_types = column_types

    def insert(self, batches: DataFrame) -> DataFrame:
        """See ``Target.insert``. A single invalid value fails its entire batch."""
        stored_values = self._stored_values(batches)
        ledger = self.committed_batches()
        is_accepted = isnull("misfit") & isnull("committed")
        batch_results, (n_accepted, n_skipped) = write_with_metrics(
            batches.groupBy("batch_id")
            .agg(
                content_digest(stored_values),
                F.min(_first_invalid_column(stored_values)).alias("misfit"),
            )
            .join(ledger.withColumn("committed", lit(True)), ledger.columns, "left")
            .withColumn("accepted", is_accepted),
            count_if(is_accepted),
            count_if(~is_accepted),
            write=_persist_batch_results,
        )
        accepted = batch_results.where(col("accepted")).select(ledger.columns)
        skipped = batch_results.where(~col("accepted"))
        n_versions = len(self._store.current_versions(since=_WHOLE_LEDGER))
        if n_accepted or not n_versions:
            # The semi join and anti join select the same rows, so join against the smaller set.
            if n_accepted <= n_skipped:
                new_rows = batches.join(accepted, "batch_id", "semi")
            else:
                new_rows = having_values(batches, "batch_id").join(
                    skipped, "batch_id", "anti"
                )
            rows = new_rows.select(*stored_values.values()).toDF(*stored_values)
            if n_versions < LEDGER_VERSIONS:
                self._store.append(rows=rows, ledger=accepted)
            else:
                self._store.append(
                    _WHOLE_LEDGER, rows=rows, ledger=accepted.union(ledger)
                )
        messages = [
            f"{name} doesn't fit {ddl}" for name, ddl in self._column_types.items()
        ]
        error = when(isnull("committed"), get(lit(messages), "misfit"))
        skipped_results = skipped.select("batch_id", error.alias("error"))
        return union_all([skipped_results, accepted.select("batch_id")])

    def read(self) -> DataFrame:
        """Read the table's rows."""
        return self._store.read("rows")

    def committed_batches(self) -> DataFrame:
        """Return the persisted ledger of committed batches as ``(batch_id, digest)`` rows."""
        return self._store.read(
            "ledger", "batch_id string, digest bigint", since=_WHOLE_LEDGER
        )

    def refusal_reason(self, rows: DataFrame) -> Column:
        """Return the reject reason for a row's first invalid column, or null for a valid row."""
        reasons = [
            get_reject_reason(ddl_type) for ddl_type in self._column_types.values()
        ]
        return get(lit(reasons), _first_invalid_column(self._stored_values(rows)))

    def _stored_values(self, rows: DataFrame) -> dict[str, Column]:
        return {
            name: stored_as(column(name), rows.schema[name].dataType, ddl_type)
            for name, ddl_type in self._column_types.items()
        }


def _persist_batch_results(verdicts: DataFrame) -> DataFrame:
    """Materialize results partitioned by ``accepted``, so failure scans skip accepted batches."""
    # A task sorts its output unless its open file count (two here) stays below this limit.
    with settings(
        verdicts.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        return materialize(verdicts, partition_by=["accepted"])


def _first_invalid_column(stored_values: Mapping[str, Column]) -> Column:
    """Return the index of the first column that fails type conversion, or null if none does."""
    return coalesce(
        *[
            when(column(name).isNotNull() & stored_value.isNull(), index)
            for index, (name, stored_value) in enumerate(stored_values.items())
        ]
    )


class OutageSimulator:
    """Wraps a target and simulates a lost connection for selected batches on the first insert.

    Use it to test how a load and its reports behave during an outage.
    """

    MESSAGE = "the connection to the target was lost"

    def __init__(self, target: Target, drops: Column) -> None:
        self._target = target
        self._drops = drops
        self._is_over = False

    def insert(self, batches: DataFrame) -> DataFrame:
        """See ``Target.insert``."""
        if self._is_over:
            return self._target.insert(batches)
        self._is_over = True
        failures = batches.where(self._drops).select(
            "batch_id", lit(self.MESSAGE).alias("error")
        )
        return self._target.insert(batches.where(~self._drops)).unionByName(
            failures.distinct()
        )
