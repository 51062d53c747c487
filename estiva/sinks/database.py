"""A load target that writes to a relational table through any DB-API connection.

Spark's JDBC writer commits per partition and fails the job on a bad row. Loads instead need one
transaction per batch, and a per-batch result rather than an exception.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, sha2, struct
from pyspark.sql.types import StructField, TimestampType

from estiva.errors import first_line
from estiva.functions.columns import column, collect_ordered_list
from estiva.functions.dates import to_utc_timestamp_ntz
from estiva.operators.frames import replace_nan
from estiva.session import materialize
from estiva.sinks.targets import content_digest


@dataclass(frozen=True)
class DatabaseTarget:
    """An existing database table. Executors open at most ``max_connections`` connections.

    ``connect`` must be picklable. Autocommit is disabled, and a connection that still can't roll
    back is rejected. Each transaction ends by inserting the batch's key into ``ledger_table`` (see
    ``create_ledger``), so inserts are idempotent across task retries, executor loss and job
    restarts. Table and column names are interpolated into the SQL without quoting or escaping.
    """

    connect: Callable[[], Any]
    table: str
    columns: Sequence[str]
    ledger_table: str = "load_ledger"
    max_connections: int = 8
    placeholder: str = "?"

    def create_ledger(self) -> None:
        """Create the ledger table if it doesn't exist. All targets in a database can share it."""
        with closing(self.connect()) as connection:
            # There is no portable table existence check, nor a standard error for a missing table.
            with suppress(Exception):
                self._is_recorded(connection, "")
                return
            connection.rollback()
            connection.cursor().execute(
                f"CREATE TABLE {self.ledger_table} (batch_key CHAR(64) NOT NULL PRIMARY KEY)"
            )
            connection.commit()

    def insert(self, batches: DataFrame) -> DataFrame:
        """See ``Target.insert``. A connection failure fails the batch, not the job."""
        parameters = struct(
            *[_to_sql_parameter(batches.schema[name]) for name in self.columns]
        )
        batch_key = sha2(concat_ws("\n", lit(self.table), "batch_id", "digest"), 256)
        transactions = (
            replace_nan(batches)
            .groupBy("batch_id")
            .agg(
                collect_ordered_list(parameters, "batch_offset").alias("rows"),
                content_digest(self.columns),
            )
            .withColumn("batch_key", batch_key)
            .repartition(self.max_connections, "batch_key")
        )
        return materialize(
            transactions.mapInArrow(
                self._insert_partition, "batch_id string, error string"
            )
        )

    def _insert_partition(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        connection = None
        try:
            for chunk in chunks:
                errors = []
                for key, rows in zip(chunk["batch_key"].to_pylist(), chunk["rows"]):
                    try:
                        connection = connection or self._open()
                        self._commit(connection, key, rows.values)
                        errors.append(None)
                    except Exception as error:
                        errors.append(first_line(error))
                        _rollback_and_close(connection)
                        connection = None
                yield pa.record_batch(
                    {
                        "batch_id": chunk["batch_id"],
                        "error": pa.array(errors, pa.string()),
                    }
                )
        finally:
            _rollback_and_close(connection)

    def _open(self) -> Any:
        connection = self.connect()
        try:
            if not self._rolls_back(connection):
                _disable_autocommit(connection)
                if not self._rolls_back(connection):
                    raise ValueError(
                        "the connection commits on its own, so batches can't be whole"
                    )
        except Exception:
            _rollback_and_close(connection)
            raise
        return connection

    def _rolls_back(self, connection: Any) -> bool:
        """Test rollback with a dummy key, as drivers have no standard way to report autocommit."""
        probe_key = uuid.uuid4().hex * 2
        self._record(connection, probe_key)
        connection.rollback()
        if not self._is_recorded(connection, probe_key):
            return True
        self._on_ledger(
            connection, "DELETE FROM {ledger} WHERE batch_key = {key}", probe_key
        )
        return False

    def _commit(self, connection: Any, key: str, rows: pa.StructArray) -> None:
        if self._is_recorded(connection, key):
            return
        with closing(connection.cursor()) as cursor:
            cursor.executemany(
                f"INSERT INTO {self.table} ({', '.join(self.columns)})"
                f" VALUES ({', '.join([self.placeholder] * len(self.columns))})",
                list(zip(*[values.to_pylist() for values in rows.flatten()])),
            )
        self._record(connection, key)
        connection.commit()

    def _record(self, connection: Any, key: str) -> None:
        self._on_ledger(
            connection, "INSERT INTO {ledger} (batch_key) VALUES ({key})", key
        )

    def _is_recorded(self, connection: Any, key: str) -> bool:
        matches = self._on_ledger(
            connection, "SELECT 1 FROM {ledger} WHERE batch_key = {key}", key
        )
        # The primary key guards against concurrent inserts, so the read lock can be released.
        connection.rollback()
        return bool(matches)

    def _on_ledger(self, connection: Any, template: str, key: str) -> list:
        with closing(connection.cursor()) as cursor:
            cursor.execute(
                template.format(ledger=self.ledger_table, key=self.placeholder), (key,)
            )
            return cursor.fetchall() if cursor.description else []


def _disable_autocommit(connection: Any) -> None:
    """Disable autocommit, whether the database driver exposes it as an attribute or a method."""
    autocommit = getattr(connection, "autocommit", None)
    if callable(autocommit):
        autocommit(False)
    elif autocommit is not None:
        connection.autocommit = False


def _to_sql_parameter(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = to_utc_timestamp_ntz(value)
    return value.alias(field.name)


def _rollback_and_close(connection: Any) -> None:
    """Roll back and close a connection that may be broken or may never have opened."""
    if connection is not None:
        with suppress(Exception), closing(connection):
            connection.rollback()
