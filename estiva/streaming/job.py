"""Shared streaming infrastructure: checkpointing, exactly-once writes and incremental tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estiva import filesystem
from estiva.session import cached, create_local_dataframe, scratch_space
from estiva.sinks.store import Store

MAX_UNMERGED_VERSIONS = 16

# Deduplication state is unbounded, so keep it on disk in RocksDB. With changelog checkpointing,
# each micro-batch uploads only its state changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    On restart, Spark replays the last micro-batch with the same batch ID. Writes are idempotent:
    each is labeled with the batch ID and skipped if that label is already committed.
    """

    # Whether ``prepare`` may use stateful operators. Stateless jobs skip one pass over each batch.
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stream-level transformations, such as filters and stateful deduplication."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result, which may be empty."""
        self.start(stream_df).awaitTermination()
        if not filesystem.child_names(self.spark, f"{self.folder}/progress/commits"):
            with scratch_space(self.spark):
                self.apply(
                    create_local_dataframe(
                        self.spark, [], self.prepare(stream_df).schema
                    ),
                    "nothing",
                )
        return self.result()

    def side_table(self, name: str) -> DataFrame:
        """Return all rows written to the side table ``name``."""
        return Store(self.spark, f"{self.folder}/{name}").read("rows")

    def set_aside(self, name: str, rows: DataFrame, label: str) -> None:
        """Idempotently append rows to a side table, skipping empty writes once it exists."""
        store = Store(self.spark, f"{self.folder}/{name}")
        if not store.exists() or not (store.ends_with(label) or rows.isEmpty()):
            store.append(label, rows=rows)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark), cached(batch_df):
            # Force evaluation so stateful operators commit even when a replay skips every write.
            if self.keeps_state:
                batch_df.count()
            self.apply(batch_df, f"batch{batch_id}")


class IncrementalTable:
    """Merge-on-read table to which each micro-batch appends only its pre-aggregated changes.

    ``merge`` reduces rows to one per key and must give the same result regardless of batching.
    Appended changes are periodically compacted into a new base version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._store = Store(spark, folder)
        self._merge = merge

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Idempotently upsert a micro-batch's changes."""
        if self._store.ends_with(label):
            return
        reduced_df = self._merge(changes)
        if len(self._store.current_versions()) < MAX_UNMERGED_VERSIONS:
            self._store.append(label, rows=reduced_df)
        else:
            combined_df = reduced_df.unionByName(self._store.read("rows"))
            self._store.replace(label, rows=self._merge(combined_df))

    def read(self) -> DataFrame:
        """Return the table's current rows with all changes merged."""
        return self._merge(self._store.read("rows"))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark. Rows sharing a key must be identical.

    Spark's stateful deduplication shuffles every row, so a heavily duplicated key would skew one
    task. To limit skew, duplicates are first dropped within each Arrow batch, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` that are not already set on the session."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
