"""Load uploaded files into a target as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from estiva.functions.encodings import UTF_8
from estiva.operators.batches import DEFAULT_BATCH_SIZE
from estiva.operators.frames import sum_by, union_all
from estiva.operators.loading import DEAD_LETTER, LOADED
from estiva.plans.uploads.csv_load import (
    get_header_fields,
    check_batch_size_unchanged,
    load_records,
)
from estiva.plans.uploads.fields import TEXT_LOAD, LoadField
from estiva.sinks.store import APPEND, Store
from estiva.sinks.targets import Target
from estiva.sources.csv import csv_rows, with_large_files
from estiva.sources.records import is_overlong
from estiva.streaming.job import StreamJob


class UploadLoader(StreamJob):
    """Loads each incoming file exactly once, using the batch load logic, and writes a receipt.

    Each micro-batch atomically commits its ``receipts``, ``dead_letters`` and ``overlong`` records
    to ``folder/loads``. If it fails before the commit, the replay uses the target's ledger to
    detect batches that were already loaded.
    """

    keeps_state = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: Target,
        fields: Sequence[LoadField] = TEXT_LOAD,
        batch_size: int = DEFAULT_BATCH_SIZE,
        encoding: str = UTF_8,
    ) -> None:
        super().__init__(spark, folder)
        self.loads = Store(spark, f"{folder}/loads")
        self._target = target
        self._fields = fields
        self._batch_size = batch_size
        self._encoding = encoding

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return csv_rows(
            stream_df, encoding=self._encoding, wanted=get_header_fields(self._fields)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.loads.ends_with(label):
            return
        check_batch_size_unchanged(self.spark, self.folder, self._batch_size)
        batch_df = with_large_files(
            batch_df, self._encoding, get_header_fields(self._fields)
        )
        with self.loads.new_version(APPEND, label) as version:
            records_df = batch_df.where(col("row_no") > 0)
            outcomes_df = load_records(
                records_df, self._target, version, self._fields, self._batch_size
            )
            version.write(receipts=_build_receipts(batch_df, outcomes_df))

    def result(self) -> DataFrame:
        return sum_by(self.loads.read("receipts"), "file_name")


def _build_receipts(batch_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    load_counts_df = outcomes_df.groupBy("file_name").agg(
        count_if(col("batch_offset") == 0).alias("n_batches"),
        count_if(col("outcome") == LOADED).alias("n_loaded"),
        count_if(col("outcome") == DEAD_LETTER).alias("n_dead_letters"),
    )
    overlong_counts_df = batch_df.groupBy("file_name").agg(
        count_if(is_overlong()).alias("n_overlong")
    )
    return sum_by(union_all([load_counts_df, overlong_counts_df]), "file_name")
