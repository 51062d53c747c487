"""Streaming aggregations over sales files and point-of-sale line items."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from estiva.functions.encodings import UTF_8
from estiva.operators.frames import having_values, sum_by
from estiva.plans.sales.folder import is_sales_file
from estiva.plans.sales.lines import FIELDS, parse_sale_lines, revenue, sale_date
from estiva.plans.sales.totals import store_product_totals
from estiva.sources.csv import csv_rows, with_large_files
from estiva.sources.records import overlong, drop_overlong_records
from estiva.streaming.job import IncrementalTable, StreamJob, deduplicate_stream


class SalesFolderTotals(StreamJob):
    """Aggregates a stream of files by store and product, quarantining ``overlong`` records."""

    def __init__(self, spark: SparkSession, folder: str, encoding: str = UTF_8) -> None:
        super().__init__(spark, folder)
        self._encoding = encoding
        self._totals = IncrementalTable(
            spark, f"{folder}/totals", lambda df: sum_by(df, "loja", "produto")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return csv_rows(
            stream_df.where(is_sales_file()), encoding=self._encoding, wanted=FIELDS
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = with_large_files(batch_df, self._encoding, FIELDS).where(
            col("row_no") > 0
        )
        self.set_aside("overlong", overlong(batch_df), label)
        self._totals.upsert(
            store_product_totals(parse_sale_lines(drop_overlong_records(batch_df))),
            label,
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyStoreRevenue(StreamJob):
    """Aggregates daily revenue per store from a stream of sale lines, deduplicated by ``line_id``.

    Lines arriving more than ``allowed_delay`` after the sale are counted as late, excluded from
    revenue and written to ``late_lines``. Lateness uses the row's timestamps, not processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(days=7),
    ) -> None:
        super().__init__(spark, folder)
        self._allowed_micros = allowed_delay // timedelta(microseconds=1)
        self._days = IncrementalTable(
            spark, f"{folder}/days", lambda df: sum_by(df, "loja", "sale_date")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            having_values(stream_df, "loja", "sold_at"), "line_id"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        is_late = (
            unix_micros("arrived_at") - unix_micros("sold_at") > self._allowed_micros
        )
        self.set_aside("late_lines", batch_df.where(is_late), label)
        changes_df = batch_df.select(
            "loja",
            sale_date(),
            (~is_late).cast("int").alias("n_lines"),
            is_late.cast("int").alias("n_late"),
            when(~is_late, revenue()).alias("faturamento"),
        )
        self._days.upsert(changes_df, label)

    def result(self) -> DataFrame:
        return self._days.read()
