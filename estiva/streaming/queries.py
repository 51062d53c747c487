"""Run each streaming job from empty state over all available rows of a table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estiva.plans.sales.folder import SALES_FOLDER
from estiva.plans.uploads.fields import TEXT_LOAD, target_types
from estiva.session import new_run_folder
from estiva.sinks.targets import LakeTarget
from estiva.sources.drives import ArchivedDrive
from estiva.sources.http import RecordedClient
from estiva.sources.tables import read_table, stream_table
from estiva.streaming.contacts import CurrentContacts
from estiva.streaming.sales import DailyStoreRevenue, SalesFolderTotals
from estiva.streaming.uploads import UploadLoader
from estiva.streaming.web import LatestQuotes, LyricsMisses


def stream_sales_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming sales files into totals by store and product."""
    drive = ArchivedDrive(stream_table(spark, data_dir, "sales_files"), "csv_text")
    job = SalesFolderTotals(spark, new_run_folder(spark, "sales-folder"))
    return job.catch_up(drive.files(SALES_FOLDER))


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store, excluding duplicates and lines past the allowed delay."""
    job = DailyStoreRevenue(spark, new_run_folder(spark, "daily-revenue"))
    return job.catch_up(stream_table(spark, data_dir, "sales_history"))


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded files as they arrive and return a load receipt for each."""
    target = LakeTarget(
        spark, new_run_folder(spark, "upload-table"), target_types(TEXT_LOAD)
    )
    files_df = ArchivedDrive(
        stream_table(spark, data_dir, "load_files"), "csv_text"
    ).all_files()
    return UploadLoader(
        spark, new_run_folder(spark, "arriving-uploads"), target
    ).catch_up(files_df)


def stream_contacts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert synced contact versions and return the current contacts with GUID surrogate keys."""
    job = CurrentContacts(spark, new_run_folder(spark, "current-contacts"))
    return job.catch_up(stream_table(spark, data_dir, "raw_contacts"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest two bids per currency pair from the stream of HTTP responses."""
    job = LatestQuotes(spark, new_run_folder(spark, "latest-quotes"))
    return job.catch_up(stream_table(spark, data_dir, "http_replies"))


def stream_lyrics_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs in the request stream for which no lyrics were found."""
    client = RecordedClient(read_table(spark, data_dir, "http_replies"))
    job = LyricsMisses(spark, new_run_folder(spark, "lyrics-misses"), client)
    return job.catch_up(stream_table(spark, data_dir, "song_requests"))
