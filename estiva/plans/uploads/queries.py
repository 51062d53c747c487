"""Upload queries over the tables in a data directory. Each load targets a new lake table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from estiva.functions.dates import parse_timestamp
from estiva.operators.batches import assign_batches
from estiva.operators.frames import union_with_type_coercion
from estiva.plans.uploads import csv_load, fields, layouts, quality, recovery, taxpayers
from estiva.session import new_run_folder
from estiva.sinks.targets import LakeTarget, OutageSimulator
from estiva.sources.csv_types import infer_column_types, read_typed_records
from estiva.sources.drives import ROOT, ArchivedDrive
from estiva.sources.records import field, drop_overlong_records
from estiva.sources.tables import read_table


def _read_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_rows")


def _drive(
    spark: SparkSession, data_dir: str, table: str = "load_files"
) -> ArchivedDrive:
    return ArchivedDrive(read_table(spark, data_dir, table), "csv_text")


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.prepare_batches(_read_load_rows(spark, data_dir))


def _create_target_table(spark: SparkSession) -> LakeTarget:
    return recovery.upload_table(spark, new_run_folder(spark, "upload-table"))


def _load_files(
    spark: SparkSession, data_dir: str, load: Sequence[fields.LoadField]
) -> DataFrame:
    target = LakeTarget(
        spark, new_run_folder(spark, "upload-table"), fields.target_types(load)
    )
    output_dir = new_run_folder(spark, "load")
    return csv_load.load_files(_drive(spark, data_dir), ROOT, target, output_dir, load)


def text_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload files as text with day-first dates and return each record's outcome."""
    return _load_files(spark, data_dir, fields.TEXT_LOAD)


def typed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload files with timestamp and numeric types and return each record's outcome."""
    return _load_files(spark, data_dir, fields.TYPED_LOAD)


def upload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload records with every field as a string, converting null tokens to null."""
    text_columns = [field(f.header).alias(f.name) for f in fields.TYPED_LOAD]
    return drop_overlong_records(_drive(spark, data_dir).csv_records(ROOT)).select(
        "file_id", "row_no", *text_columns
    )


def upload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload files as one table with inferred types, keeping the taxpayer ID a string."""
    files = _drive(spark, data_dir).all_files()
    headers = [f.header for f in fields.TYPED_LOAD]
    return read_typed_records(files, headers, pinned_to_text=[fields.TAXPAYER_HEADER])


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sales and upload file."""
    text_headers = [fields.TAXPAYER_HEADER]
    return union_with_type_coercion(
        {
            table: infer_column_types(
                _drive(spark, data_dir, table).all_files(), text_headers
            )
            for table in ("sales_files", "load_files")
        }
    )


def insert_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the columns a text load sends to its target, in INSERT statement order."""
    parameters = [f.send(col(f.name)).alias(f.name) for f in fields.TEXT_LOAD]
    return fields.without_null_tokens(_read_load_rows(spark, data_dir)).select(
        parameters
    )


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each upload row to a batch."""
    batches = assign_batches(
        _read_load_rows(spark, data_dir), upload="file_name", order="row_id"
    )
    return batches.select("row_id", "file_name", "batch_no", "batch_size")


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each batch once, without retries, and return its insert result."""
    return _create_target_table(spark).insert(_read_batches(spark, data_dir))


def db_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch outcomes when a simulated outage fails every fifth batch's first attempt."""
    table = _create_target_table(spark)
    simulator = OutageSimulator(table, drops=col("batch_no") % 5 == 1)
    output_dir = new_run_folder(spark, "batch-fates")
    outcomes = recovery.publish_batch_outcomes(
        _read_batches(spark, data_dir), table, output_dir, through=simulator
    )
    return outcomes.drop("first_error", "error")


def dead_letter_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of batches that failed twice, read back from the dead-letter CSV."""
    output_dir = new_run_folder(spark, "dead-letters")
    return recovery.publish_dead_letters(
        _read_batches(spark, data_dir), _create_target_table(spark), output_dir
    )


def dead_letter_bisect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect failed batches and return each row's outcome and number of splits."""
    output_dir = new_run_folder(spark, "dead-letters")
    return recovery.bisect_failed_batches(
        _read_batches(spark, data_dir), _create_target_table(spark), output_dir
    )


def load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's rows after interrupting a load halfway and resuming it."""
    table_dir = new_run_folder(spark, "upload-table")
    return recovery.simulate_restart(_read_batches(spark, data_dir), table_dir).drop(
        "batch_no"
    )


def load_upsert_by_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rows in two increments, with files split across both, and return the taxpayers."""
    rows = _read_load_rows(spark, data_dir)
    base_dir = new_run_folder(spark, "taxpayers")
    in_first_increment = F.hash("row_id") < 0
    taxpayers.upsert_taxpayers(rows.where(in_first_increment), base_dir)
    return taxpayers.upsert_taxpayers(rows.where(~in_first_increment), base_dir)


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload row's parsed date, or its text if parsing fails."""
    return quality.parse_upload_dates(_read_load_rows(spark, data_dir))


def coerced_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload row's timestamp as a typed load does: month-first, null if invalid."""
    parsed_at = parse_timestamp(col("coluna_1")).alias("parsed_at")
    return _read_load_rows(spark, data_dir).select("row_id", parsed_at)


def timestamp_format_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload row's timestamp using the format inferred for its file."""
    dates = _read_load_rows(spark, data_dir).select("row_id", "file_name", "coluna_1")
    return layouts.infer_timestamps(dates, "coluna_1", "file_name")


def stamp_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse external timestamps, including month names and time zones, using each file's format."""
    timestamps = read_table(spark, data_dir, "stamp_rows")
    return layouts.infer_timestamps(timestamps, "coluna_1", "file_name")


def load_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and overlong values and duplicate records in each upload."""
    return quality.summarize_file_quality(_read_load_rows(spark, data_dir))


def date_order_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each upload's slash-separated dates are day-first or month-first."""
    return quality.infer_slash_date_order(_read_load_rows(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's columns to help size target columns and identify candidate keys."""
    return quality.profile_columns(_read_load_rows(spark, data_dir))
