"""Failure recovery for upload loads: outages, interruptions and rejected batches.

These jobs take rows that are already split into fields, ordered within each ``file_name`` by
``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from estiva.operators.batches import DEFAULT_BATCH_SIZE, assign_batches
from estiva.operators.loading import REJECTED, load_with_bisection, load_with_retry
from estiva.plans.uploads import fields
from estiva.session import materialize
from estiva.sinks.csv import read_written_csv, write_csv
from estiva.sinks.store import Store, publish
from estiva.sinks.targets import LakeTarget, Target

BATCH_KEY = ["file_name", "batch_no"]

# The target stores lineage columns for each row so that loads can be audited against it.
TARGET_TYPES = {
    "row_id": "BIGINT",
    "file_name": "VARCHAR(MAX)",
    "batch_no": "BIGINT",
    **fields.target_types(fields.TEXT_LOAD),
}


def upload_table(spark: SparkSession, table_dir: str) -> LakeTarget:
    """Return the target lake table for upload rows, stored in ``table_dir``."""
    return LakeTarget(spark, table_dir, TARGET_TYPES)


def prepare_batches(rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Batch, clean and materialize the rows so that every attempt reads the same batches."""
    batches = fields.without_null_tokens(
        assign_batches(rows, "file_name", "row_id", batch_size)
    )
    return materialize(
        batches.withColumn("coluna_1", fields.date_or_text(col("coluna_1")))
    )


def publish_batch_outcomes(
    batches: DataFrame,
    table: LakeTarget,
    output_dir: str,
    through: Target | None = None,
) -> DataFrame:
    """Load with one retry and publish each batch's outcome and error messages to ``outcomes``.

    ``n_in_target`` is counted from the table after the load. If ``through`` is given, inserts are
    routed through that target instead of going directly to ``table``.
    """
    load_results = load_with_retry(batches, through or table).fates()
    batch_counts = batches.groupBy("batch_id", *BATCH_KEY).agg(
        count("*").cast("int").alias("n_rows"),
        count(table.refusal_reason(batches)).cast("int").alias("n_refused"),
    )
    outcomes = (
        batch_counts.join(load_results, "batch_id")
        .join(table.read().groupBy(*BATCH_KEY).count(), BATCH_KEY, "left")
        .select(
            *BATCH_KEY,
            "n_rows",
            "n_refused",
            "attempts",
            "outcome",
            coalesce("count", lit(0)).cast("int").alias("n_in_target"),
            "first_error",
            "error",
        )
    )
    return publish(output_dir, "outcomes", outcomes)


def publish_dead_letters(
    batches: DataFrame, table: LakeTarget, output_dir: str
) -> DataFrame:
    """Load with one retry, write all rows of batches that failed twice to CSV, and read them back.

    ``reason`` distinguishes rejected rows from valid rows in the same batch.
    """
    failures = load_with_retry(batches, table).dead_letters()
    reason = coalesce(table.refusal_reason(batches), lit("same_batch")).alias("reason")
    return _publish_csv(batches.join(failures, "batch_id", "semi"), reason, output_dir)


def bisect_failed_batches(
    batches: DataFrame, target: Target, output_dir: str
) -> DataFrame:
    """Load, bisect failed batches to recover valid rows, and write only the rejected rows to CSV.

    Returns the ``outcome`` and ``n_splits`` of every row in a failed batch.
    """
    row_outcomes = load_with_bisection(batches, target)
    _publish_csv(
        row_outcomes.where(col("outcome") == REJECTED), col("error"), output_dir
    )
    return row_outcomes.select("row_id", "outcome", "n_splits")


def simulate_restart(batches: DataFrame, table_dir: str) -> DataFrame:
    """Interrupt a load halfway, resume it, rerun it to check idempotency, and return the table.

    The runs share no state except the table directory. A restart is a regular full load: the
    commit log in that directory lets it skip batches that are already committed.
    """

    def run_load(input_batches: DataFrame) -> LakeTarget:
        table = upload_table(batches.sparkSession, table_dir)
        table.insert(input_batches)
        return table

    median_batch_no = batches.agg(percentile_approx("batch_no", 0.5)).first()[0] or 0
    run_load(batches.where(col("batch_no") <= median_batch_no))
    n_committed = run_load(batches).committed_batches().count()
    final_table = run_load(batches)
    if final_table.committed_batches().count() != n_committed:
        raise RuntimeError("running a finished load again inserted batches")
    return final_table.read()


def _publish_csv(rows: DataFrame, reason: Column, output_dir: str) -> DataFrame:
    """Write the rows to ``dead_letters`` and read them back. Empty input writes no file."""
    dead_letters = rows.select("row_id", *BATCH_KEY, *fields.FIELD_NAMES, reason)
    with Store(rows.sparkSession, output_dir).new_version() as version:
        if dead_letters.isEmpty():
            return dead_letters
        write_csv(dead_letters, version.path("dead_letters"))
    return read_written_csv(
        rows.sparkSession, version.path("dead_letters"), dead_letters.schema
    )
