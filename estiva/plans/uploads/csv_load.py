"""Load CSV files into a target in atomic batches, with one retry and dead-letter output.

Every record is written to exactly one of the target, the ``dead_letters`` CSV files or the
``overlong`` table. The target identifies a batch by its file, batch number and content hash, so
loads are idempotent: a rerun inserts only missing, corrected or new batches.

Batched records are materialized once, clustered by batch, and not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    ltrim,
    md5,
    size,
    struct,
    transform,
    when,
)

from estiva.functions.columns import concat_parts, collect_ordered_list
from estiva.functions.csv_syntax import join_fields
from estiva.operators.batches import DEFAULT_BATCH_SIZE, assign_batches
from estiva.operators.loading import DEAD_LETTER, LOADED, load_with_retry
from estiva.plans.uploads.fields import TEXT_LOAD, LoadField
from estiva.session import clustered, run_concurrently
from estiva.sinks.named_files import (
    portable_name,
    resolve_output_path,
    write_named_files,
)
from estiva.sinks.store import Store, Version
from estiva.sinks.targets import Target
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.records import Fields, is_overlong, overlong

# Approximate number of an upload's records covered by each dead-letter file.
RECORDS_PER_FILE = 20_000

_ABOUT_FAILURE = ["file_name", "row_no", "batch_no", "error"]


def load_files(
    drive: Drive,
    location: Location,
    target: Target,
    output: str,
    fields: Sequence[LoadField] = TEXT_LOAD,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Entry point: load one or more CSV files or a folder, writing rejected records to ``output``.

    Every field is read as a string and converted as specified by ``fields``. Returns every batched
    record with its typed values, ``batch_no`` and ``outcome``.
    """
    header_fields = get_header_fields(fields)
    records = drive.csv_records(location, wanted=header_fields)
    check_batch_size_unchanged(records.sparkSession, output, batch_size)
    with Store(records.sparkSession, output).new_version() as version:
        load_results = load_records(records, target, version, fields, batch_size)
    typed_columns = [f.read(col(f.name)).alias(f.name) for f in fields]
    return load_results.select(
        "file_name", "row_no", "batch_no", *typed_columns, "outcome"
    )


def get_header_fields(fields: Sequence[LoadField]) -> Fields:
    """Return the header fields that a reader must locate for ``load_records``."""
    return Fields(*[f.header for f in fields], by_block=True)


def check_batch_size_unchanged(
    spark: SparkSession, output: str, batch_size: int
) -> None:
    """Refuse to go on with a load under another batch size, whose numbers would mean other rows."""
    settings = Store(spark, f"{output}/settings")
    label = f"batches_of_{batch_size}"
    if not settings.exists():
        settings.append(label)
    elif not settings.has_label(label):
        raise ValueError(
            f"the load in {output} began with another batch size than {batch_size}"
        )


def load_records(
    records: DataFrame,
    target: Target,
    version: Version,
    fields: Sequence[LoadField],
    batch_size: int,
) -> DataFrame:
    """Load records into ``target``, writing dead letters and overlong records to ``version``.

    Returns the batched records with the raw string values of ``fields`` and their ``outcome``.
    """
    header_fields = get_header_fields(fields)
    is_batched = isnotnull("batch_no")
    numbered_records = assign_batches(
        records, "file_id", "row_no", batch_size, only=~is_overlong(), block="block_no"
    )
    pruned_records = numbered_records.drop("block_no").withColumns(
        {
            "header": when(~is_batched | (col("batch_offset") == 0), col("header")),
            "batch_id": coalesce("batch_id", concat_ws("@", "file_id", "row_no")),
        }
    )
    clustered_records = clustered(pruned_records, "batch_id")
    batches = clustered_records.where(is_batched).withColumns(
        {f.name: header_fields[f.header] for f in fields}
    )

    def load_batches() -> DataFrame:
        insert_rows = batches.withColumns(
            {f.name: f.send(col(f.name)) for f in fields if f.ddl_type}
        )
        failures = load_with_retry(insert_rows, target).dead_letters()
        if failures.first() is not None:
            _write_dead_letters(
                batches.join(failures, "batch_id"), version.path("dead_letters")
            )
        return failures

    steps = [
        load_batches,
        lambda: version.write(overlong=overlong(clustered_records.where(~is_batched))),
    ]
    failures, _ = run_concurrently(records.sparkSession, lambda step: step(), steps)
    outcome = when(isnull("error"), LOADED).otherwise(DEAD_LETTER)
    return batches.join(failures, "batch_id", "left").withColumn("outcome", outcome)


def _write_dead_letters(failed_records: DataFrame, folder: str) -> None:
    """Write each upload's failed records with their original values and header, for correction.

    Four metadata columns record each row's source and failure reason.
    """

    def format_csv_line(cells: Column, extra_cells: Column) -> Column:
        padding = array_repeat(lit(""), size("header") - size(cells))
        return concat_parts(join_fields(concat(cells, padding, extra_cells)), "\r\n")

    failure_metadata = array(
        *[col(name).cast("string") for name in _ABOUT_FAILURE]
    ).alias("about")
    part_no = floor(col("batch_no") * col("batch_size") / RECORDS_PER_FILE)
    hashed_name = concat_parts(md5(concat_ws("#", "file_id", part_no)), ".csv")
    readable_name = concat_parts(
        portable_name(ltrim("file_name", lit("_."))), "-", hashed_name
    )
    is_valid_path = resolve_output_path(
        failed_records.sparkSession, folder, readable_name
    ).isNotNull()
    files = failed_records.groupBy(
        when(is_valid_path, readable_name).otherwise(hashed_name).alias("name")
    ).agg(
        first("header", ignorenulls=True).alias("header"),
        collect_ordered_list(struct("fields", failure_metadata), "row_no").alias(
            "records"
        ),
    )
    text = concat(
        format_csv_line(col("header"), lit([f"_{name}" for name in _ABOUT_FAILURE])),
        array_join(
            transform("records", lambda r: format_csv_line(r["fields"], r["about"])), ""
        ),
    )
    write_named_files(files.withColumn("text", text), folder)
