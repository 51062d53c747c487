"""Read CSV files, each with its own header, into a single DataFrame of numbered records.

The result has ``file_id``, ``file_name``, ``row_no`` (1-based, excluding the header), ``header``
and ``fields``. Use ``estiva.sources.records`` to select fields by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    size,
    transform,
    when,
)

from estiva.functions import csv_syntax
from estiva.functions.columns import evaluate_once
from estiva.functions.encodings import LATIN_1, UTF_8, decoded
from estiva.operators.frames import spread
from estiva.session import checkpoint_with_partitioning
from estiva.sources.csv_splits import parse_csv_lines
from estiva.sources.files import (
    WHOLE_FILE_BYTES,
    Location,
    read_lines,
    scan_files,
    unscanned_files,
)
from estiva.sources.records import Fields

SINGLE_BLOCK_BYTES = 2**16
RECORDS_PER_BLOCK = 2_000


def read_csv_files(
    spark: SparkSession,
    location: Location,
    name_pattern: str = "*",
    encoding: str = UTF_8,
    wanted: Fields | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    lines_per_block: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Return ``csv_rows`` for explicit file paths and for glob matches directly inside a folder.

    Files larger than ``whole_file_bytes`` are read in splits, even if they have quoted line breaks.
    Those whose name starts with ``_`` or ``.`` are read by one task, since Spark can't split them.
    """
    files = scan_files(spark, location, name_pattern)
    is_small = col("size") <= whole_file_bytes
    whole_files = files.where(is_small).unionByName(
        unscanned_files(spark, location, name_pattern)
    )
    rows = csv_rows(whole_files, encoding=encoding, wanted=wanted)
    if files.where(~is_small).isEmpty():
        return rows
    lines = read_lines(spark, location, name_pattern, larger_than=whole_file_bytes)
    return rows.unionByName(
        _parse_large_files(lines, lines_per_block, encoding, wanted)
    )


def with_large_files(
    rows: DataFrame, encoding: str, wanted: Fields | None
) -> DataFrame:
    """Add the records of files streamed without content to a micro-batch of ``csv_rows``.

    Each of these files is large, so the micro-batch size limits how many IDs are collected.
    """
    unread_files = (
        rows.where(isnull("fields") & (size("header") == 0)).select("file_id").collect()
    )
    if not unread_files:
        return rows
    lines = read_lines(
        rows.sparkSession, [file.file_id for file in unread_files], "*", larger_than=0
    )
    large_file_rows = _parse_large_files(lines, RECORDS_PER_BLOCK, encoding, wanted)
    return rows.unionByName(large_file_rows.where(col("row_no") > 0))


def csv_records(
    files: DataFrame,
    keep: Sequence[str] = (),
    encoding: str = UTF_8,
    wanted: Fields | None = None,
) -> DataFrame:
    """Parse a file table into data records, passing through the file columns listed in ``keep``."""
    return csv_rows(files, keep, encoding, wanted).where(col("row_no") > 0)


def csv_rows(
    files: DataFrame,
    keep: Sequence[str] = (),
    encoding: str = UTF_8,
    wanted: Fields | None = None,
) -> DataFrame:
    """Return ``csv_records`` plus a row 0 per file, so that files without records are included.

    Row 0 holds the header, or nulls if the file is empty. Large files are split into blocks of
    records and repartitioned across the cluster to avoid straggler tasks.

    If ``wanted.by_block`` is set, rows keep their ``block_no`` (``row_no div RECORDS_PER_BLOCK``),
    so joins and windows on ``file_id`` and ``block_no`` don't shuffle the records. In batch mode the
    text blocks are then checkpointed eagerly, so the files are read and repartitioned only once.
    """
    file_columns = ["file_id", "file_name", *keep]
    text = col("text")
    by_block = bool(wanted and wanted.by_block)
    is_single_block = octet_length(text) <= SINGLE_BLOCK_BYTES
    if by_block:
        is_single_block &= regexp_count(text, lit("\n")) < RECORDS_PER_BLOCK
    blocks = when(is_single_block, array(text)).otherwise(
        csv_syntax.split_blocks(text, RECORDS_PER_BLOCK)
    )
    # Split inside the generator so downstream filters don't re-evaluate the split for every record.
    rows = transform(csv_syntax.split_records(col("block")), csv_syntax.split_fields)
    row_no = col("block_no").cast("bigint") * RECORDS_PER_BLOCK + col("index")
    decoded_text = coalesce("decoded", decoded(col("content").cast("binary"), LATIN_1))
    header = evaluate_once(csv_syntax.first_record(text), csv_syntax.split_fields)
    partitioned_blocks = (
        files.withColumn("decoded", decoded(col("content"), encoding))
        .withColumn("text", csv_syntax.strip_byte_order_mark(decoded_text))
        .withColumn("header", when(isnull("decoded"), array()).otherwise(header))
        .select(
            *file_columns, "header", posexplode_outer(blocks).alias("block_no", "block")
        )
        .transform(spread, "file_id", "block_no", always=by_block)
    )
    if by_block and not partitioned_blocks.isStreaming:
        partitioned_blocks = checkpoint_with_partitioning(partitioned_blocks)
    with_positions = wanted.locate(partitioned_blocks) if wanted else partitioned_blocks
    return with_positions.select(
        "*", posexplode_outer(rows).alias("index", "fields")
    ).select(
        *file_columns,
        coalesce(row_no, lit(0)).alias("row_no"),
        "header",
        "fields",
        *with_positions.drop(*partitioned_blocks.columns).columns,
        *(["block_no"] if by_block else []),
    )


def _parse_large_files(
    lines: DataFrame, lines_per_block: int, encoding: str, wanted: Fields | None
) -> DataFrame:
    """Parse files that were read in splits, matching the schema and partitioning of ``csv_rows``."""
    rows = parse_csv_lines(lines, lines_per_block, encoding, wanted)
    if wanted and wanted.by_block:
        with_block_no = rows.withColumn(
            "block_no", (col("row_no") / RECORDS_PER_BLOCK).cast("int")
        )
        return spread(with_block_no, "file_id", "block_no", always=True)
    return rows
