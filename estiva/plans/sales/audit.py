"""Data quality checks for the sales folder: skipped files, malformed records, duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    exists,
    isnotnull,
    min_by,
    sha2,
    size,
    struct,
    substring,
    to_json,
    when,
)

from estiva.functions.values import as_whole_number, is_number
from estiva.operators.joins import salted_join
from estiva.plans.sales import lines
from estiva.plans.sales.folder import SALES_FOLDER, is_sales_file
from estiva.session import checkpoint
from estiva.sources.csv import csv_records, csv_rows
from estiva.sources.records import field, is_overlong, drop_overlong_records

REQUIRED_HEADERS = [
    lines.PRODUCT_HEADER,
    lines.STORE_HEADER,
    lines.QUANTITY_HEADER,
    lines.PRICE_HEADER,
]
CONTENT_HEADERS = [lines.DATE_HEADER, *REQUIRED_HEADERS]

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's missing columns, malformed record counts and whether reports include it.

    ``files`` is a file table with a ``folder`` column.
    """
    quantity = field(lines.QUANTITY_HEADER)
    price = field(lines.PRICE_HEADER)
    has_bad_number = (
        quantity.isNotNull() & as_whole_number(quantity).isNull()
    ) | ~is_number(price)
    is_record = col("row_no") > 0
    missing_columns = [
        when(count_if(~is_record & array_contains("header", name)) == 0, name)
        for name in REQUIRED_HEADERS
    ]
    is_included = (col("folder") == SALES_FOLDER) & is_sales_file()
    return (
        csv_rows(files.withColumn("picked", is_included), keep=["picked"])
        .groupBy("file_id", "picked")
        .agg(
            array_compact(array(*missing_columns)).alias("missing_columns"),
            count_if(is_record).alias("n_records"),
            count_if(size("fields") < size("header")).alias("n_short"),
            count_if(is_overlong()).alias("n_overlong"),
            count_if(is_record & ~is_overlong() & has_bad_number).alias(
                "n_bad_numbers"
            ),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of records as an earlier file.

    Record order, column order, extra columns and quoting are ignored. A file's fingerprint is
    the sum of its records' SHA-256 digests (truncated to 180 bits). Summing avoids sorting or
    collecting a file in one partition, and grouping by fingerprint avoids pairwise comparisons.
    """
    content = array(*[field(name) for name in CONTENT_HEADERS])
    digests = (
        drop_overlong_records(csv_records(files, keep=["modified_at"]))
        .where(exists(content, isnotnull))
        .withColumn("digest", sha2(to_json(content), 256))
    )
    word_sums = [
        F.sum(_word(col("digest"), index)) for index in range(_FINGERPRINT_WORDS)
    ]
    fingerprints = checkpoint(
        digests.groupBy("file_id", "modified_at").agg(
            concat_ws(" ", *word_sums).alias("fingerprint"),
            count("*").alias("n_records"),
        )
    )
    dedup_keys = ["fingerprint", "n_records"]
    originals = fingerprints.groupBy(*dedup_keys).agg(
        min_by("file_id", struct("modified_at", "file_id")).alias("original_id")
    )
    return (
        salted_join(fingerprints, originals, dedup_keys)
        .where(col("file_id") != col("original_id"))
        .select("file_id", "original_id", "n_records")
    )


def _word(hex_digest: Column, index: int) -> Column:
    digits = substring(
        hex_digest, index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD
    )
    return conv(digits, 16, 10).cast("bigint").cast("decimal(28,0)")
