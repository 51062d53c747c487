"""Read files as DataFrame rows.

A *file table* has the columns ``file_id``, ``file_name``, ``modified_at`` and ``content``. On a
file system the ID is the path. A *location* is a folder, a single file, or a list of either.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from estiva import filesystem
from estiva.operators.frames import union_all
from estiva.sources.overlooked import read_skipped_files
from estiva.sources.tables import MICRO_BATCH_BYTES, build_stream_reader

Location = str | Sequence[str]

# Files above this size are read in splits instead of being loaded by a single task.
WHOLE_FILE_BYTES = 32 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def as_paths(location: Location) -> list[str]:
    """Normalize a location to a list of folder and file paths."""
    return [location] if isinstance(location, str) else list(location)


def glob_literal(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def scan_files(
    spark: SparkSession,
    location: Location,
    name_pattern: str = "*",
    recursive: bool = False,
) -> DataFrame:
    """Return the file table, with ``size``, for the files visible to Spark's built-in scan.

    Files in a folder are opened only if their name matches the glob. Explicit file paths bypass it.
    """
    reader = spark.read.format("binaryFile")
    return _scan(spark, reader, location, name_pattern, recursive, *_file_columns())


def unscanned_files(
    spark: SparkSession,
    location: Location,
    name_pattern: str = "*",
    recursive: bool = False,
) -> DataFrame:
    """Return the file table for files Spark skips: empty or with a ``_`` or ``.`` name prefix."""
    skipped_files = read_skipped_files(
        spark, *_split_folders_and_files(spark, location), name_pattern, recursive
    )
    return skipped_files.select(
        *_file_id_columns(col("path")), "modified_at", "size", "content"
    )


def read_files(
    spark: SparkSession, location: Location, recursive: bool = False
) -> DataFrame:
    """Return the file table for all files, with each ``subfolder`` relative to the location."""
    folders, _ = _split_folders_and_files(spark, location)
    parent = _parent_path(col("file_id"))
    subfolder_exprs = [
        when(parent.startswith(f"{folder}/"), substr(parent, lit(len(folder) + 2)))
        for folder in folders
    ]
    file_tables = [
        read(spark, location, "*", recursive) for read in (scan_files, unscanned_files)
    ]
    return union_all(file_tables).withColumn(
        "subfolder", coalesce(*subfolder_exprs, lit(""))
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    name_pattern: str = "*",
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream a folder as a file table, emitting each file once on arrival.

    A file is treated as in progress while its name starts with ``_`` or ``.``. Files larger than
    ``WHOLE_FILE_BYTES`` have a null ``content`` and are left for ``csv.with_large_files`` to read.
    """
    filesystem.validate_filename_encoding(spark, folder)
    reader = (
        build_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = (
        reader.load(folder, **_listing_options(name_pattern))
        .select(*_file_id_columns(_decoded_file_path()), *_file_columns())
        .where(
            _parent_path(col("file_id")) == filesystem.to_absolute_path(spark, folder)
        )
    )
    is_small = col("size") <= WHOLE_FILE_BYTES
    return union_all([files.where(is_small), files.where(~is_small).drop("content")])


def read_lines(
    spark: SparkSession, location: Location, name_pattern: str, larger_than: int
) -> DataFrame:
    """Read the lines of files above ``larger_than`` bytes, splitting each file across tasks.

    Lines within a split are contiguous and ordered; ``split_start`` is the split's byte offset.
    Lines are binary and retain any carriage return that precedes the line feed.
    """
    columns = [
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("line"),
    ]
    reader = spark.read.format("text").option("lineSep", "\n")
    lines = _scan(spark, reader, location, name_pattern, False, *columns)
    return lines.where(col("size") > larger_than).drop("size")


def _scan(
    spark: SparkSession,
    reader: DataFrameReader,
    location: Location,
    name_pattern: str,
    recursive: bool,
    *columns: Column,
) -> DataFrame:
    def load(paths: list[str], pattern: str) -> DataFrame:
        scan = reader.load(list(map(glob_literal, paths)), **_listing_options(pattern))
        return scan.select(*_file_id_columns(_decoded_file_path()), *columns)

    folders, files = _split_folders_and_files(spark, location)
    for folder in folders:
        filesystem.validate_filename_encoding(spark, folder, recursive)
    folder_scan = load(folders, name_pattern)
    if not recursive:
        folder_scan = folder_scan.where(_parent_path(col("file_id")).isin(folders))
    if not files:
        return folder_scan
    return folder_scan.where(~col("file_id").isin(files)).union(load(files, "*"))


def _split_folders_and_files(
    spark: SparkSession, location: Location
) -> tuple[list[str], list[str]]:
    paths = {filesystem.to_absolute_path(spark, path) for path in as_paths(location)}
    files = {path for path in paths if filesystem.is_file(spark, path)}
    return sorted(paths - files), sorted(files)


def _listing_options(name_pattern: str) -> dict[str, str]:
    # Recursive lookup disables partition discovery, so a subfolder named "a=b" isn't a partition.
    return {"pathGlobFilter": name_pattern, "recursiveFileLookup": "true"}


def _file_columns() -> list[Column]:
    aliases = {
        "modificationTime": "modified_at",
        "length": "size",
        "content": "content",
    }
    return [col(name).alias(new_name) for name, new_name in aliases.items()]


def _decoded_file_path() -> Column:
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    # Listings and streams format hostless URIs differently; normalize them to keep the ID stable.
    return replace(decoded, lit(":///"), lit(":/"))


def _file_id_columns(path: Column) -> list[Column]:
    return [path.alias("file_id"), substring_index(path, "/", -1).alias("file_name")]


def _parent_path(path: Column) -> Column:
    return regexp_replace(path, r"/[^/]*\z", "")
