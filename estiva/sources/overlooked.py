"""Read the files that Spark's scans skip: empty files and names that start with ``_`` or ``.``.

User uploads can have such names, so only tool-generated metadata and temporary files are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from estiva import filesystem
from estiva.session import create_local_dataframe, create_paged_dataframe

_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]")
_METADATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|\.DS_Store|\._[^/]*|\.[^/]*\.crc|_temporary/.*)\Z"
)

_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "content": pa.binary(),
    }
)


def read_skipped_files(
    spark: SparkSession,
    folders: Sequence[str],
    files: Sequence[str],
    name_pattern: str,
    recursive: bool,
) -> DataFrame:
    """Return ``(path, modified_at, size, content)`` for files Spark skips in the given paths.

    Files are listed and read on the executors. If a file system is accessible only from the JVM,
    they are read in pages on the driver instead.
    """
    roots = [(folder, name_pattern) for folder in folders] + [
        (file, "*") for file in files
    ]
    schema = from_arrow_schema(_FILE_SCHEMA)
    if not all(filesystem.opens_in_python(spark, root) for root, _ in roots):
        rows = (row for root in roots for row in _read_via_jvm(spark, *root, recursive))
        return create_paged_dataframe(spark, rows, schema, page_size=16)
    scan_specs = [
        (root, filesystem.to_qualified_uri(spark, root), pattern)
        for root, pattern in roots
    ]
    return create_local_dataframe(
        spark, scan_specs, "root string, uri string, pattern string"
    ).mapInArrow(partial(_read_on_executors, recursive), schema)


def _is_skipped_by_spark(root: str, path: str, size: int, name_pattern: str) -> bool:
    name = path.rpartition("/")[2]
    relative_path = path.removeprefix(root) or f"/{name}"
    return (
        (size == 0 or _HIDDEN_PATH_PATTERN.search(relative_path) is not None)
        and not _METADATA_FILE_PATTERN.search(relative_path)
        and fnmatchcase(name, re.sub(r"\\(.)", r"[\1]", name_pattern))
    )


def _read_on_executors(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root, uri, name_pattern in zip(*batch.to_pydict().values()):
            fs, base_path = FileSystem.from_uri(uri)
            entries = [fs.get_file_info(base_path)]
            if not entries[0].is_file:
                entries = fs.get_file_info(FileSelector(base_path, recursive=recursive))
            for entry in entries:
                path = root + entry.path.removeprefix(base_path)
                if entry.is_file and _is_skipped_by_spark(
                    root, path, entry.size, name_pattern
                ):
                    with fs.open_input_file(entry.path) as file:
                        values = [path, entry.mtime, entry.size, file.read()]
                    yield pa.record_batch(
                        [[value] for value in values], schema=_FILE_SCHEMA
                    )


def _read_via_jvm(
    spark: SparkSession, root: str, name_pattern: str, recursive: bool
) -> Iterator[tuple]:
    for path, size, modified_millis in filesystem.list_files(spark, root, recursive):
        if _is_skipped_by_spark(root, path, size, name_pattern):
            modified_at = datetime.fromtimestamp(modified_millis / 1000, timezone.utc)
            yield path, modified_at, size, filesystem.read_bytes(spark, path)
