"""Write one file per row with a custom file name, which Spark's writers don't support."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    forall,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from estiva import filesystem
from estiva.functions.columns import concat_parts
from estiva.operators.frames import spread

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255

# Characters in sanitized paths that Spark escapes in partition names. % must come first.
_PARTITION_ESCAPE_CHARS = "%#'/=[]^{"


def portable_name(name: Column) -> Column:
    """Replace characters that are invalid in file names or allow path traversal with ``_``."""
    return regexp_replace(name, r'[/\\:*?"<>|\p{Cntrl}]|\A\.(?=\.?\z)', "_")


def sanitize_path(path: Column) -> Column:
    """Sanitize each segment of a relative path and drop empty segments."""
    parts = array_remove(split(path, "/"), "")
    return array_join(transform(parts, portable_name), "/")


def resolve_output_path(spark: SparkSession, folder: str, name: Column) -> Column:
    """Return the relative path ``write_named_files`` uses for a name, or null if it is too long.

    On file systems that only Spark's writer can access, this is a partition folder with one file.
    """
    if not filesystem.opens_in_python(spark, folder):
        for character in _PARTITION_ESCAPE_CHARS:
            name = replace(name, lit(character), lit(f"%{ord(character):X}"))
        name = concat_parts("name=", name)
    is_valid_length = forall(
        split(name, "/"), lambda part: octet_length(part) <= MAX_NAME_BYTES
    )
    return when(is_valid_length, name)


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each ``(name, text)`` row as a UTF-8 file in a new ``folder``, from the executors.

    Names must be unique, sanitized paths, and lines must end with CRLF. A retried task rewrites
    the same files.
    """
    if not filesystem.opens_in_python(files.sparkSession, folder):
        trimmed = files.select("name", regexp_replace("text", r"\r\n\z", ""))
        trimmed.write.partitionBy("name").text(folder, lineSep="\r\n")
        return
    uri = filesystem.to_qualified_uri(files.sparkSession, folder)
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    write = partial(_write_partition, uri)
    contents = spread(files.select("name", col("text").cast("binary")), "name")
    contents.mapInArrow(write, "name string").write.format("noop").mode("append").save()


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        names = batch["name"].to_pylist()
        for subfolder in set(map(posixpath.dirname, names)) - {""}:
            fs.create_dir(f"{folder}/{subfolder}")
        for name, text in zip(names, batch["text"]):
            with fs.open_output_stream(f"{folder}/{name}", compression=None) as file:
                file.write(text.as_buffer())
        yield batch.select(["name"])
