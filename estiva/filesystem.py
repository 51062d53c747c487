"""Filesystem operations missing from the DataFrame API, using the session's Hadoop config."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file. Raise ``FileNotFoundError`` if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"there is no file or folder at {location}")
    return fs.getFileStatus(path).isFile()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of two per entry.
    children = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = _get_jvm_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(children)
    return sorted(
        child.rpartition("/")[2]
        for child in listing.mkString("\0").split("\0")
        if child
    )


def list_files(
    spark: SparkSession, location: str, recursive: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield each file's path, size and modification time in milliseconds."""
    fs, path = _get_fs_and_path(spark, location)
    statuses = fs.listFiles(path, recursive)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories. Fail if the file already exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def delete_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on those this application created and named."""
    fs, path = _get_fs_and_path(spark, own_folder)
    fs.delete(path, True)


def delete_dir_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a directory this application just created for deletion on exit."""
    fs, path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(path)


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute, percent-encoded URI, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def opens_in_python(spark: SparkSession, location: str) -> bool:
    """Return whether PyArrow, and therefore a Python task, can open the location's filesystem."""
    try:
        FileSystem.from_uri(to_qualified_uri(spark, location))
    except (pa.ArrowException, OSError):
        return False
    return True


def jvm_uses_ascii_locale(spark: SparkSession) -> bool:
    """Return whether the JVM uses an ASCII locale, which hides non-ASCII local filenames."""
    return spark._jvm.System.getProperty("sun.jnu.encoding") == "ANSI_X3.4-1968"


def validate_filename_encoding(
    spark: SparkSession, folder: str, recursive: bool = False
) -> None:
    """Raise if a local directory has non-ASCII names that the JVM's locale would silently hide."""
    fs, path = _get_fs_and_path(spark, folder)
    is_local = fs.getUri().getScheme() == "file"
    if is_local and jvm_uses_ascii_locale(spark):
        if _has_non_ascii_names(fs.makeQualified(path).toUri().getPath(), recursive):
            raise OSError(
                f"start Spark with LC_ALL=C.UTF-8 to read the names in {folder}"
            )


def _has_non_ascii_names(folder: str, recursive: bool) -> bool:
    with os.scandir(folder) as entries:
        return any(
            not entry.name.isascii()
            or (recursive and entry.is_dir() and _has_non_ascii_names(entry, True))
            for entry in entries
        )


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
