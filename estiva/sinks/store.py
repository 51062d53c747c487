"""Versioned output folders with atomic multi-table commits.

Each run writes plain Parquet tables to a new version folder and then creates an empty commit
marker. Readers see only committed versions. Nothing is renamed, overwritten or deleted, so this
works on both HDFS and object stores, and an interrupted run leaves the previous tables current::

    output/00000001-replace-7f3a9c21/report/part-*.parquet
    output/_committed/00000001-replace-7f3a9c21

Later markers are grouped into pages, subfolders of ``_committed`` that are listed lazily, so a
stream's millionth commit costs about as much as its thousandth. Only one job may write to a folder
at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estiva import filesystem
from estiva.session import run_concurrently, create_local_dataframe

REPLACE = "replace"
APPEND = "append"

MARKERS_PER_PAGE = 1_000

# Pages sort after the initial top-level markers, whose names start with digits.
_PAGE_PREFIX = "page-"


class Version:
    """The tables written by a single run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self._folder}/{name}"

    def write(self, **tables: DataFrame) -> None:
        """Write the tables concurrently, each under its own name."""
        run_concurrently(
            self._spark,
            lambda name: tables[name].write.parquet(self.path(name)),
            tables,
        )
        self._schemas.update({name: table.schema for name, table in tables.items()})

    def read(self, name: str) -> DataFrame:
        """Read a table written to this version."""
        return self._spark.read.schema(self._schemas[name]).parquet(self.path(name))


class Store:
    """An output folder whose content is the latest replace version plus all later appends."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._markers = f"{self._folder}/_committed"

    @contextmanager
    def new_version(self, mode: str = REPLACE, label: str = "") -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error."""
        version_no = int(next(self._newest_first(), "0").partition("-")[0]) + 1
        parts = [f"{version_no:08d}", mode, uuid.uuid4().hex[:8], _escape_name(label)]
        name = "-".join(filter(None, parts))
        yield Version(self._spark, f"{self._folder}/{name}")
        page = version_no // MARKERS_PER_PAGE
        marker = f"{_PAGE_PREFIX}{page:08d}/{name}" if page else name
        filesystem.create_empty_file(self._spark, f"{self._markers}/{marker}")

    def replace(self, label: str = "", /, **tables: DataFrame) -> Version:
        """Replace the store's entire content with these tables."""
        with self.new_version(REPLACE, label) as version:
            version.write(**tables)
        return version

    def append(self, label: str = "", /, **tables: DataFrame) -> Version:
        """Append each DataFrame to the table of the same name."""
        with self.new_version(APPEND, label) as version:
            version.write(**tables)
        return version

    def read(
        self, name: str, schema: StructType | str | None = None, since: str = ""
    ) -> DataFrame:
        """Read the table's current rows. If a schema is given, a missing table reads as empty."""
        paths = self.paths(name, since)
        if paths:
            reader = (
                self._spark.read if schema is None else self._spark.read.schema(schema)
            )
            return reader.parquet(*paths)
        if schema is None:
            raise FileNotFoundError(
                f"no table {name!r} has been committed in {self._folder}"
            )
        return create_local_dataframe(self._spark, [], schema)

    def paths(self, name: str, since: str = "") -> list[str]:
        """Return the folders that hold the current content of the output called ``name``."""
        candidates = [f"{folder}/{name}" for folder in self.current_versions(since)]
        return [path for path in candidates if filesystem.exists(self._spark, path)]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._newest_first())

    def has_label(self, label: str) -> bool:
        """Return whether any committed version has this label. Used to skip replayed steps."""
        return any(_has_label(name, label) for name in self._newest_first())

    def ends_with(self, label: str) -> bool:
        """Return whether the latest version, the only one a stream can replay, has this label."""
        return _has_label(next(self._newest_first(), ""), label)

    def current_versions(self, since: str = "") -> list[str]:
        """Return the version folders that make up the current content, oldest first.

        If ``since`` is given, start from the latest version with that label, if there is one.
        """
        folders = []
        for name in self._newest_first():
            folders.append(f"{self._folder}/{name}")
            if not _is_append_version(name) or _has_label(name, since):
                break
        return folders[::-1]

    def superseded_versions(self) -> list[str]:
        """Return the version folders no new reader needs. They and their markers can be deleted."""
        up_to_last_replace = sorted(dropwhile(_is_append_version, self._newest_first()))
        return [f"{self._folder}/{name}" for name in up_to_last_replace[:-1]]

    def _newest_first(self) -> Iterator[str]:
        for name in reversed(filesystem.child_names(self._spark, self._markers)):
            if name.startswith(_PAGE_PREFIX):
                yield from reversed(
                    filesystem.child_names(self._spark, f"{self._markers}/{name}")
                )
            else:
                yield name


def publish(
    output: str, name: str, table: DataFrame, **side_tables: DataFrame
) -> DataFrame:
    """Replace the content of ``output`` with a table and its side tables; read the table back."""
    return (
        Store(table.sparkSession, output)
        .replace(**{name: table}, **side_tables)
        .read(name)
    )


def subfolder(folder: str, name: str) -> str:
    """Return a distinct, escaped path under ``folder`` for an arbitrary name from the data."""
    return f"{folder}/{_escape_name(name) or '~'}"


def _is_append_version(version: str) -> bool:
    return version.split("-")[1] == APPEND


def _has_label(version: str, label: str) -> bool:
    return version.split("-", 3)[3:] == [_escape_name(label)]


def _escape_name(name: str) -> str:
    return re.sub(r"\A_|[^\w-]", lambda match: f"~{ord(match[0]):x}~", name)
