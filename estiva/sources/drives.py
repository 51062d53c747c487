"""Drives provide a job's input files, backed by either a file system or an archive table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, substr, when

from estiva.functions.encodings import UTF_8
from estiva.sources.csv import csv_rows, read_csv_files
from estiva.sources.files import Location, as_paths, glob_literal, read_files
from estiva.sources.records import Fields

ROOT = ""


class Drive(ABC):
    """Base class for file sources. A location is a folder, a file or a list of either.

    Subfolders are read only when ``recursive`` is set.
    """

    @abstractmethod
    def files(self, location: Location, recursive: bool = False) -> DataFrame:
        """Return the file table (see ``estiva.sources.files``) with each file's ``subfolder``."""

    @abstractmethod
    def csv_rows(
        self, location: Location, name_contains: str = "", wanted: Fields | None = None
    ) -> DataFrame:
        """Return ``csv_rows`` for a location, filtering folder contents by ``name_contains``.

        Explicit file paths are always read. Positions of ``wanted`` fields are resolved once per file.
        """

    def csv_records(
        self, location: Location, name_contains: str = "", wanted: Fields | None = None
    ) -> DataFrame:
        """Return ``csv_rows`` without the header rows."""
        return self.csv_rows(location, name_contains, wanted).where(col("row_no") > 0)


@dataclass(frozen=True)
class FileSystemDrive(Drive):
    """A drive backed by any file system or object store that Spark can read by path or URI."""

    spark: SparkSession
    encoding: str = UTF_8

    def files(self, location: Location, recursive: bool = False) -> DataFrame:
        """See ``Drive.files``."""
        return read_files(self.spark, location, recursive)

    def csv_rows(
        self, location: Location, name_contains: str = "", wanted: Fields | None = None
    ) -> DataFrame:
        """See ``Drive.csv_rows``. Only matching files are opened; large ones are read in splits."""
        pattern = f"*{glob_literal(name_contains)}*"
        return read_csv_files(self.spark, location, pattern, self.encoding, wanted)


@dataclass(frozen=True)
class ArchivedDrive(Drive):
    """A drive backed by a table with one file per row, used to store millions of small files.

    ``content`` names the column with the file's text or bytes. If the table has no ``folder``
    column, all files are in ``ROOT``. The table may be a streaming DataFrame.
    """

    archive: DataFrame
    content: str

    def all_files(self) -> DataFrame:
        """Return the file table for all folders, with a ``folder`` column."""
        files = self.archive.withColumnRenamed(self.content, "content")
        return (
            files
            if "folder" in files.columns
            else files.withColumn("folder", lit(ROOT))
        )

    def files(self, location: Location, recursive: bool = False) -> DataFrame:
        """See ``Drive.files``."""
        paths = as_paths(location)
        folder = col("folder")
        parents = [path.rpartition("/")[0] for path in paths]
        is_selected = folder.isin(paths) | (
            folder.isin(parents) & _matches_paths(paths)
        )
        subfolder_exprs = []
        for prefix in [path and f"{path}/" for path in paths if recursive]:
            is_selected |= folder.startswith(prefix)
            subfolder_exprs.append(
                when(folder.startswith(prefix), substr(folder, lit(len(prefix) + 1)))
            )
        selected_files = self.all_files().where(is_selected)
        return selected_files.withColumn(
            "subfolder", coalesce(*subfolder_exprs, lit(""))
        )

    def csv_rows(
        self, location: Location, name_contains: str = "", wanted: Fields | None = None
    ) -> DataFrame:
        """See ``Drive.csv_rows``."""
        is_selected = col("file_name").contains(name_contains) | _matches_paths(
            as_paths(location)
        )
        return csv_rows(self.files(location).where(is_selected), wanted=wanted)


def _matches_paths(paths: list[str]) -> Column:
    return concat_ws("/", nullif("folder", lit(ROOT)), "file_name").isin(paths)
