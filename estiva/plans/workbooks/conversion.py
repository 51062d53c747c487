"""Convert each sheet of each workbook to a separate CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    transform,
    when,
)

from estiva.functions.columns import concat_parts, collect_ordered_list
from estiva.functions.csv_syntax import join_fields
from estiva.operators.joins import salted_join
from estiva.session import run_concurrently, materialize, scratch_space
from estiva.sinks.named_files import (
    portable_name,
    sanitize_path,
    resolve_output_path,
    write_named_files,
)
from estiva.sinks.store import Store
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.workbooks import (
    UNREADABLE_WORKBOOK,
    pad_to_sheet_width,
    read_sheet_blocks,
)

# Leading dots, as in ".budget", don't start a file extension.
_EXTENSION_PATTERN = r"(?s)\A(\.*+[^.].*)\.[^.]*\z"


def convert_workbooks(drive: Drive, location: Location, output: str) -> DataFrame:
    """Entry point: convert one or more workbooks, or a folder of them recursively, to CSV.

    Writes one file per readable sheet under ``csv``, in the same subfolder as its workbook. The
    ``sheets`` table reports each file's actual ``csv_path``, and a ``name_problem`` if the
    subfolder and ``csv_name`` couldn't be used as is.
    """
    files = drive.files(location, recursive=True)
    spark = files.sparkSession
    with scratch_space(spark), Store(spark, output).new_version() as version:
        sheets = _with_output_paths(
            materialize(convert_sheets_to_csv(files)), version.path("csv")
        )
        write_steps = [
            lambda: version.write(sheets=sheets.drop("name")),
            lambda: write_named_files(
                sheets.where(isnull("error")).withColumnRenamed("csv_text", "text"),
                version.path("csv"),
            ),
        ]
        run_concurrently(spark, lambda step: step(), write_steps)
    return version.read("sheets")


def convert_sheets_to_csv(files: DataFrame) -> DataFrame:
    """Return one row per sheet with ``csv_name`` and ``csv_text``, or a failure ``outcome``.

    Formulas are written as text. Lines end with CRLF. Each sheet's text is aggregated into a
    single value; the workbook format limits a sheet to about a million rows.
    """
    lines = transform(
        "rows",
        lambda cells: concat_parts(join_fields(pad_to_sheet_width(cells)), "\r\n"),
    )
    block_text = array_join(lines, "")
    outcome = (
        when(col("sheet_no") == UNREADABLE_WORKBOOK, "bad_workbook")
        .when(isnotnull("error"), "bad_sheet")
        .otherwise("ok")
    )
    stem = regexp_replace("file_name", _EXTENSION_PATTERN, "$1")
    return (
        read_sheet_blocks(files, formulas=True, keep=["subfolder"])
        .withColumn("text", block_text)
        .groupBy("file_id", "subfolder", "file_name", "sheet_no", "sheet_name", "error")
        .agg(
            array_join(collect_ordered_list(col("text"), "first_row"), "").alias("text")
        )
        .select(
            "file_id",
            "sheet_no",
            concat_parts(stem, "-", col("sheet_name"), ".csv").alias("csv_name"),
            when(isnull("error"), col("text")).alias("csv_text"),
            outcome.alias("outcome"),
            "error",
            "subfolder",
        )
    )


def _with_output_paths(sheets: DataFrame, folder: str) -> DataFrame:
    """Add output paths, using a hash-named folder for names that collide or are too long."""

    def join_path(*parts: Column) -> Column:
        return concat_ws("/", *[nullif(part, lit("")) for part in parts])

    def resolve_path(name: Column) -> Column:
        return resolve_output_path(sheets.sparkSession, folder, name)

    subfolder = sanitize_path(col("subfolder"))
    file_name = portable_name(col("csv_name"))
    digest, preferred_path = md5(concat_ws("#", "file_id", "sheet_no")), col("wish")
    candidates = sheets.withColumn(
        "wish", when(isnull("error"), join_path(subfolder, file_name))
    )
    candidates = candidates.withColumn("folded", lower(preferred_path))
    collisions = candidates.groupBy("folded").count().where(col("count") > 1)
    fallback_path = join_path(subfolder, digest, file_name)
    name = (
        when(
            preferred_path.isNull()
            | (isnull("count") & resolve_path(preferred_path).isNotNull()),
            preferred_path,
        )
        .when(resolve_path(fallback_path).isNotNull(), fallback_path)
        .otherwise(concat_parts(digest, "/sheet.csv"))
    )
    name_problem = (
        when(preferred_path.isNull(), None)
        .when(resolve_path(preferred_path).isNull(), "the name is too long")
        .when(isnotnull("count"), "another sheet has the same name")
        .when(
            preferred_path != join_path(col("subfolder"), col("csv_name")),
            "characters were replaced",
        )
    )
    return (
        salted_join(candidates, collisions, ["folded"], "left")
        .withColumns({"name": name, "name_problem": name_problem})
        .withColumn("csv_path", resolve_path(col("name")))
        .drop("subfolder", "wish", "folded", "count")
    )
