"""Read a DataFrame of XLSX files as sheets, grid rows or records.

ZIP archives are not splittable, so each workbook is read by a single task, which emits blocks of
rows for Spark to process. Parse failures are returned as error rows instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from estiva.errors import first_line
from estiva.operators.frames import spread
from estiva.sources.xlsx import DateText, NumberText, Workbook

UNREADABLE_WORKBOOK = -1
CELLS_PER_BLOCK = 20_000

# Sheets above this size are re-read after validation instead of being buffered in memory.
MAX_HELD_CELLS = 1_000_000

# Cell type codes. The ``kinds`` column holds one string per row, with one code per cell.
NUMBER, DATE, OTHER = "n", "d", "-"
_CELL_KINDS = {NumberText: NUMBER, DateText: DATE}

_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_COLUMNS = {
    "sheet_no": (IntegerType(), pa.int32()),
    "sheet_name": (StringType(), pa.string()),
    "error": (StringType(), pa.string()),
    "width": (IntegerType(), pa.int32()),
    "header": (ArrayType(StringType()), _STRING_LIST_TYPE),
    "first_row": (IntegerType(), pa.int32()),
    "rows": (ArrayType(ArrayType(StringType())), pa.list_(_STRING_LIST_TYPE)),
    "kinds": (ArrayType(StringType()), _STRING_LIST_TYPE),
}


def read_sheet_blocks(
    files_df: DataFrame,
    formulas: bool = False,
    first_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read every sheet, including hidden ones, as blocks of consecutive ``rows``.

    Every sheet yields at least one block. An unreadable sheet yields exactly one, with ``error``
    set, as does an unreadable workbook, with ``sheet_no`` -1. With ``formulas``, cells contain
    formula text and error codes instead of cached values. With ``first_only``, only the first
    sheet of each workbook is read. Input columns listed in ``keep`` are passed through.
    """
    schema = StructType(
        [files_df.schema[name] for name in ("file_id", "file_name", *keep)]
    )
    for name, (data_type, _) in _BLOCK_COLUMNS.items():
        schema.add(name, data_type)
    return (
        files_df.select("file_id", "file_name", *keep, "content")
        .transform(spread, "file_id")
        .mapInArrow(partial(_scan_partition, formulas, first_only), schema)
    )


def explode_grid_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per sheet row, with ``cells`` padded to the sheet width.

    An unreadable sheet or workbook yields one row with ``row_no`` 0 and ``failed`` set to true.
    """
    has_error = isnotnull("error")
    return (
        blocks_df.where(has_error | (size("rows") > 0))
        .select("*", posexplode_outer("rows").alias("index", "cells"))
        .select(
            "file_id",
            "sheet_no",
            "sheet_name",
            coalesce(col("first_row") + col("index"), lit(0)).alias("row_no"),
            pad_to_sheet_width(col("cells")).alias("cells"),
            has_error.alias("failed"),
        )
    )


def pad_to_sheet_width(cells: Column) -> Column:
    """Right-pad a row's cells with nulls to the sheet width."""
    return concat(cells, array_repeat(lit(None), col("width") - size(cells)))


def extract_sheet_records(blocks_df: DataFrame) -> DataFrame:
    """Return data rows as records (see ``estiva.sources.records``), using row 1 as the header."""
    row_no = col("first_row") + col("index")
    return (
        blocks_df.select("*", posexplode("rows").alias("index", "fields"))
        .select(
            "file_id",
            "file_name",
            "sheet_no",
            row_no.alias("row_no"),
            "header",
            "fields",
        )
        .where(col("row_no") > 1)
    )


def unreadable(blocks_df: DataFrame) -> DataFrame:
    """Return the sheets and workbooks that could not be read, with their error messages."""
    failed_df = blocks_df.where(isnotnull("error"))
    return failed_df.select("file_id", "file_name", "sheet_no", "sheet_name", "error")


def _scan_partition(
    formulas: bool, first_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_batch = batch.drop_columns("content")
        block_fields = [
            (name, arrow_type) for name, (_, arrow_type) in _BLOCK_COLUMNS.items()
        ]
        schema = pa.schema([*metadata_batch.schema, *block_fields])
        buffered_blocks, n_cells = [], 0
        for file_metadata, content in zip(metadata_batch.to_pylist(), batch["content"]):
            for block in _iter_workbook_blocks(content.as_py(), formulas, first_only):
                buffered_blocks.append(file_metadata | block)
                n_cells += sum(len(row) + 1 for row in block.get("rows", ()))
                if n_cells >= CELLS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffered_blocks, schema)
                    buffered_blocks, n_cells = [], 0
        yield pa.RecordBatch.from_pylist(buffered_blocks, schema)


def _iter_workbook_blocks(
    content: bytes, formulas: bool, first_only: bool
) -> Iterator[dict]:
    try:
        workbook = Workbook(content)
    except MemoryError:
        raise
    except Exception as error:
        yield {"sheet_no": UNREADABLE_WORKBOOK, "error": first_line(error)}
        return
    for sheet_no, (name, part) in enumerate(
        workbook.sheets[: 1 if first_only else None]
    ):
        sheet_metadata = {"sheet_no": sheet_no, "sheet_name": name}
        try:
            height, width, rows = _read_validated_sheet(workbook, part, formulas)
        except MemoryError:
            raise
        except Exception as error:
            yield sheet_metadata | {"error": first_line(error)}
            continue
        rows_per_block = CELLS_PER_BLOCK // (width + 1)
        for start in range(0, max(height, 1), rows_per_block):
            block = list(islice(rows, rows_per_block))
            if not start:
                sheet_metadata |= {"width": width, "header": block[0] if block else []}
            kinds = [
                "".join([_CELL_KINDS.get(type(cell), OTHER) for cell in row])
                for row in block
            ]
            yield sheet_metadata | {
                "first_row": start + 1,
                "rows": block,
                "kinds": kinds,
            }


def _read_validated_sheet(
    workbook: Workbook, part: str, formulas: bool
) -> tuple[int, int, Iterable[list]]:
    """Validate a sheet with a full scan, then return its height, width and a row iterator."""
    buffer, height, width, n_cells = [], 0, 0, 0
    for height, row in enumerate(workbook.rows(part, formulas), start=1):
        width = max(width, len(row))
        n_cells = n_cells + len(row) + 1
        if n_cells <= MAX_HELD_CELLS:
            buffer.append(row)
    return (
        height,
        width,
        iter(buffer) if len(buffer) == height else workbook.rows(part, formulas),
    )
