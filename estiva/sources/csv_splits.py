"""Parse CSV files that are too large for one task, with support for multiline quoted fields.

A task that starts mid-file can't tell whether it is inside a quoted field. Each task therefore
concatenates its lines into blocks, and each block is reduced to a small summary. A prefix scan over
the summaries gives each block's initial quote state and record offset. The blocks can then be
parsed independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    size,
    substr,
    when,
)

from estiva.functions import csv_syntax
from estiva.functions.columns import concat_parts, collect_ordered_list
from estiva.functions.encodings import LATIN_1, decoded
from estiva.operators.joins import salted_join
from estiva.operators.ordered import OrderedGroups, previous_non_null, running_sum
from estiva.session import materialize
from estiva.sources.records import Fields

_BLOCK_KEY = ["file_id", "file_name", "split_start", "block_no"]


def parse_csv_lines(
    lines: DataFrame, lines_per_block: int, encoding: str, wanted: Fields | None
) -> DataFrame:
    """Parse the output of ``read_lines`` into headers and records (see ``csv_rows``)."""
    raw_blocks = lines.mapInArrow(
        partial(_join_lines_into_blocks, lines_per_block),
        "file_id string, file_name string, split_start bigint, block_no bigint, content binary",
    ).withColumn("decoded", decoded(col("content"), encoding))
    text = concat_parts(coalesce("decoded", decoded(col("content"), LATIN_1)), "\n")
    blocks = materialize(
        raw_blocks.select(
            *_BLOCK_KEY, text.alias("text"), isnull("decoded").alias("bad")
        )
    )
    boundaries = materialize(_resolve_block_boundaries(blocks))
    headers = (
        _parse_block_records(blocks, boundaries.where(col("records_before") <= 1))
        .where(col("row_no") == 0)
        .select("file_id", "fields")
        .union(blocks.where("bad").select("file_id", array()))
        .groupBy("file_id")
        .agg(F.min("fields").alias("header"))
    )
    headers = materialize(wanted.locate(headers) if wanted else headers)
    boundaries_with_headers = salted_join(boundaries, headers, ["file_id"])
    return _parse_block_records(
        blocks, boundaries_with_headers, keep=headers.columns[1:]
    )


def _join_lines_into_blocks(
    lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines from the same split into blocks.

    ``block_no`` is the index of the block's first line within the task.
    """
    line_offset = 0
    for batch in batches:
        is_start = np.arange(len(batch)) % lines_per_block == 0
        for split_key in (batch["file_id"], batch["split_start"]):
            is_start[1:] |= pc.not_equal(split_key[1:], split_key[:-1]).to_numpy(
                zero_copy_only=False
            )
        starts = np.flatnonzero(is_start)
        block_lines = pa.LargeListArray.from_arrays(
            np.append(starts, len(batch)), batch["line"]
        )
        block_keys = (
            batch.drop_columns("line")
            .take(starts)
            .append_column("block_no", starts + line_offset)
        )
        yield block_keys.append_column(
            "content",
            pc.binary_join(block_lines, pa.scalar(b"\n", block_lines.values.type)),
        )
        line_offset += len(batch)


def _resolve_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial and final quote state and the number of preceding records.

    Each block is evaluated for both initial states: inside and outside quotes. If the final state
    is the same for both, it is *fixed*. Otherwise the block preserves or *flips* the state. A
    block's initial state follows from the last fixed state and the parity of the flips since then.
    """
    text = col("text")
    continued_text = _restore_opening_quote(col("text"))
    summaries = blocks.select(
        *_BLOCK_KEY,
        csv_syntax.ends_inside_quotes(text).alias("opens"),
        csv_syntax.ends_inside_quotes(continued_text).alias("stays_open"),
        size(csv_syntax.split_records(text)).alias("n_if_fresh"),
        (size(csv_syntax.split_records(continued_text)) - 1).alias("n_if_continued"),
    )
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    flip = (opens & ~stays_open).cast("int")
    starts_inside = (flips - flip + coalesce("fixed", lit(0))) % 2 == 1
    n_records_started = when(starts_inside, col("n_if_continued")).otherwise(
        col("n_if_fresh")
    )
    return (
        OrderedGroups.of(
            materialize(summaries), order=["split_start", "block_no"], by=["file_id"]
        )
        .with_columns(flips=running_sum(flip))
        .with_columns(
            fixed=previous_non_null(
                when(opens == stays_open, flips + opens.cast("int"))
            )
        )
        .with_columns(records_so_far=running_sum(n_records_started))
        .rows()
        .select(
            *_BLOCK_KEY,
            starts_inside.alias("starts_inside"),
            when(starts_inside, stays_open).otherwise(opens).alias("ends_inside"),
            (col("records_so_far") - n_records_started).alias("records_before"),
            "records_so_far",
        )
    )


def _parse_block_records(
    blocks: DataFrame, boundaries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse blocks using their resolved boundaries. Only records that span blocks are shuffled."""
    starts_inside = col("starts_inside")
    ends_inside = col("ends_inside")
    text = when(starts_inside, _restore_opening_quote(col("text"))).otherwise(
        col("text")
    )
    row_no = col("records_before") + col("index") - starts_inside.cast("int")
    is_continuation = starts_inside & (col("index") == 0)
    spans_blocks = is_continuation | (
        ends_inside & (row_no == col("records_so_far") - 1)
    )
    record_key = ["file_id", "file_name", "row_no", *keep]

    def explode_records(selected_boundaries: DataFrame) -> DataFrame:
        return (
            blocks.join(selected_boundaries, _BLOCK_KEY)
            .select(
                "*", posexplode(csv_syntax.split_records(text)).alias("index", "record")
            )
            .withColumn("row_no", row_no)
        )

    fragment = when(is_continuation, substr("record", lit(2))).otherwise(col("record"))
    reassembled_records = (
        explode_records(boundaries.where(starts_inside | ends_inside))
        .where(spans_blocks)
        .groupBy(*record_key)
        .agg(
            array_join(
                collect_ordered_list(fragment, "split_start", "block_no"), ""
            ).alias("record")
        )
    )
    complete_records = (
        explode_records(boundaries).where(~spans_blocks).select(*record_key, "record")
    )
    fields = csv_syntax.split_fields(col("record"))
    return complete_records.unionByName(reassembled_records).select(
        *record_key, fields.alias("fields")
    )


def _restore_opening_quote(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted field parses correctly."""
    return concat_parts('"', text)
