"""Split the rows of each upload into batches, which commit or fail atomically when loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count_if,
    greatest,
    lit,
    shiftright,
    when,
)

from estiva.functions.columns import column
from estiva.operators.ordered import OrderedGroups, group_sum, running_sum
from estiva.session import checkpoint

DEFAULT_BATCH_SIZE = 100

# Order values are bucketed into ranges of 2^12, so each range holds at most 4,096 rows.
_RANGE_BITS = 12


def assign_batches(
    df: DataFrame,
    upload: str,
    order: str,
    size: int = DEFAULT_BATCH_SIZE,
    only: Column | None = None,
    block: str | None = None,
) -> DataFrame:
    """Split each upload's n rows, in order, into ``max(1, n div size)`` consecutive batches.

    Batch sizes differ by at most one, with larger batches first: 302 rows give 101, 101 and 100.
    Every batch is smaller than twice ``size``. Adds ``batch_no`` (zero-based per upload),
    ``batch_id`` (unique across uploads), ``batch_size`` and ``batch_offset`` (the row's zero-based
    index in its batch). ``order`` is an integer column that is unique within an upload and may
    have gaps. If ``only`` is given, rows that don't match it are not counted and get nulls.

    ``block`` optionally names a column that numbers short, consecutive ranges of ``order``. Rows
    already partitioned by upload and block are then batched without a shuffle.
    """
    if size < 1:
        raise ValueError(f"the batch size must be positive, not {size}")
    index, count = col("_index"), col("_count")
    n_batches = greatest(lit(1), _div(count, lit(size)))
    base_size = _div(count, n_batches)
    n_large = count % n_batches
    in_large_batch = index < n_large * (base_size + 1)
    # After the large batches, subtract their extra rows so all batches count as the same size.
    adjusted_index = when(in_large_batch, index).otherwise(index - n_large)
    batch_size = base_size + in_large_batch.cast("int")
    return (
        _with_row_indices(df, upload, order, block, lit(True) if only is None else only)
        .withColumns(
            {
                "batch_no": _div(adjusted_index, batch_size),
                "batch_size": batch_size.cast("int"),
                "batch_offset": (adjusted_index % batch_size).cast("int"),
            }
        )
        .withColumn(
            "batch_id", concat(col(upload).cast("string"), lit("#"), "batch_no")
        )
        .drop("_index", "_count")
    )


def halve_batches(batches: DataFrame) -> DataFrame:
    """Split each batch into two consecutive halves with new IDs. The first gets any extra row."""
    size = col("batch_size")
    offset = col("batch_offset")
    midpoint = shiftright(size + 1, 1)
    in_first_half = offset < midpoint
    return batches.withColumns(
        {
            "batch_id": concat("batch_id", when(in_first_half, "a").otherwise("b")),
            "batch_size": when(in_first_half, midpoint).otherwise(size - midpoint),
            "batch_offset": when(in_first_half, offset).otherwise(offset - midpoint),
        }
    )


def _with_row_indices(
    df: DataFrame, upload: str, order: str, block: str | None, predicate: Column
) -> DataFrame:
    """Add each row's ``_index`` and its upload's ``_count``, over rows matching ``predicate``.

    Offsets come from a running sum over the row counts of short ``order`` ranges. The rows
    themselves are shuffled at most once, by range, so large uploads don't cause skew.
    """
    key = [upload, "_range"]
    bucketed = df.withColumn(
        "_range", col(block) if block else shiftright(order, _RANGE_BITS)
    )
    range_counts = bucketed.where(predicate).groupBy(key).count()
    count = col("count")
    if block:
        # Ordering reads the counts twice, and in this case there is no shuffle output to reuse.
        range_counts = checkpoint(range_counts)
    range_offsets = (
        OrderedGroups.of(range_counts, order=["_range"], by=[upload])
        .with_columns(so_far=running_sum(count), _count=group_sum(count))
        .rows()
        .select(*key, (col("so_far") - count).alias("_index"), "_count")
    )
    index_in_range = (
        count_if(predicate).over(Window.partitionBy(key).orderBy(order)) - 1
    )
    # Apply the window first so the join can reuse its sort.
    indexed = bucketed.withColumn("_in_range", index_in_range)
    index = when(predicate, col("_index") + col("_in_range"))
    return indexed.join(range_offsets, key, "left").select(
        *map(column, df.columns), index.alias("_index"), "_count"
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
