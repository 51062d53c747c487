"""Window functions over groups that are too large for one task.

A standard window processes each group in a single task. This module range-partitions rows by the
grouping and ordering columns, splitting a large group into evenly sized partitions (*slices*).
The window runs within each slice, and values from other slices come from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from estiva.session import checkpoint

_SLICE = "_slice"
_POSITION = "_position"
_GLOBAL_GROUP = "_everything"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three phases.

    ``summary`` aggregates one slice of a group. ``carry`` uses a window over the group's summaries
    to compute the value carried into each slice. ``finish`` combines that value (null if the group
    has a single slice) with a window over the slice's own rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Compute the group's cumulative sum through the current row. ``value`` must be non-null."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: coalesce(carry, lit(0))
        + F.sum(value).over(_cumulative_frame(window)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the whole group."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: coalesce(
            carry, F.sum(value).over(_unbounded_frame(window))
        ),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null value from the group's preceding rows."""
    return WindowMeasure(
        max_by(value, when(value.isNotNull(), col(_POSITION))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda carry, window: coalesce(
            last(value, ignorenulls=True).over(_preceding_frame(window)), carry
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's value, or null for the group's last row. ``value`` must be non-null."""
    return WindowMeasure(
        min_by(value, _POSITION),
        lambda summary, window: lead(summary).over(window),
        lambda carry, window: coalesce(lead(value).over(window), carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame partitioned into ordered slices, reusable for any number of window measures."""

    sliced: DataFrame
    by: Sequence[str]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices. Without ``by``, all rows form one group.

        Range boundaries are sampled and vary between runs, so the slices are checkpointed.
        Summaries and rows must use the same partitioning, even after an executor is lost.
        """
        sliced = checkpoint(
            df.repartitionByRange(*by, *order)
            .sortWithinPartitions(*by, *order)
            .withColumns(
                {
                    _SLICE: spark_partition_id(),
                    _POSITION: monotonically_increasing_id(),
                    _GLOBAL_GROUP: lit(True),
                }
            )
        )
        return cls(sliced, tuple(by) or (_GLOBAL_GROUP,), sliced.rdd.getNumPartitions())

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one new column per measure."""
        slice_window = Window.partitionBy(_SLICE, *self.by).orderBy(_POSITION)
        if self.n_slices > 1:
            df, get_carry = self._with_carries(measures), col
        else:
            df, get_carry = self.sliced, lambda name: lit(None)
        columns = {
            name: m.finish(get_carry(name), slice_window)
            for name, m in measures.items()
        }
        # Map slice n to partition n. Hash partitioning would combine slices and lose their order.
        repartitioned = df.repartitionById(max(self.n_slices, 2), _SLICE)
        return replace(self, sliced=repartitioned.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Measures added afterwards are computed over the remaining rows only."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added measures and without the internal columns."""
        return self.sliced.drop(_SLICE, _POSITION, _GLOBAL_GROUP)

    def _with_carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        group_key = struct(*self.by)
        group_window = Window.partitionBy(*self.by).orderBy(_SLICE)
        carries = (
            self.sliced.groupBy(_SLICE, *self.by)
            .agg(*[m.summary.alias(name) for name, m in measures.items()])
            .select(
                _SLICE,
                group_key.alias("_group"),
                count("*").over(_unbounded_frame(group_window)).alias("_spanned"),
                *[
                    m.carry(col(name), group_window).alias(name)
                    for name, m in measures.items()
                ],
            )
            .where(col("_spanned") > 1)
        )
        # Only the first and last groups in a slice can span other slices, so this broadcast
        # has at most two rows per shuffle partition, regardless of the data.
        return (
            self.sliced.withColumn("_group", group_key)
            .join(broadcast(carries), [_SLICE, "_group"], "left")
            .drop("_group", "_spanned")
        )


def add_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Add a one-based row number within each group and return the rows sorted in that order."""
    numbered = OrderedGroups.of(df, order, by).with_columns(
        **{name: running_sum(lit(1))}
    )
    # The data is already range-partitioned, so sorting within partitions gives a global order.
    return numbered.rows().sortWithinPartitions(*by, name)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
