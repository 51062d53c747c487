from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from estiva.operators.batches import assign_batches, halve_batches
from estiva.operators.ordered import (
    OrderedGroups,
    next_value,
    group_sum,
    previous_non_null,
    add_row_number,
    running_sum,
)
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a hot key and the null key each hold a third of the rows."""
    group_key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, F.hex(col("id") % 100)
    )
    return spark.range(6000).select(
        xxhash64("id").alias("at"),
        group_key.alias("group"),
        (col("id") % 7 - 2).alias("amount"),
        when(col("id") % 1999 == 0, col("id")).alias("rare"),
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_ordered_groups_match_native_window_functions(skewed, by):
    amount = col("amount")
    window = Window.partitionBy(*by).orderBy(desc("at"))
    actual = OrderedGroups.of(skewed, [desc("at")], by).with_columns(
        so_far=running_sum(amount),
        overall=group_sum(amount),
        before=previous_non_null(col("rare")),
        after=next_value(amount),
    )
    expected = skewed.withColumns(
        {
            "so_far": F.sum(amount).over(window),
            "overall": F.sum(amount).over(Window.partitionBy(*by)),
            "before": last("rare", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": lead(amount).over(window),
        }
    )
    assert_same_rows(actual.rows().select(expected.columns), collect_rows(expected))


def test_next_value_skips_partitions_emptied_by_filter(skewed):
    filtered = OrderedGroups.of(skewed, ["at"]).where(isnotnull("rare"))
    pairs = sorted(
        collect_rows(
            filtered.with_columns(next=next_value(col("at")))
            .rows()
            .select("at", "next")
        )
    )
    assert [pair[1] for pair in pairs] == [pair[0] for pair in pairs[1:]] + [None]


def test_single_group_is_spread_across_partitions(spark):
    numbered = OrderedGroups.of(spark.range(9000), ["id"]).with_columns(
        n=running_sum(lit(1))
    )
    partition_sizes_df = numbered.rows().groupBy(spark_partition_id()).agg(F.count("n"))
    assert max(count for _, count in collect_rows(partition_sizes_df)) < 0.5 * 9000


def test_add_row_number_returns_sorted_rows(spark):
    ranked_df = add_row_number(spark.range(500), [desc("id")])
    assert collect_rows(ranked_df) == [(500 - rank, rank) for rank in range(1, 501)]


@pytest.mark.parametrize("size", [1, 7, 100])
def test_batches_are_contiguous_with_larger_batches_first(spark, size):
    row_counts = [1, 99, 100, 199, 200, 250, 302, 2999]
    uploads_df = spark.range(1).select(explode(lit(row_counts)).alias("n"))
    df = uploads_df.withColumn("row", explode(sequence(col("n") - 1, lit(0), lit(-1))))
    expected = [
        (n, row, batch_no, len(batch), offset, f"{n}#{batch_no}")
        for n in row_counts
        for batch_no, batch in enumerate(by_hand.split_into_batches(range(n), size))
        for offset, row in enumerate(batch)
    ]
    assert_same_rows(assign_batches(df, "n", "row", size), expected)


def test_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_batches(spark.range(1), "id", "id", 0)


def test_halve_batches_puts_extra_row_in_first_half(spark):
    batch_df = assign_batches(spark.range(5).withColumn("file", lit("f")), "file", "id")
    halves_df = (
        halve_batches(batch_df)
        .orderBy("id")
        .select("batch_id", "batch_size", "batch_offset")
    )
    first_half, second_half = [("f#0a", 3, n) for n in range(3)], [
        ("f#0b", 2, n) for n in range(2)
    ]
    assert collect_rows(halves_df) == first_half + second_half
