from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from estiva.operators.joins import as_of_join, join_first_match, salted_join
from estiva.session import create_local_dataframe
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 50)
    df = spark.range(30_000).withColumn("key", join_key)
    int_key_rows_with_duplicates = [
        (7, "a"),
        (7, "b"),
        (8, "c"),
        (None, "d"),
        (999, "e"),
    ]
    lookup_df = create_local_dataframe(
        spark, int_key_rows_with_duplicates, "key int, value string"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("key", [1, None])
@pytest.mark.parametrize("are_copies", [False, True])
def test_hot_key_is_spread_across_partitions(spark, key, are_copies):
    df = spark.range(0, 60_000, 1, 24).withColumn("key", lit(key).cast("bigint"))
    lookup_df = spark.range(5).groupBy(col("id").alias("key")).count()
    joined_df = salted_join(
        df.drop("id") if are_copies else df, lookup_df, ["key"], "left"
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("count")
    )
    assert max(row[1] for row in collect_rows(partition_stats_df)) <= 30_000


def test_salted_join_uses_key_frequencies_from_lookup(spark):
    df = spark.range(0, 60_000, 1, 24).withColumn("key", least("id", lit(9)))
    lookup_df = create_local_dataframe(
        spark, [(9, 59_991), (8, 1), (7, None)], "key bigint, n bigint"
    )
    joined_df = salted_join(df, lookup_df, ["key"], demand=col("n"))
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 59_993 and max(partition_sizes) <= 30_000


def test_join_first_match_takes_all_columns_from_same_row(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    versions = [(1, 9, "late"), (1, 3, None), (1, 3, None), (None, 1, "keyless")]
    candidates_df = create_local_dataframe(
        spark, versions, "key int, position int, name string"
    )
    expected = [(1, 3, None), (1, 3, None), (2, None, None), (None, None, None)]
    assert_same_rows(
        join_first_match(df, candidates_df, ["key"], ["position"]), expected
    )


def test_as_of_join_uses_latest_change_at_or_before_timestamp(spark):
    df = create_local_dataframe(
        spark, [(None,), *[(ts,) for ts in range(1000)], *[(10,)] * 500], "at int"
    )
    change_log = [
        (10, 2, "tie won"),
        (10, 1, "tie lost"),
        (900, 0, None),
        (950, 0, "new"),
        (None, 0, "x"),
    ]
    changes_df = create_local_dataframe(
        spark, change_log, "changed int, id int, value string"
    )

    def get_expected_value(ts):
        if ts is None or ts < 10 or 900 <= ts < 950:
            return None
        return "tie won" if ts < 900 else "new"

    joined_df = as_of_join(df, "at", changes_df, "changed", "id", "value")
    assert_same_rows(
        joined_df, [(ts, get_expected_value(ts)) for (ts,) in collect_rows(df)]
    )


@pytest.mark.parametrize("n_changes", [0, 1, 3000])
def test_as_of_join_with_clustered_timestamps_and_large_gaps(spark, n_changes):
    rng = random.Random(n_changes)
    timestamps = [rng.randint(-9, 9) ** 13 + rng.randrange(500) for _ in range(5000)]
    change_times = sorted(set(timestamps[:n_changes]))
    changes_df = create_local_dataframe(
        spark, [(ts, 0, ts) for ts in change_times], "changed long, id int, value long"
    )
    df = create_local_dataframe(spark, list(zip(timestamps)), "at long")
    expected = [
        (ts, [None, *change_times][bisect_right(change_times, ts)]) for ts in timestamps
    ]
    assert_same_rows(
        as_of_join(df, "at", changes_df, "changed", "id", "value"), expected
    )
