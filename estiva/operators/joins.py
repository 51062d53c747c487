"""Lookup joins that handle heavily skewed join keys and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from estiva.functions.columns import column
from estiva.operators.ordered import OrderedGroups, next_value
from estiva.operators.versions import get_first_per_key, get_last_per_key
from estiva.session import (
    is_broadcastable,
    materialize,
    write_with_metrics,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 1_000
MIN_ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 4
TIME_QUANTILES = 255

_HASHABLE = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    demand: Column | None = None,
) -> DataFrame:
    """Run an inner, left or anti join, salting the hot keys of ``rows`` to reduce skew.

    Adaptive query execution can't split a skewed join whose other side is an aggregate on the same
    key, as lookups usually are. This function finds the hot keys first, distributes their rows
    across several salts, and replicates only their lookup rows once per salt. The hot key list
    holds at most ``MAX_HOT_KEYS`` (key hash, salt count) pairs; any key cut off by that limit has
    less than ``1 / MAX_HOT_KEYS`` of the rows. Neither side has to fit in memory.

    Salting is skipped if the lookup is small enough to broadcast, since there is no shuffle. If
    the lookup already has the per-key counts of ``rows``, pass them as ``demand`` to avoid
    recomputing them.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"a salted join is inner, left or anti, not {how}")
    if is_broadcastable(lookup):
        return rows.join(lookup, list(on), how)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(
        *[column(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    n_salts = least(
        ceil(col("count") / MIN_ROWS_PER_SALT), lit(SALTS_PER_PARTITION * n_partitions)
    )
    if demand is None:
        key_counts = rows.groupBy(key_hash.alias("_key")).count()
    else:
        hot_lookup = lookup.where(demand > MIN_ROWS_PER_SALT)
        key_counts = hot_lookup.groupBy(key_hash.alias("_key")).agg(
            F.max(demand).alias("count")
        )
    hot_keys = broadcast(
        key_counts.where(col("count") > MIN_ROWS_PER_SALT)
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", n_salts.alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    # Use a hash rather than a random number so that retried tasks assign the same salts.
    # Include the partition ID so that exact duplicates are also spread across salts.
    hashable_cols = [
        column(f.name) for f in rows.schema if isinstance(f.dataType, _HASHABLE)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), salts_per_key)
    all_salts = explode(sequence(lit(0), salts_per_key - 1))
    left, right = (
        side.withColumn("_key", key_hash)
        .join(hot_keys, "_key", "left")
        .withColumn("_salt", salt)
        .drop("_key", "_salts")
        for side, salt in ((rows, row_salt), (lookup, all_salts))
    )
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def join_first_match(
    rows: DataFrame, candidates: DataFrame, on: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Left join each row to the first matching candidate by ``order``.

    Candidates are deduplicated by join key, so the join never fans out. Null keys never match.
    """
    return salted_join(rows, get_first_per_key(candidates, on, order), on, "left")


def as_of_join(
    rows: DataFrame,
    at: str,
    changes: DataFrame,
    changed_at: str,
    tie_break: str,
    value: str,
) -> DataFrame:
    """Add the ``value`` of the latest change at or before each row's time, with no lookback limit.

    Among changes with the same timestamp, the one with the highest ``tie_break`` is used. Validity
    intervals are derived from the changes alone and split into roughly as many time buckets as
    there are changes. Each row is compared only with the few intervals in its bucket, and is
    shuffled at most once.
    """
    latest = get_last_per_key(
        changes.where(isnotnull(changed_at)), [changed_at], [tie_break]
    )
    probabilities = ", ".join(
        f"{step / TIME_QUANTILES}D" for step in range(TIME_QUANTILES + 1)
    )
    starts, (n_changes, quantiles) = write_with_metrics(
        latest.select(_time_as_bigint(changes, changed_at).alias("_from"), value),
        count("*"),
        percentile_approx("_from", expr(f"array({probabilities})")),
    )
    splits = sorted(set(quantiles or [0]))
    n_parts = max(1, n_changes // len(splits))
    bucket = col("_bucket")
    next_row = col("_next")
    intervals = materialize(
        OrderedGroups.of(
            _add_time_bucket(starts, col("_from"), splits, n_parts), order=["_from"]
        )
        .with_columns(_next=next_value(struct("_from", "_bucket")))
        .rows()
        .select(
            explode(sequence(bucket, coalesce(next_row["_bucket"], bucket))).alias(
                "_during"
            ),
            "_from",
            next_row["_from"].alias("_to"),
            value,
        )
    )
    timestamp = _time_as_bigint(rows, at)
    in_interval = (col("_from") <= timestamp) & (
        isnull("_to") | (timestamp < col("_to"))
    )
    return (
        _add_time_bucket(rows, timestamp, splits, n_parts)
        .join(intervals, (bucket == col("_during")) & in_interval, "left")
        .select(*rows.columns, value)
    )


def _time_as_bigint(rows: DataFrame, name: str) -> Column:
    is_integer = isinstance(rows.schema[name].dataType, IntegralType)
    return (
        col(name).cast("bigint")
        if is_integer
        else unix_micros(col(name).cast("timestamp"))
    )


def _add_time_bucket(
    rows: DataFrame, timestamp: Column, splits: Sequence[int], n_parts: int
) -> DataFrame:
    """Add ``_bucket``, dividing each range between splits into ``n_parts`` equal-width buckets.

    A row's range is found by binary search. The splits are quantiles of the change times, so
    buckets are narrower where changes are frequent.
    """
    split_array = expr(f"array({', '.join(f'{split}L' for split in splits)})")
    index = col("_knot")
    rows = rows.withColumn("_knot", lit(0))
    for power in reversed(range((len(splits) - 1).bit_length())):
        can_advance = get(split_array, index + 2**power) <= timestamp
        rows = rows.withColumn(
            "_knot", when(can_advance, index + 2**power).otherwise(index)
        )
    start = get(split_array, index)
    end = get(split_array, index + 1)
    offset = greatest(floor((timestamp - start) / (end - start) * n_parts), lit(0))
    return rows.withColumn("_bucket", index.cast("bigint") * n_parts + offset).drop(
        "_knot"
    )
