"""Deduplicate versioned records to one row per key.

These functions use aggregations rather than windows. Partial aggregation reduces each task's rows
before the shuffle, so keys with many versions don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key."""
    return _deduplicate_by_key(df, key, order, max_by)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key."""
    return _deduplicate_by_key(df, key, order, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in key])
    return (
        df.groupBy(*key)
        .agg(agg_fn(values, struct(*order)).alias("_row"))
        .select(*key, "_row.*")
    )
