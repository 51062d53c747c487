"""Bitmap filters that drop most of the rows a join would discard before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from estiva.session import materialize

# Maximum size of a broadcast bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key: str, dense: bool = False
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus false positives from hash collisions.

    The false positive rate is about 1 in 70 per million wanted keys, so an exact join must follow.
    Set ``dense`` for runs of consecutive integer keys, which share words and shrink the bitmap.
    """
    key_hash = col(key) if dense else xxhash64(key)
    block = shiftright(key_hash, 6)
    word_idx = pmod(xxhash64(block) if dense else block, BITMAP_WORDS)
    bitmap, is_set = _build_bitmap(wanted, word_idx, key_hash)
    return rows.join(broadcast(bitmap), is_set, "semi")


def exclude_keys(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose key is not in ``excluded``.

    Intended for runs of consecutive integer keys. The rows are shuffled only if the bitmap of
    excluded keys is too large to broadcast.
    """
    bitmap, is_set = _build_bitmap(excluded, shiftright(key, 6), col(key))
    bitmap = materialize(bitmap)
    if bitmap.count() <= BITMAP_WORDS:
        bitmap = broadcast(bitmap)
    return rows.join(bitmap, is_set, "anti")


def _build_bitmap(
    keys: DataFrame, word_idx: Column, key_value: Column
) -> tuple[DataFrame, Column]:
    """Return a bitmap of ``keys`` and a join condition that checks whether a row's bit is set."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_value, 64).cast("int")
    )
    bitmap = keys.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    return bitmap, (word_idx == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
