"""Pairwise comparison within buckets, without materializing the pairs as rows.

Large buckets are split into blocks. A *tile* is a pair of blocks, or a single block, and is small
enough for one task, which compares its members in memory and returns only the matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
    xxhash64,
)

from estiva.session import get_shuffle_partitions

TileComparator = Callable[[pa.RecordBatch, list[int]], pa.RecordBatch]


def explode_tiles(bucket_col: str, block: Column, n_blocks: Column) -> Column:
    """Emit one row per ``tile``, pairing a block with each of its bucket's first ``n_blocks``.

    Tile ids are hashes. A collision merges two tiles, which only adds comparisons.
    """
    tile_ids = transform(
        sequence(lit(0), n_blocks - 1),
        lambda other: xxhash64(bucket_col, least(block, other), greatest(block, other)),
    )
    return explode(tile_ids).alias("tile")


def compare_tiles(
    members_df: DataFrame,
    compare: TileComparator,
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``compare(rows, offsets)`` on batches of complete tiles, each sorted by ``sort_cols``.

    Most tiles have two members, so they are batched together with their boundary offsets. Tiles are
    range partitioned, since hash partitioning would assign several full tiles to the same task.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 1024)
            for batch in batches
            for i in range(0, len(batch), 1024)
        )
        for rows, offsets in rebatch_by_tile(slices):
            yield compare(rows, offsets)

    return (
        members_df.repartitionByRange(
            get_shuffle_partitions(members_df.sparkSession), "tile"
        )
        .sortWithinPartitions("tile", *sort_cols)
        .mapInArrow(compare_partition, schema)
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign batches sorted by ``tile`` to tile boundaries, yielding each with its offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        offsets = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        pending = [rows.slice(offsets[-1])]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    for rows in pending:
        yield rows, [0, len(rows)]
