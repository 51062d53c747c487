"""Find exact duplicate lines by digest.

Most lines are unique, and the per-row cost of shuffling and sorting would far exceed that of their
few numeric fields. Records are therefore shuffled as packed binary, and only duplicates are
converted back to rows. To avoid skew from very common lines, only the first occurrence in each
batch is partitioned by digest. The other copies are partitioned by line id and get their first
occurrence from a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from estiva.llm.arrays import packed, run_start_mask, unpack_records
from estiva.llm.corpus import DIGEST_COLUMNS
from estiva.operators.joins import salted_join
from estiva.session import materialize, get_shuffle_partitions

_POSITION_COLUMNS = ["doc_id", "version", "line_no"]
_COLUMNS = [*DIGEST_COLUMNS, *_POSITION_COLUMNS, "line_id", "length"]
_RECORD_DTYPE = np.dtype(
    {"names": [*_COLUMNS, "n_copies"], "formats": "i8 i8 i8 i8 i4 i8 i4 i4".split()}
)
_DUPLICATES_SCHEMA = (
    "digest_a bigint, digest_b bigint, doc_id bigint, version bigint, line_no int, line_id bigint,"
    " length int, n_spread bigint, first struct<doc_id:bigint,version:bigint,line_no:int>"
)

# Sentinel ``n_copies`` value for a line that duplicates an earlier line in the same batch.
_SALTED = -1


def find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return ``(*position, first, line_id, length)`` for all but the first line of each digest.

    A position is ``(doc_id, version, line_no)`` and need not be unique. ``first`` is the minimum
    position among the lines with that digest.
    """
    spark = lines.sparkSession
    n_partitions = min(4 * get_shuffle_partitions(spark), 2**16)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.rec.fromarrays(
                [*batch.columns, np.full(len(batch), _SALTED)], _RECORD_DTYPE
            )
            records, starts, sizes = _group_by_digest(np.asarray(records))
            records["n_copies"][starts] = sizes - 1
            keys = np.where(
                records["n_copies"] == _SALTED, records["line_id"], records["digest_a"]
            )
            yield packed(records, keys % n_partitions)

    occurrences = materialize(
        lines.select(_COLUMNS)
        .coalesce(max(n_partitions // 16, spark.sparkContext.defaultParallelism))
        .mapInArrow(partition_batches, "part bigint, packed binary")
        .groupBy("part")
        .applyInArrow(_attach_first_occurrences, _DUPLICATES_SCHEMA)
    )
    first_occurrences = materialize(
        occurrences.where(col("n_spread") > 0).select(
            *DIGEST_COLUMNS, "first", "n_spread"
        )
    )
    duplicates = occurrences.where(col("n_spread") == 0).drop("n_spread")
    salted = duplicates.where(isnull("first")).drop("first")
    joined = salted_join(
        salted, first_occurrences, DIGEST_COLUMNS, demand=col("n_spread")
    ).drop("n_spread")
    return (
        duplicates.where(isnotnull("first")).unionByName(joined).drop(*DIGEST_COLUMNS)
    )


def _group_by_digest(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by digest and position, and each digest group's start and size."""
    order = np.argsort(records["digest_a"])
    is_first = run_start_mask(records["digest_a"][order])
    is_tied = ~(is_first & np.roll(is_first, -1))
    tied = order[is_tied]
    order[is_tied] = tied[
        np.lexsort(
            [
                records[name][tied]
                for name in reversed(DIGEST_COLUMNS + _POSITION_COLUMNS)
            ]
        )
    ]
    records = records.take(order)
    starts = np.flatnonzero(run_start_mask(*(records[name] for name in DIGEST_COLUMNS)))
    return records, starts, np.diff(starts, append=len(records))


def _attach_first_occurrences(dealt: pa.Table) -> pa.Table:
    """Return a partition's duplicates and the first occurrences that salted rows will join to.

    ``first`` is null for salted duplicates.
    """
    records = unpack_records(dealt, _RECORD_DTYPE)
    is_salted = records["n_copies"] == _SALTED
    unsalted, starts, sizes = _group_by_digest(records.compress(~is_salted))
    first_indices = np.repeat(starts, sizes)
    n_salted = np.zeros(len(unsalted), np.int64)
    n_salted[starts] = np.add.reduceat(unsalted["n_copies"], starts, dtype=np.int64)
    selected = np.flatnonzero(
        (first_indices != np.arange(len(unsalted))) | (n_salted > 0)
    )
    rows = np.concatenate([unsalted.take(selected), records.compress(is_salted)])
    padding = (0, len(rows) - len(selected))
    first = pa.StructArray.from_arrays(
        [
            np.pad(unsalted[name][first_indices[selected]], padding)
            for name in _POSITION_COLUMNS
        ],
        _POSITION_COLUMNS,
        mask=pa.array(rows["n_copies"] == _SALTED),
    )
    columns = {name: rows[name].copy() for name in _COLUMNS}
    return pa.table(
        {**columns, "n_spread": np.pad(n_salted[selected], padding), "first": first}
    )
