"""Exact top-k maximum inner product search, using only sorted access.

Candidates are partitioned into shards and queries into blocks, both of bounded size. A task
searches one shard for one block and returns ``k`` rows per query. Nothing is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from estiva.functions.columns import column
from estiva.llm.arrays import element_positions
from estiva.llm.sorted_lists import NOBODY, top_k
from estiva.session import materialize

# Target number of vector components per candidate shard and per query block.
SHARD_VALUES = 2**21
BLOCK_VALUES = 2**19

_MIN_BLOCK_QUERIES = 64
_MAX_TASKS = 100_000


def quantise(vector: Column, scale: int) -> Column:
    """Convert each component to the 64-bit integer ``floor(scale * x)``, or null if not finite."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(scale * value))

    return transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Vectors must hold integers, so scores are exact, though clamped to the 64-bit range. Ties go to
    the smaller id, and ``exclude_self`` skips the candidate with the same id as the query.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored. The result
    is empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    (n_queries, query_width), (n_candidates, width) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    width = max(1, min(width or 0, query_width or 0))
    n_shards = max(1, -(-n_candidates * width // SHARD_VALUES))
    blocks_for_cores = -(
        -queries.sparkSession.sparkContext.defaultParallelism // n_shards
    )
    blocks_for_memory = -(-n_queries * width // BLOCK_VALUES)
    n_blocks = max(
        1, blocks_for_memory, min(blocks_for_cores, n_queries // _MIN_BLOCK_QUERIES)
    )

    def replicate(
        rows: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        return rows.select(
            "id",
            F.slice("vector", 1, width).alias("vector"),
            lit(hash_col == "block").alias("is_query"),
            pmod(xxhash64("id"), n_buckets).alias(hash_col),
            explode(sequence(lit(0), lit(n_copies - 1).cast("bigint"))).alias(copy_col),
        )

    n_tasks = max(2, min(n_shards * n_blocks, _MAX_TASKS))
    shard_results = (
        replicate(queries, "block", n_blocks, "shard", n_shards)
        .unionByName(replicate(candidates, "shard", n_shards, "block", n_blocks))
        .withColumn(
            "task", ((col("block") * n_shards + col("shard")) % n_tasks).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(
            lambda table: _search_block(table, k, width, exclude_self),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return shard_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _prepare_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    element_type = rows.schema[vector_col].dataType.elementType
    if not isinstance(element_type, IntegralType):
        raise TypeError(f"{vector_col} must hold integers; see quantised()")
    vector = column(vector_col).cast("array<bigint>")
    return materialize(
        rows.where(column(id_col).isNotNull() & forall(vector, lambda x: x.isNotNull()))
        .groupBy(column(id_col).cast("bigint").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _search_block(table: pa.Table, k: int, width: int, exclude_self: bool) -> pa.Table:
    query_ids, queries = _to_ids_and_matrix(table.filter(table["is_query"]), width)
    ids, candidates = _to_ids_and_matrix(
        table.filter(pc.invert(table["is_query"])).sort_by("id"), width
    )
    rows = scores = np.zeros((0, k), np.int64)
    if len(query_ids):
        should_exclude = exclude_self & np.isin(query_ids, ids)
        excluded = np.where(should_exclude, np.searchsorted(ids, query_ids), NOBODY)
        rows, scores = top_k(queries, candidates, excluded, k)
    hits = np.nonzero(rows != NOBODY)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": ids[rows[hits]],
            "score": scores[hits],
        }
    )


def _to_ids_and_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), width), np.int64)
    matrix[element_positions(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return table["id"].to_numpy(), matrix
