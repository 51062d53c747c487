"""Group near-duplicate documents using circulant MinHash, LSH and exact Jaccard similarity.

1. A single pass computes each document's band hashes and a digest of its shingle set. Documents
   with identical sets are collapsed into one *node*.
2. Nodes that share a band form a bucket, whose smallest node is its *leader*. Buckets with the same
   leader are merged into one group, so a pair that shares many bands is not shuffled once per band.
3. Full shingle sets are computed only for these candidates. Each group is compared exactly in one
   task, which emits at most as many edges as it has nodes.
4. Oversized groups are split into blocks that share a few anchor nodes, which connects a large
   cluster of near duplicates in linear time. Regrouping by each node's rarest shingles (prefix
   filtering) then breaks up groups that share only a passage. Nodes that are still unconnected are
   compared block against block. No connections are lost in the process.

Any set, bucket, leader or root may cover much of the corpus, so joins on these keys are salted to
handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from estiva.llm.arrays import lengths_to_offsets, split_batches
from estiva.llm.corpus import select_id_and_text, pack_row
from estiva.llm.jaccard import find_component_roots, select_prefix_shingles
from estiva.llm.minhash import (
    CirculantMinHash,
    min_bands_for_threshold,
    build_shingle_sets,
)
from estiva.llm.prefilter import prefilter_by_keys
from estiva.llm.tiles import compare_tiles, explode_tiles
from estiva.operators.graphs import connected_components
from estiva.operators.joins import salted_join
from estiva.session import materialize, scratch_space

# Target number of nodes and shingles per block.
BLOCK_NODES = 200
BLOCK_SHINGLES = 500_000

# Number of hash bins for counting shingles in oversized groups. Counts are collected and broadcast.
COUNT_CELLS = 2**21

_ANCHOR_SHARE = 8
_BATCH_BYTES = 2**21


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. LSH banding misses such a pair with probability at most ``miss_rate``, and there
    are no false positives. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``.

    Text that is null or has no words has no shingles and no matches. Rows with the same id count as
    one document, represented by the text with the highest hash. Rows with a null id are omitted.
    Other columns are ignored, empty input produces an empty result, and texts are never truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    spark = docs.sparkSession
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs, id_col, text_col).where(isnotnull("doc_id"))
    texts = texts.withColumn("version", xxhash64("text"))
    hasher = CirculantMinHash.drawn(min_bands_for_threshold(threshold, miss_rate), seed)
    with scratch_space(spark) as keep:
        raw_signatures = texts.mapInArrow(
            partial(
                _compute_signatures,
                spark.sparkContext.broadcast(vars(hasher)),
                shingle_words,
            ),
            "doc_id bigint, version bigint, size bigint, digest binary, bands array<bigint>",
        )
        signatures = materialize(_deduplicate_by_id(raw_signatures))
        nodes = materialize(
            signatures.where(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
        )
        members = _assign_bucket_leaders(
            nodes.select("node", "size", col("node").alias("part"), explode("bands"))
        )
        candidate_ids = members.select(col("node").alias("doc_id"))
        shingle_sets = materialize(
            _deduplicate_by_id(prefilter_by_keys(texts, candidate_ids, "doc_id"))
            .join(candidate_ids, "doc_id", "semi")
            .mapInArrow(
                partial(_compute_shingle_sets, shingle_words),
                "node bigint, shingles array<bigint>",
            )
        )
        roots = _find_components(members, shingle_sets, similarity)
        digest_roots = materialize(
            nodes.join(roots, "node", "left").select(
                "digest", coalesce("root", "node").alias("root")
            )
        )
        component_id = coalesce("root", "doc_id")
        return keep(
            salted_join(
                signatures.drop("bands"), digest_roots, ["digest"], "left"
            ).select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, plus all rows with a null id."""
    kept_docs = find_near_duplicate_groups(
        docs, threshold, shingle_words, id_col, text_col
    ).where("kept")
    rows = select_id_and_text(docs, id_col, text_col, pack_row(docs))
    rows = rows.select("doc_id", xxhash64("text").alias("version"), "row")
    deduplicated = _deduplicate_by_id(rows.where(isnotnull("doc_id"))).join(
        kept_docs, "doc_id", "semi"
    )
    return deduplicated.select("row.*").union(
        rows.where(isnull("doc_id")).select("row.*")
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    values = struct(
        *[name for name in rows.columns if name not in ("doc_id", "version")]
    )
    deduplicated = rows.groupBy("doc_id").agg(
        max_by(values, "version").alias("highest")
    )
    return deduplicated.select("doc_id", "highest.*")


def _assign_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Map ``(node, size, part, bucket)`` entries to distinct ``(leader, node, size, part)`` rows.

    ``part`` identifies a component of nodes already known to be connected. Buckets contained in a
    single component are skipped because they cannot add connections.
    """
    entries = entries.toDF("node", "size", "part", "bucket")
    spans_components = F.min("part") < F.max("part")
    leaders = materialize(
        entries.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            count("*").alias("n"),
            spans_components.alias("is_open"),
        )
        .where("is_open")
    )
    prefiltered = prefilter_by_keys(entries, leaders, "bucket")
    with_leaders = salted_join(prefiltered, leaders, ["bucket"], demand=col("n"))
    return materialize(with_leaders.select("leader", "node", "size", "part").distinct())


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``(node, root)`` for nodes that are connected to a node with a smaller id."""
    block_counts = materialize(
        members.groupBy("leader").agg(_n_blocks(*_size_aggregates()).alias("n_blocks"))
    )
    members = salted_join(members, block_counts, ["leader"])
    member_hash = xxhash64("leader", "node")
    n_blocks = col("n_blocks")
    blocks = when(
        pmod(member_hash, _ANCHOR_SHARE * n_blocks) == 0, sequence(lit(0), n_blocks - 1)
    ).otherwise(array(pmod(member_hash, n_blocks)))
    tiled = (
        members.join(shingle_sets, "node")
        .withColumn("block", explode(blocks))
        .withColumn("tile", xxhash64("leader", "block"))
    )
    roots = connected_components(_find_similarity_edges(tiled, similarity))
    if block_counts.where(n_blocks > 1).isEmpty():
        return roots
    oversized_group_nodes = materialize(
        shingle_sets.join(members.where(n_blocks > 1), "node", "semi")
        .join(roots, "node", "left")
        .select("node", coalesce("root", "node").alias("part"), "shingles")
    )
    candidates = _assign_bucket_leaders(
        _prefix_shingles(oversized_group_nodes, similarity)
    )
    merged_roots = connected_components(
        _find_similarity_edges(
            _build_cross_component_tiles(candidates, oversized_group_nodes), similarity
        )
    )
    return (
        salted_join(roots, merged_roots.toDF("root", "higher"), ["root"], "left")
        .select("node", coalesce("higher", "root").alias("root"))
        .union(merged_roots)
    )


def _size_aggregates() -> list[Column]:
    """Return the ``n_nodes`` and ``n_shingles`` aggregates, capping each node at one block."""
    n_shingles = F.sum(least("size", lit(BLOCK_SHINGLES)))
    return [count("*").alias("n_nodes"), n_shingles.alias("n_shingles")]


def _n_blocks(n_nodes: Column, n_shingles: Column) -> Column:
    return ceil(greatest(n_nodes / BLOCK_NODES, n_shingles / BLOCK_SHINGLES))


def _prefix_shingles(nodes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``(node, size, part, shingle)`` such that any two similar nodes share a shingle."""
    bin_counts = (
        nodes.mapInArrow(_count_shingle_bins, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(least(F.sum("n"), lit(2**31 - 1)).cast("int").alias("n"))
        .toArrow()
    )
    counts = np.zeros(COUNT_CELLS, np.int32)
    counts[bin_counts["cell"].to_numpy()] = bin_counts["n"].to_numpy()
    select_prefixes = partial(
        _select_prefix_batches,
        nodes.sparkSession.sparkContext.broadcast(counts),
        similarity,
    )
    return materialize(
        nodes.mapInArrow(
            select_prefixes, "node long, size long, part long, shingle long"
        )
    )


def _build_cross_component_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build tiles that pair each node outside a group's largest component with the whole group."""
    largest = F.max(struct("n_nodes", "n_shingles", "part"))
    inner_sizes = [largest["n_nodes"], largest["n_shingles"]]
    outer_sizes = [F.sum(name) - largest[name] for name in ("n_nodes", "n_shingles")]
    block_counts = materialize(
        members.groupBy("leader", "part")
        .agg(*_size_aggregates())
        .groupBy("leader")
        .agg(
            largest["part"].alias("largest"),
            _n_blocks(*outer_sizes).alias("n_outer"),
            _n_blocks(*inner_sizes).alias("n_inner"),
        )
    )
    is_outside = col("part") != col("largest")
    node_hash = xxhash64("node")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_outside, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    n_paired_blocks = when(is_outside, n_outer + n_inner).otherwise(n_outer)
    return (
        salted_join(members, block_counts, ["leader"])
        .join(nodes.select("node", "shingles"), "node")
        .select(explode_tiles("leader", block, n_paired_blocks), "part", "shingles")
    )


def _find_similarity_edges(tiled: DataFrame, similarity: Fraction) -> DataFrame:
    members = tiled.select("tile", "part", "shingles")
    return compare_tiles(
        members, partial(_link_tiles, similarity), "a bigint, b bigint", ["part"]
    )


def _compute_signatures(
    permutations: Broadcast, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = CirculantMinHash(**permutations.value)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "bands": _to_list_array(list(hasher.bands(shingle_sets))),
            }
        )


def _compute_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {"node": batch["doc_id"], "shingles": _to_list_array(shingle_sets)}
        )


def _count_shingle_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_CELLS, np.int64)
    for batch in batches:
        np.add.at(counts, batch["shingles"].flatten().to_numpy() % COUNT_CELLS, 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _select_prefix_batches(
    counts: Broadcast, similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_NODES):
            rows = batch.slice(start, BLOCK_NODES)
            shingles, sizes = _flatten_sets(rows["shingles"])
            row_idx, prefix_shingles = select_prefix_shingles(
                shingles, sizes, counts.value[shingles % COUNT_CELLS], similarity
            )
            node_ids, component_ids = (
                rows[name].take(row_idx) for name in ("node", "part")
            )
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "size": sizes[row_idx],
                    "part": component_ids,
                    "shingle": prefix_shingles,
                }
            )


def _flatten_sets(shingle_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        shingle_sets.flatten().to_numpy(),
        shingle_sets.value_lengths().to_numpy().astype(np.int64),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(np.array([len(values) for values in arrays])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _link_tiles(
    similarity: Fraction, rows: pa.RecordBatch, bounds: list[int]
) -> pa.RecordBatch:
    """Link each component to the smallest component id reachable via similar sets in its tile."""
    component_ids, (shingles, sizes) = rows["part"].to_numpy(), _flatten_sets(
        rows["shingles"]
    )
    offsets = lengths_to_offsets(sizes)
    roots = component_ids.copy()
    for start, end in zip(bounds, bounds[1:]):
        tile = shingles[offsets[start] : offsets[end]], sizes[start:end]
        roots[start:end] = component_ids[start:end][
            find_component_roots(*tile, similarity)
        ]
    return pa.record_batch(
        {"a": component_ids[component_ids != roots], "b": roots[component_ids != roots]}
    )
