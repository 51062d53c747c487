"""Match each line to the first earlier line within a relative edit distance threshold.

Long lines have many segments, so shuffling the text with each segment is too expensive. The index
stores only packed hashes, and a Bloom filter drops probes that cannot match a segment. Lines that
share only a phrase are ruled out at this stage, before any text is fetched. Among lines that match
in the index, the one with the smallest id is the *leader*, and lines with the same leader form a
*group*, so near duplicates are compared a few times rather than once per segment. Any two similar
lines share a group.

Each group is compared in tiles, checking each line against earlier lines until it has a match. The
search is exhaustive, so a large group of dissimilar lines requires all pairwise comparisons, but
the pairs are never materialized as rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from estiva.llm.arrays import (
    flatten_code_points,
    lengths_to_offsets,
    packed,
    element_positions,
    split_batches,
    run_start_mask,
    unpack_records,
)
from estiva.llm.edit_distance import NGramHistograms, bounded_distances
from estiva.llm.key_filter import CAPACITY, key_filter
from estiva.llm.prefilter import exclude_keys, prefilter_by_keys
from estiva.llm.segments import (
    CLASS_BITS,
    ENTRY,
    LengthClass,
    class_max_lengths,
    build_index_entries,
    find_candidate_groups,
    segment_keys,
)
from estiva.llm.tiles import explode_tiles, rebatch_by_tile
from estiva.operators.frames import union_all
from estiva.operators.joins import salted_join
from estiva.session import materialize, scratch_space

PLACE = ["doc_id", "version", "line_no"]

# Approximate maximum lines and characters per block when splitting a group.
BLOCK_ENTRIES = 4_000
BLOCK_CHARACTERS = 2**21

# Initial number of candidates compared per line within a tile, and its growth factor per round.
FIRST_CANDIDATES = 8
GROWTH = 4

_PAIRS_AT_ONCE = 2**18
_ENTRIES_AT_ONCE = 2**18
_SEGMENTS_PER_PART = 2**16
_PARTS_PER_TASK = 8

# Each reader task loads the whole Bloom filter, so it needs enough work to amortize that cost.
_SEGMENTS_PER_READER = 2**20

# Above this length, texts in the same language contain mostly the same character bigrams.
_MANY_PAIRS = 640

_PLACE = "doc_id bigint, version bigint, line_no int"
_LIKE = "like struct<doc_id:bigint,version:bigint,line_no:int,edits:int>"


def find_first_similar_lines(
    lines: DataFrame, duplicates: DataFrame, max_edit_pct: int
) -> DataFrame:
    """Return ``(*PLACE, like)`` for lines that are similar to an earlier line.

    Lines are similar if their edit distance is at most ``max_edit_pct`` percent of the longer
    line's length. The minimum ``like`` for a position identifies its first match.

    ``lines`` must have ``(*PLACE, line, length, length_class)`` and a unique ``line_id``, in any
    order. No line may be shorter than ``100 / max_edit_pct - 1``. Lines are read a few length
    classes at a time, so they are best stored by class. Lines listed in ``duplicates``, as
    ``(line_id, length, length_class)``, are excluded, and the remaining lines must be distinct.
    """
    match_dfs = []
    for classes, n_keys in _batch_length_classes(lines, duplicates, max_edit_pct):
        min_length = min((length_class.shortest for length_class in classes), default=0)
        max_length = max(
            (length_class.longest + length_class.reach for length_class in classes),
            default=0,
        )
        in_classes = col("length_class").between(min_length, max_length)
        in_range = in_classes & (col("length") <= max_length)
        with scratch_space(lines.sparkSession) as keep:
            eligible_lines = exclude_keys(
                lines.where(in_range), duplicates.where(in_range), "line_id"
            )
            members = _find_candidate_groups(eligible_lines, classes, n_keys)
            match_dfs.append(
                keep(_find_matches_in_groups(members, eligible_lines, max_edit_pct))
            )
    return union_all(match_dfs)


def _batch_length_classes(
    lines: DataFrame, duplicates: DataFrame, max_edit_pct: int
) -> Iterator[tuple[list[LengthClass], int]]:
    """Yield batches of adjacent length classes that fit one filter, with their segment counts.

    The full index is larger than the input, so a batch holds less than half of a large index.
    """
    segments_per_line = (
        floor(col("length").cast("bigint") * max_edit_pct / (100 - max_edit_pct)) + 1
    )
    total_counts, duplicate_counts = (
        Counter(
            dict(df.groupBy("length_class").agg(F.sum(segments_per_line)).collect())
        )
        for df in (lines, duplicates)
    )
    segment_counts = total_counts - duplicate_counts
    capacity = min(CAPACITY, max(sum(segment_counts.values()) * 2 // 5, CAPACITY // 4))
    classes, n_keys = [], 0
    for min_length, n_segments in sorted(segment_counts.items()):
        if classes and n_keys + n_segments > capacity:
            yield classes, n_keys
            classes, n_keys = [], 0
        classes.append(LengthClass(min_length, max_edit_pct))
        n_keys += n_segments
    yield classes, n_keys


def _find_candidate_groups(
    lines: DataFrame, classes: list[LengthClass], n_keys: int
) -> DataFrame:
    """Return ``(line_id, length, group)`` for lines with a candidate match in these classes."""
    n_partitions = min(n_keys // _SEGMENTS_PER_PART + 1, 2**16)
    n_tasks = min(n_partitions, max(n_partitions // _PARTS_PER_TASK, 16))

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_filter, buffer = load_filter(), []
        for batch in batches:
            for entries in build_index_entries(classes, segment_filter, batch):
                buffer.append(entries)
                if sum(map(len, buffer)) > _ENTRIES_AT_ONCE:
                    yield _pack_entries(buffer, n_partitions)
                    buffer = []
        yield _pack_entries(buffer, n_partitions)

    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_readers = max(n_keys // _SEGMENTS_PER_READER, n_cores)
    max_length = max((length_class.longest for length_class in classes), default=0)
    indexed_lines = (
        lines.where(col("length_class") <= max_length)
        .select("line")
        .coalesce(n_readers)
    )
    with key_filter(
        indexed_lines, partial(segment_keys, classes), n_keys
    ) as load_filter:
        return materialize(
            lines.select("line_id", "line")
            .coalesce(n_readers)
            .mapInArrow(partition_entries, "part bigint, packed binary")
            .withColumn("task", (col("part") % n_tasks).cast("int"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "part")
            .applyInArrow(
                _assign_bucket_leaders, "line_id bigint, length int, group bigint"
            )
            .distinct()
        )


def _pack_entries(chunks: list[np.ndarray], n_partitions: int) -> pa.RecordBatch:
    """Pack index entries into one row per key partition."""
    entries = np.frombuffer(b"".join(chunks), ENTRY)
    return packed(
        entries, (entries["key"] >> CLASS_BITS + 1).astype(np.uint32) % n_partitions
    )


def _assign_bucket_leaders(dealt: pa.Table) -> pa.Table:
    """Return one row per distinct (line, leader) pair for lines with a candidate match."""
    entries = unpack_records(dealt, ENTRY)
    members, group_sizes = find_candidate_groups(entries)
    line_ids = entries["line_id"][members]
    group_starts = lengths_to_offsets(group_sizes)[:-1]
    leaders = np.minimum.reduceat(line_ids, group_starts)
    matched_idx = np.flatnonzero(
        np.repeat(np.maximum.reduceat(line_ids, group_starts) > leaders, group_sizes)
    )
    leaders = np.repeat(leaders, group_sizes)
    sorted_idx = matched_idx[np.lexsort([line_ids[matched_idx], leaders[matched_idx]])]
    unique_idx = sorted_idx[run_start_mask(line_ids[sorted_idx], leaders[sorted_idx])]
    lengths = class_max_lengths(entries["key"][members[unique_idx]])
    return pa.table(
        {
            "line_id": line_ids[unique_idx],
            "length": lengths,
            "group": leaders[unique_idx],
        }
    )


def _find_matches_in_groups(
    members: DataFrame, lines: DataFrame, max_edit_pct: int
) -> DataFrame:
    """Return ``(*PLACE, like)`` for members similar to an earlier member, once per tile."""

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_tile(
            split_batches(batches, "line", 2 * BLOCK_CHARACTERS)
        ):
            yield _find_first_matches(max_edit_pct, rows, bounds)

    size_in_blocks = greatest(
        count("*") / BLOCK_ENTRIES, F.sum("length") / BLOCK_CHARACTERS
    )
    oversized_groups = materialize(
        members.groupBy("group")
        .agg(
            count("*").alias("n"),
            least(ceil(size_in_blocks), count("*")).alias("n_blocks"),
        )
        .where(col("n_blocks") > 1)
    )
    n_blocks = coalesce("n_blocks", lit(1))
    tiled = salted_join(
        members, oversized_groups, ["group"], "left", demand=col("n")
    ).select(
        explode_tiles("group", pmod(xxhash64("line_id"), n_blocks), n_blocks),
        "group",
        "line_id",
    )
    texts = prefilter_by_keys(
        lines.select("line_id", *PLACE, "line"), members, "line_id", dense=True
    )
    # Leaders with nearby ids tend to have similar lengths, so more pairs are vectorized together.
    return (
        tiled.join(texts, "line_id")
        .repartitionByRange("group", "tile")
        .sortWithinPartitions("group", "tile", *PLACE)
        .mapInArrow(match_tiles, f"{_PLACE}, {_LIKE}")
    )


def _find_first_matches(
    max_edit_pct: int, rows: pa.RecordBatch, bounds: list[int]
) -> pa.RecordBatch:
    """Find each line's first earlier match within its tile. Tiles must be sorted by ``PLACE``."""
    comparator = _LineComparator(rows, max_edit_pct)
    next_candidate = np.repeat(bounds[:-1], np.diff(bounds))
    pending = np.arange(len(rows))
    window_size = FIRST_CANDIDATES
    first_match, edits = np.zeros((2, len(rows)), np.int32)
    while len(pending):
        window_size = min(window_size, _PAIRS_AT_ONCE // len(pending) + 1)
        pending_idx, offsets = element_positions(
            np.minimum(pending - next_candidate[pending], window_size)
        )
        later, earlier, distances = comparator.near(
            pending[pending_idx], next_candidate[pending][pending_idx] + offsets
        )
        is_first = run_start_mask(later)
        first_match[later[is_first]], edits[later[is_first]] = (
            earlier[is_first],
            distances[is_first],
        )
        next_candidate[pending] += window_size
        pending = pending[(edits[pending] == 0) & (next_candidate[pending] < pending)]
        window_size *= GROWTH
    matched_idx = np.flatnonzero(edits)
    positions = rows.select(PLACE)
    matches = positions.take(first_match[matched_idx]).append_column(
        "edits", pa.array(edits[matched_idx])
    )
    return positions.take(matched_idx).append_column("like", matches.to_struct_array())


class _LineComparator:
    """Filters row pairs by line length and n-gram histograms, then computes edit distances.

    Lines and line pairs that appear in multiple tiles are processed only once.
    """

    def __init__(self, rows: pa.RecordBatch, max_edit_pct: int) -> None:
        unique_ids = np.unique_all(rows["line_id"].to_numpy())
        lines = rows["line"].take(unique_ids.indices)
        self.line_of = unique_ids.inverse_indices
        self.codes, self.offsets = flatten_code_points(lines)
        self.lengths = np.diff(self.offsets)
        self.percent = max_edit_pct
        self.is_long = self.lengths > _MANY_PAIRS
        self.among_long = lengths_to_offsets(self.is_long)
        self.pairs = NGramHistograms(lines, gram=2, bits=7, counter=np.int8)
        self.triples = NGramHistograms(
            lines.filter(self.is_long), gram=3, bits=11, counter=np.int16
        )

    def near(
        self, later: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pairs of similar, non-identical lines and their edit distances.

        The result includes at least the first match for each ``later`` row that has one.
        """
        a, b = self.line_of[later], self.line_of[earlier]
        max_edits = np.maximum(self.lengths[a], self.lengths[b]) * self.percent // 100
        candidates = np.flatnonzero(
            np.abs(self.lengths[a] - self.lengths[b]) <= max_edits
        )
        candidates = candidates[
            self.pairs.allow(a[candidates], b[candidates], max_edits[candidates])
        ]
        passes = ~(self.is_long[a[candidates]] & self.is_long[b[candidates]])
        long_idx = candidates[~passes]
        passes[~passes] = self.triples.allow(
            *self.among_long[[a[long_idx], b[long_idx]]], max_edits[long_idx]
        )
        candidates = candidates[passes]
        later = later[candidates]
        earlier = earlier[candidates]
        pairs = np.stack([a, b, max_edits])[:, candidates]
        # Try each line's first candidate before the rest: most pairs that pass the histogram
        # filters are matches, and a line needs only one.
        distances = np.full(len(candidates), -1)
        is_first = run_start_mask(later)
        distances[is_first] = self._distances(*pairs[:, is_first])
        remaining = ~is_first & (distances[is_first] <= 0)[np.cumsum(is_first) - 1]
        distances[remaining] = self._distances(*pairs[:, remaining])
        return later[distances > 0], earlier[distances > 0], distances[distances > 0]

    def _distances(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        _, unique_idx, inverse_idx, _ = np.unique_all(a * len(self.lengths) + b)
        return bounded_distances(
            self.codes,
            self.offsets,
            a[unique_idx],
            b[unique_idx],
            max_edits[unique_idx],
        )[inverse_idx]
