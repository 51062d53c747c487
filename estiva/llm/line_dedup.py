"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Uses the similarity join from Li, Deng, Wang and Feng, "Pass-Join" (2011). If a line is split into
``max_edits + 1`` segments, any near duplicate contains one of them unchanged at nearly the same
position. Each line is therefore indexed by its segments and length class, and probes the index with
the few substrings that could be a segment of a line of equal or slightly shorter length.

Exact duplicates are removed first, and the index stores only hashes. Only lines that share a bucket
with another are fetched and verified by banded bit-parallel edit distance. Oversized buckets, such
as those from templated lines, are repartitioned on the text their lines don't share. Buckets that
remain oversized are compared block by block, so no matches are lost.

Longer lines are allowed more edits. Where that exceeds ``max_edits``, ``long_lines`` does the join.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from estiva.functions.columns import evaluate_once
from estiva.llm.arrays import slice_by_bytes
from estiva.llm.corpus import digest, has_word, select_id_and_text, pack_row
from estiva.llm.edit_distance import (
    BITS_PER_EDIT,
    bounded_distance,
    compute_bigram_parities,
)
from estiva.llm.equal_lines import find_exact_duplicates
from estiva.llm.long_lines import find_first_similar_lines
from estiva.llm.prefilter import exclude_keys
from estiva.llm.segments import length_class
from estiva.llm.tiles import compare_tiles, explode_tiles
from estiva.operators.frames import union_all
from estiva.operators.joins import salted_join
from estiva.session import (
    PLAIN_PARQUET_OPTIONS,
    materialize,
    scratch_space,
    settings,
    get_shuffle_partitions,
)

# Buckets with more than CROWDED_LINES lines are repartitioned, up to MAX_REPARTITIONS times.
CROWDED_LINES = 2_000
MAX_REPARTITIONS = 4

BLOCK_CHARACTERS = 2**23

# Edits allowed per hundred characters. Above the maximum, segments could be empty.
EDIT_PERCENT = 5
MAX_EDIT_PERCENT = 25

# The JVM won't JIT-compile methods above this size, which the combined probes would exceed.
_SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_PLACE = ["doc_id", "version", "line_no"]
_LIKE = "like struct<doc_id:bigint,version:bigint,line_no:int,edits:int>"


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, removed)`` for every row, with duplicate lines removed.

    Lines are split on line feeds and numbered from 0. A line is removed if it is an exact or near
    duplicate of an earlier line, ordered by id and then line number. Near duplicates both have at
    least ``min_chars`` characters and differ by at most ``max_edits`` edits or ``edit_percent``
    percent of the longer line's length, whichever is greater. This applies even if the earlier
    line is itself removed, so no two output lines match. ``removed`` lists
    ``(line_no, like_doc_id, like_line_no, edits)``, referencing the first exact match or, if there
    is none, the first near match.

    Lines with no words are always kept. Null text stays null and has no lines. Rows with a null id
    are excluded from matching and pass through unchanged. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Other columns are ignored, empty input produces empty output, and lines are never truncated.
    """
    rows = _with_removals(
        select_id_and_text(docs, id_col, text_col), max_edits, min_chars, edit_percent
    )
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    n_lines = coalesce(n_newlines + 1, lit(0))
    return rows.select(
        "doc_id",
        _text_without_removed_lines().alias("text"),
        n_lines.alias("n_lines"),
        "removed",
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Apply ``deduplicate_lines``, keeping all columns and dropping rows that lose every word."""
    metadata = docs.drop(text_col)
    rows = select_id_and_text(docs, id_col, text_col, pack_row(metadata))
    output_columns = [
        (col("row")[name] if name in metadata.columns else col("text")).alias(name)
        for name in docs.columns
    ]
    # Use explode to compute the new text once; a filter on a plain column would recompute it.
    return (
        _with_removals(rows, max_edits, min_chars, edit_percent)
        .select(
            "row",
            "removed",
            explode(array(_text_without_removed_lines())).alias("text"),
        )
        .where((F.size("removed") == 0) | has_word(col("text")))
        .select(output_columns)
    )


def _with_removals(
    rows: DataFrame, max_edits: int, min_chars: int, percent: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError(f"max_edits can't be negative: {max_edits}")
    if not isinstance(percent, int) or not 0 <= percent <= MAX_EDIT_PERCENT:
        raise ValueError(
            f"edit_percent is a whole number from 0 to {MAX_EDIT_PERCENT}: {percent}"
        )
    rows = rows.withColumn("version", xxhash64("text"))
    texts = rows.select("doc_id", "version", "text").where(isnotnull("doc_id"))
    with scratch_space(rows.sparkSession) as persist, settings(
        rows.sparkSession, _SHORT_METHODS
    ):
        removals = persist(_find_lines_to_remove(texts, max_edits, min_chars, percent))
    return rows.join(removals, ["doc_id", "version"], "left").withColumn(
        "removed", coalesce("removed", array())
    )


def _text_without_removed_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), col("removed.line_no")
        )
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    rewritten = evaluate_once(split("text", "\n"), join_remaining_lines)
    return when(F.size("removed") == 0, col("text")).otherwise(rewritten)


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_chars: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, version, removed)`` for documents with at least one line to remove."""
    lines = _materialize_lines(texts)
    with scratch_space(texts.sparkSession) as persist:
        duplicates = persist(
            find_exact_duplicates(lines).withColumn(
                "length_class", length_class(col("length"))
            )
        )
    has_min_length = col("length") >= min_chars
    is_short, long_matches = has_min_length, []
    if percent:
        long_threshold = math.ceil(100 * (max_edits + 1) / percent)
        is_short &= (col("length_class") < long_threshold) & (
            col("length") < long_threshold
        )
        is_long = has_min_length & (col("length") >= long_threshold - max_edits - 1)
        with scratch_space(texts.sparkSession) as persist:
            matches = find_first_similar_lines(
                lines.where(is_long), duplicates.where(is_long), percent
            )
            long_matches.append(persist(matches))
    short_lines = exclude_keys(
        lines.where(is_short), duplicates.where(is_short), "line_id"
    )
    short_matches = _find_near_duplicates(
        short_lines.select(*_PLACE, "line"), max_edits
    )
    removal = struct(
        "line_no",
        col("like.doc_id").alias("like_doc_id"),
        col("like.line_no").alias("like_line_no"),
        "like.edits",
    )
    near_matches = (
        union_all([short_matches, *long_matches])
        .groupBy(*_PLACE)
        .agg(F.min("like").alias("like"))
    )
    # Exclude self-matches so that a duplicated input row doesn't remove its own lines.
    exact_matches = duplicates.where(struct(*_PLACE) != col("first")).select(
        *_PLACE, col("first").withField("edits", lit(0)).alias("like")
    )
    return (
        union_all([exact_matches, near_matches])
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )


def _materialize_lines(texts: DataFrame) -> DataFrame:
    """Materialize the lines that contain a word, adding a digest and a ``line_id``.

    The output is partitioned by ``length_class``. Rebalancing spreads a large class across many
    tasks and keeps the number of classes each task writes small.
    """
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return materialize(
        texts.select("doc_id", "version", numbered_lines)
        .where(has_word(col("line")))
        .withColumn("length", F.length("line"))
        .withColumn("length_class", length_class(col("length")))
        .hint(
            "rebalance", 4 * get_shuffle_partitions(texts.sparkSession), "length_class"
        )
        .select("*", *digest("line"), monotonically_increasing_id().alias("line_id")),
        partition_by=["length_class"],
        options=PLAIN_PARQUET_OPTIONS,
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(*_PLACE, like)`` per tile for distinct lines that nearly match an earlier one."""
    with_probes = _with_probes(lines, "line", lit(0), max_edits)
    entries = (
        materialize(
            with_probes.select(*_PLACE, "length", col("probes.key").alias("keys"))
        )
        .select(*_PLACE, "length", posexplode("keys").alias("probe", "key"))
        .where(isnotnull("key"))
    )
    candidates = _assign_buckets(
        entries, _find_candidate_buckets(entries, max_edits)
    ).drop("length")
    members = materialize(candidates.join(lines, _PLACE))
    n_blocks = col("size.blocks")
    tiled = _split_oversized_buckets(members, max_edits).select(
        explode_tiles("key", pmod(xxhash64(*_PLACE), n_blocks), n_blocks),
        *_PLACE,
        "line",
    )
    schema = f"doc_id bigint, version bigint, line_no int, {_LIKE}"
    return compare_tiles(tiled, partial(_find_first_matches, max_edits), schema, _PLACE)


def _with_probes(
    rows: DataFrame, text: str, parent_key: Column, max_edits: int
) -> DataFrame:
    """Add ``length`` and ``probes``, an array of nullable ``(key, start, width)`` structs.

    The first ``max_edits + 1`` probes are the text's own segments. The length class (the length
    rounded down to four significant bits) determines the segment width. Each segment is positioned
    from the nearer end of the text and can shift by at most the number of segments between it and
    that end.
    """
    n_segments = max_edits + 1
    length = col("length")

    def build_probe(shorter_by: int, segment: int, shift: int) -> Column:
        len_class = col(f"class_{shorter_by}")
        width = floor(len_class / n_segments).cast("int")
        from_end = length - (n_segments - segment) * width
        start = (segment * width if 2 * segment <= max_edits else from_end) + shift
        is_valid = (start >= 0) & (start + width <= length)
        if shorter_by:
            is_valid = (len_class != col(f"class_{shorter_by - 1}")) & is_valid
        key = xxhash64(
            parent_key, len_class, lit(segment), substring(text, start + 1, width)
        )
        return when(
            is_valid,
            struct(key.alias("key"), start.alias("start"), width.alias("width")),
        )

    index_specs = [(0, segment, 0) for segment in range(n_segments)]
    lookup_specs = [
        (shorter_by, segment, shift)
        for shorter_by in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-max_edits, n_segments)
        if abs(shift) <= min(segment, max_edits - segment) and (shorter_by or shift)
    ]
    length_classes = {
        f"class_{n}": length_class(greatest(length - n, lit(0)))
        for n in range(n_segments)
    }
    return (
        rows.withColumn("length", F.length(text))
        .withColumns(length_classes)
        .withColumn(
            "probes",
            array(*[build_probe(*spec) for spec in index_specs + lookup_specs]),
        )
        .drop(*length_classes)
    )


def _find_candidate_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(key, size)`` for keys shared by an indexed segment and at least one other entry."""
    n_lines = count("*")
    n_chars = F.sum(least("length", lit(BLOCK_CHARACTERS)))
    n_blocks = ceil(greatest(sqrt(n_lines) / 8, n_chars / BLOCK_CHARACTERS))
    size = struct(n_lines.alias("lines"), n_blocks.alias("blocks"))
    return materialize(
        entries.groupBy("key")
        .agg(size.alias("size"), F.min("probe").alias("probe"))
        .where((col("size.lines") > 1) & (col("probe") <= max_edits))
        .drop("probe")
    )


def _assign_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join entries to their candidate buckets, adding ``size``. Large buckets are salted."""
    return salted_join(entries, buckets, ["key"], demand=col("size.lines"))


def _split_oversized_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Repartition oversized buckets and return the members of all buckets.

    Near duplicates stay within the edit limit after removing their shared segment and any prefix
    or suffix common to the whole bucket. The remainders are joined the same way as full lines.
    """
    is_oversized = col("size.lines") > CROWDED_LINES
    completed, oversized = [members.where(~is_oversized)], members.where(is_oversized)
    if oversized.isEmpty():
        return members
    oversized = _with_probes(oversized, "line", lit(0), max_edits).select(
        "key",
        "size",
        *_PLACE,
        "line",
        _remove_segment("line", col("probes")[col("probe")]),
    )
    for _ in range(MAX_REPARTITIONS):
        entries = materialize(
            _with_probes(
                _strip_common_affixes(oversized), "rest", col("key"), max_edits
            )
            .select(
                *_PLACE, "line", "rest", posexplode("probes").alias("probe", "piece")
            )
            .where(isnotnull("piece"))
            .select(
                "piece.key",
                "probe",
                *_PLACE,
                "line",
                _remove_segment("rest", col("piece")),
            )
            .withColumn("length", F.length("line"))
        )
        members = materialize(
            _assign_buckets(entries, _find_candidate_buckets(entries, max_edits))
        )
        completed.append(members.where(~is_oversized))
        oversized = members.where(is_oversized)
        if oversized.isEmpty():
            break
    return union_all(
        df.select("key", "size", *_PLACE, "line") for df in [*completed, oversized]
    )


def _remove_segment(text: str, segment: Column) -> Column:
    before = substring(text, 1, segment["start"])
    after = substr(text, segment["start"] + segment["width"] + 1)
    return concat(before, after).alias("rest")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    def common_prefix_length(texts: Column) -> Column:
        lowest = split(F.min(texts), "")
        highest = split(F.max(texts), "")
        char_matches = zip_with(lowest, highest, lambda a, b: a.eqNullSafe(b))
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    min_len = F.min(F.length("rest"))
    prefix_len = least(common_prefix_length(col("rest")), min_len)
    suffix_len = least(common_prefix_length(reverse("rest")), min_len - prefix_len)
    affixes = materialize(
        members.groupBy("key").agg(
            prefix_len.alias("head"), suffix_len.alias("tail"), count("*").alias("n")
        )
    )
    stripped = substr(
        "rest", col("head") + 1, F.length("rest") - col("head") - col("tail")
    )
    return salted_join(members, affixes, ["key"], demand=col("n")).withColumn(
        "rest", stripped
    )


def _find_first_matches(
    max_edits: int, rows: pa.RecordBatch, bounds: list[int]
) -> pa.RecordBatch:
    """Find each line's first earlier near duplicate in its tile. Tiles are sorted by ``_PLACE``."""
    lines = rows["line"].to_pylist()
    chunks = slice_by_bytes(rows["line"], 2**20)
    parities = np.concatenate(
        [compute_bigram_parities(lines[chunk]) for chunk in chunks]
    )
    matches = []
    for start, end in zip(bounds, bounds[1:]):
        for later in range(start + 1, end):
            n_differing = np.bitwise_count(parities[start:later] ^ parities[later])
            for earlier in start + np.flatnonzero(
                n_differing <= BITS_PER_EDIT * max_edits
            ):
                # Distance 0 is a self-match: the same line can enter a tile through two probes.
                if edits := bounded_distance(lines[later], lines[earlier], max_edits):
                    matches.append((later, earlier, edits))
                    break
    later, earlier, edits = np.array(matches, np.int32).reshape(-1, 3).T
    line_keys = rows.select(_PLACE)
    matched = line_keys.take(earlier).append_column("edits", pa.array(edits))
    matched = pa.StructArray.from_arrays(matched.columns, matched.schema.names)
    return line_keys.take(later).append_column("like", matched)
