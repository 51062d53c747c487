"""Text statistics for quality rules, computed over each full text in the JVM without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from estiva.functions.columns import evaluate_once
from estiva.llm.corpus import WORD_PATTERN, words

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_LOW_BITS_MASK = 2**32 - 1


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``COUNT_COLUMNS``, which are all 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines that contain a
    word and duplicate an earlier line. ``n_repeat_words`` counts the words covered by any repeated
    word trigram, including its first occurrence.
    """
    other_cols = [name for name in df.columns if name != "text"]
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = [
        size("words"),
        length(concat_ws("", "words")),
        regexp_count(text, lit(SYMBOL_PATTERN)),
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("words")),
    ]
    return df.withColumns({"words": words(text), "lines": lines}).select(
        *other_cols,
        *[expr.cast("bigint").alias(name) for name, expr in zip(COUNT_COLUMNS, counts)],
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n).

    All n-grams are first sorted as integers, with a hash in the high bits and the position in the
    low bits. Only the few with equal hashes are then sorted by text, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    hashed = transform(
        sequence(lit(0), size(tokens) - WINDOW_WORDS),
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _entries_with_duplicate_keys(
        hashed, lambda entry: shiftright(entry, 32)
    )
    ngrams = transform(
        transform(
            candidates, lambda entry: entry.bitwiseAND(_LOW_BITS_MASK).cast("int")
        ),
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    starts = _entries_with_duplicate_keys(ngrams, lambda entry: entry["words"])["start"]
    covered = flatten(
        transform(starts, lambda pos: sequence(pos, pos + WINDOW_WORDS - 1))
    )
    return when(size(tokens) > WINDOW_WORDS, size(array_distinct(covered))).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting entries must make equal keys adjacent."""
    return evaluate_once(
        sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, i: (key(get(sorted_entries, i - 1)) == key(entry))
            | (key(get(sorted_entries, i + 1)) == key(entry)),
        ),
    )
