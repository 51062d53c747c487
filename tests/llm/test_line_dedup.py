"""Test line deduplication against a brute-force pairwise comparison of lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estiva import filesystem, session
from estiva.llm import line_dedup, long_lines, prefilter, queries, segments
from estiva.llm.arrays import flatten_code_points
from estiva.llm.edit_distance import (
    BITS_PER_EDIT,
    bounded_distance,
    bounded_distances,
    compute_bigram_parities,
)
from estiva.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from estiva.session import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_dir
from tests.support.compare import collect_rows, read_table_rows

WHITESPACE = " \t\n\x0b\x0c\r"


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        inserted = rng.choice(["", rng.choice(alphabet)])
        n_deleted = rng.randint(0, 1)
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_chars: int, percent: int = 5
) -> list[tuple]:
    first_seen, result = {}, []
    for doc_id, text in enumerate(texts):
        retained, removed = [], []
        for line_no, line in enumerate(text.split("\n")):
            near_matches = (
                (*location, edits)
                for other, location in first_seen.items()
                if min(len(line), len(other)) >= min_chars
                for limit in [
                    max(max_edits, max(len(line), len(other)) * percent // 100)
                ]
                if abs(len(line) - len(other)) <= limit
                if (edits := levenshtein(line, other)) <= limit
            )
            first_match = None
            if line.strip(WHITESPACE):
                first_match = (
                    (*first_seen[line], 0)
                    if line in first_seen
                    else next(near_matches, None)
                )
                first_seen.setdefault(line, (doc_id, line_no))
            if first_match:
                removed.append((line_no, *first_match))
            else:
                retained.append(line)
        result.append((doc_id, "\n".join(retained), line_no + 1, removed))
    return result


def outcome(spark, rows, *args, **kwargs) -> list[tuple]:
    result_df = deduplicate_lines(documents(spark, rows), *args, **kwargs)
    result_rows = collect_rows(result_df.orderBy("doc_id", "text"))
    return [
        (*row[:3], [tuple(entry.values()) for entry in row[3]]) for row in result_rows
    ]


@settings(max_examples=2000, deadline=None)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 6))
def test_bounded_distance_matches_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert bounded_distance(a, b, limit) == (distance if distance <= limit else None)
    left, right = compute_bigram_parities([a, b]).tolist()
    assert (left ^ right).bit_count() <= BITS_PER_EDIT * distance


@pytest.mark.parametrize("letters", ["a", "ab", "abcdé😀"])
def test_vectorized_distances_match_scalar_distances(letters):
    # Synthetic lines with injected edits.
    rng, lines, limits = random.Random(5), [], []
    for _ in range(600):
        line = "".join(rng.choices(letters, k=rng.randint(0, 400)))
        edited = apply_random_edits(
            rng, line[rng.choice([0, 0, 70]) :], rng.randint(0, 160), "abx"
        )
        lines += rng.sample([line, edited], 2)
        limits.append(
            max(bounded_distance(line, edited, 600) + rng.choice([-1, 0, 0, 1, 9]), 0)
        )
    left, right = np.arange(len(lines)).reshape(-1, 2).T
    actual = bounded_distances(
        *flatten_code_points(pa.array(lines)), left, right, np.array(limits)
    )
    expected = list(map(bounded_distance, lines[::2], lines[1::2], limits))
    assert [None if distance < 0 else distance for distance in actual] == expected


@pytest.mark.parametrize("percent", [0, 5])
@pytest.mark.parametrize("max_edits, min_chars", [(0, 0), (1, 0), (2, 20), (3, 2)])
def test_line_dedup_matches_brute_force(cluster, max_edits, min_chars, percent):
    rng = random.Random(max_edits)
    alphabet = "abcé😀 "
    bases = [
        "".join(rng.choices(alphabet, k=n))
        for n in (1, 3, 5, 15, 16, 20, 21, 32, 36, 63, 64)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 5), alphabet)
        for _ in range(300)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    actual = outcome(
        cluster, enumerate(texts), max_edits, min_chars, edit_percent=percent
    )
    assert actual == brute_force_line_dedup(texts, max_edits, min_chars, percent)


def test_removes_long_lines_within_five_percent_edit_distance(spark):
    # Synthetic lines, corrupted with a character that adds exactly one edit per occurrence.
    rng, texts, expected = random.Random(3), [], []

    def add_pair(line: str, edited: str, edits: int) -> None:
        is_near_duplicate = edits <= max(2, max(len(line), len(edited)) // 20)
        expected.extend([[], [(0, len(texts), 0, edits)] if is_near_duplicate else []])
        texts.extend(rng.sample([line, edited], 2))

    for length in (
        56,
        57,
        59,
        60,
        63,
        64,
        79,
        80,
        127,
        128,
        247,
        380,
        919,
        2_047,
        2_048,
        9_000,
    ):
        for n_replaced, max_edits in ((1, length // 20), (0, length // 19)):
            for edits in (max_edits, max_edits + 1):
                for gap in (1, 14, 18, length // edits):
                    line = edited = generate_text(rng, length)[:length]
                    for edit_index in reversed(range(edits)):
                        pos = edit_index * min(gap, length // edits)
                        edited = f"{edited[:pos]}😀{edited[pos + n_replaced :]}"
                    add_pair(line, edited, edits)
    for n_words in (40, 150, 1_000):
        words = generate_text(rng, n_words).split()
        edited = [
            "X" * len(word) if i % 40 == 7 else word for i, word in enumerate(words)
        ]
        add_pair(" ".join(words), " ".join(edited), "".join(edited).count("X"))
    assert [row[3] for row in outcome(spark, enumerate(texts))] == expected


def test_finds_match_after_many_false_positive_candidates(cluster, monkeypatch):
    for name, value in {
        "FIRST_CANDIDATES": 1,
        "BLOCK_ENTRIES": 10,
        "CAPACITY": 400,
    }.items():
        monkeypatch.setattr(long_lines, name, value)
    # Synthetic lines with injected edits.
    rng = random.Random(4)
    bases = [generate_text(rng, 30)[:64], generate_text(rng, 40)[:104], "ab" * 40]
    texts = [
        apply_random_edits(rng, base, rng.randint(2, 9), "abc") for base in bases * 40
    ]
    assert outcome(cluster, enumerate(texts)) == brute_force_line_dedup(texts, 2, 20)


@pytest.mark.parametrize("percent", [1, 5, 25])
def test_finds_matches_with_edits_spread_across_line(spark, percent):
    # Synthetic lines drawn from disjoint alphabets, with injected edits.
    rng = random.Random(percent)
    texts = []
    expected = []
    for pair_index in range(1_500):
        alphabet = [chr(0x4E00 + 12 * pair_index + offset) for offset in range(12)]
        length = rng.randint(100 // percent, 1_200 // percent)
        line = edited = "".join(rng.choices(alphabet, k=length))
        n_edits = length * percent // 100
        for slot in sorted(rng.sample(range(n_edits + 1), n_edits), reverse=True):
            pos = int((slot + rng.random()) * length / (n_edits + 1))
            inserted, n_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
            edited = edited[:pos] + inserted + edited[pos + n_deleted :]
        edits = bounded_distance(line, edited, n_edits)
        expected += [[], [(0, len(texts), 0, edits)]]
        texts += rng.sample([line, edited], 2)
    actual = outcome(spark, enumerate(texts), 0, 0, edit_percent=percent)
    assert [row[3] for row in actual] == expected


def test_does_not_materialize_non_matching_pairs(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(long_lines, "materialize", materialize_spy)
    # Synthetic lines with a common prefix followed by the same words in random order.
    rng = random.Random(6)
    prefix = generate_text(rng, 20)
    words = generate_text(rng, 40).split()
    texts = [" ".join([prefix, *rng.sample(words, len(words))]) for _ in range(300)]
    actual = outcome(spark, enumerate([*texts, texts[-1] + "!!!"]))
    assert [row[3] for row in actual] == [[]] * 300 + [[(0, 299, 0, 3)]]
    assert max(row_counts) < 20 * len(texts)


@pytest.mark.parametrize("crowded_segments", [3, 2_048])
def test_finds_near_duplicates_among_lines_with_shared_phrases(
    cluster, monkeypatch, crowded_segments
):
    monkeypatch.setattr(segments, "CROWDED_SEGMENTS", crowded_segments)
    # Synthetic lines built from a few shared phrases, plus copies with injected edits.
    rng = random.Random(8)
    phrases = [generate_text(rng, 12)[:36] for _ in range(5)]
    lines = ["".join(rng.choices(phrases, k=6)) for _ in range(200)]
    lines += [
        apply_random_edits(rng, line, rng.randint(8, 16), "xyz") for line in lines[:80]
    ]
    texts = rng.sample(sorted(set(lines)), len(set(lines)))
    expected = [
        [
            (0, doc_id, 0, edits)
            for doc_id, other in enumerate(texts[:index])
            if (
                edits := bounded_distance(line, other, max(len(line), len(other)) // 20)
            )
        ][:1]
        for index, line in enumerate(texts)
    ]
    assert sum(map(len, expected)) > 40
    assert [row[3] for row in outcome(cluster, enumerate(texts))] == expected


def test_joins_only_candidate_lines_to_tiles(cluster, monkeypatch):
    dataframe_cls = type(cluster.range(0))
    joined_counts = []
    original_join = dataframe_cls.join

    def join_spy(left, right, *args):
        if "tile" in left.columns and "line" in right.columns:
            joined_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    rng = random.Random(9)
    texts = [generate_text(rng, 30) for _ in range(500)]
    actual = outcome(cluster, enumerate([*texts, texts[70] + "!!!"]))
    assert [row[3] for row in actual] == [[]] * 500 + [[(0, 70, 0, 3)]]
    assert joined_counts == [2]


def test_scans_input_once_to_find_duplicates_and_once_to_remove_them(cluster):
    rows_read = cluster.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rng = random.Random(10)
    unique_lines = [generate_text(rng, 30) for _ in range(20)]
    docs_df = documents(
        cluster, enumerate(f"{line}\nfooter" for line in unique_lines)
    ).select("doc_id", "text")
    actual = deduplicate_lines(docs_df.mapInArrow(count_rows, docs_df.schema)).collect()
    assert [row.text for row in sorted(actual)] == [
        f"{unique_lines[0]}\nfooter",
        *unique_lines[1:],
    ]
    assert rows_read.value == 2 * len(unique_lines)


def test_duplicates_across_batches_reference_first_occurrence(cluster):
    rng = random.Random(11)
    lines = ["menu"] * 12 + [
        generate_text(rng, n_words) for n_words in (1, 2, 5, 6, 14, 15)
    ]
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(60)]
    rows = [*enumerate(texts), *enumerate(texts[:10])]
    with session.settings(
        cluster, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = outcome(cluster, rng.sample(rows, len(rows)))
    expected = brute_force_line_dedup(texts, 2, 20)
    assert actual == sorted(expected + expected[:10])


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_exclude_keys_drops_exactly_the_given_keys(cluster, monkeypatch, bitmap_words):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", bitmap_words)
    df = cluster.range(-200, 200).union(cluster.range(2**33, 2**33 + 200))
    filtered_df = prefilter.exclude_keys(df, df.where("id % 3 = 0"), "id")
    keys = [*range(-200, 200), *range(2**33, 2**33 + 200)]
    assert sorted(row.id for row in filtered_df.collect()) == [
        key for key in keys if key % 3
    ]


def test_distinguishes_characters_with_same_trailing_byte(spark):
    # Synthetic lines with injected edits. In UTF-8 both characters end in the byte A9.
    line = "".join(random.Random(12).choices("éüñ", k=200))
    texts = [line, line.replace("é", "ũ"), line.replace("é", "ũ", 10)]
    assert [row[3] for row in outcome(spark, enumerate(texts))] == [
        [],
        [],
        [(0, 0, 0, 10)],
    ]


def test_finds_all_matches_in_skewed_buckets(cluster, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 6)
    rng = random.Random(1)
    base = generate_text(rng, 7)
    texts = [
        *[
            f"Order number {rng.randrange(10 ** rng.randint(4, 6))} was sent"
            for _ in range(150)
        ],
        *[apply_random_edits(rng, base, rng.randint(2, 5), "xyz") for _ in range(80)],
        *[
            apply_random_edits(rng, "ab" * 14, rng.randint(1, 5), "abc")
            for _ in range(40)
        ],
    ]
    assert outcome(cluster, enumerate(texts)) == brute_force_line_dedup(texts, 2, 20)


def test_supports_shared_directory_accessible_only_to_spark(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "opens_in_python", lambda *_: False)
    line = generate_text(random.Random(7), 40)
    actual = outcome(spark, enumerate([line, f"123{line}"]))
    assert [row[3] for row in actual] == [[], [(0, 0, 0, 3)]]


def test_edge_case_rows(cluster):
    long_line = generate_text(random.Random(2), 60_000)
    line = "a line that several of these rows have"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"x{long_line}y"),
        (21, f"{long_line}z\nend"),
        (22, f"{line}\n\n{line}!\n"),
        (22, f"{line}\n\n{line}!\n"),
        (23, f"{line}\nfirst"),
        (23, f"second\n{line}"),
        (None, line),
    ]
    unchanged_rows = [
        (i, t, 0 if t is None else t.count("\n") + 1, [])
        for i, t in enumerate(EDGE_CASE_TEXTS)
    ]
    assert outcome(cluster, rows) == [
        (None, line, 1, []),
        *unchanged_rows,
        (20, f"x{long_line}y", 1, []),
        (21, "end", 2, [(0, 20, 0, 2)]),
        *[(22, f"{line}\n\n", 4, [(2, 22, 0, 1)])] * 2,
        (23, "first", 2, [(0, 22, 0, 0)]),
        (23, "second", 2, [(1, 22, 0, 0)]),
    ]


def test_empty_input(spark):
    assert outcome(spark, []) == []


def test_drop_repeated_lines_preserves_other_columns_and_already_empty_texts(spark):
    docs_df = documents(
        spark, enumerate(["same\nown", "same\n", "same\nmore", "", None])
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(
        deduped_df.select("doc_id", "text", "removed", "`a.b`").orderBy("doc_id")
    ) == [
        (doc_id, text, "removed", "a.b")
        for doc_id, text in [(0, "same\nown"), (2, "more"), (3, ""), (4, None)]
    ]


def test_texts_without_repeated_lines(spark):
    lines = {
        row.doc_id: row.text.split("\n")
        for row in read_table_rows(sample_dir(), "documents")
    }
    result = collect_rows(queries.texts_without_repeated_lines(spark, sample_dir()))
    remaining = [
        line
        for _, text, _, _ in result
        for line in text.split("\n")
        if line.strip(WHITESPACE)
    ]
    assert len(result) == len(lines) and len(remaining) == len(set(remaining))
    near_duplicates = [
        (doc_id, entry)
        for doc_id, _, _, removed in result
        for entry in removed
        if entry["edits"]
    ]
    assert near_duplicates
    for doc_id, entry in near_duplicates:
        line_no, match_doc_id, match_line_no, edits = entry.values()
        assert (match_doc_id, match_line_no) < (doc_id, line_no)
        pair = lines[doc_id][line_no], lines[match_doc_id][match_line_no]
        assert bounded_distance(*pair, max(2, max(map(len, pair)) // 20)) == edits
