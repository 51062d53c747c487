"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from estiva.llm import near_dedup, queries
from estiva.llm.jaccard import select_prefix_shingles
from estiva.llm.minhash import UNIVERSE_SIZE, CirculantMinHash, min_bands_for_threshold
from estiva.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_dir
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {b""}


def brute_force_near_dedup(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and b not in groups[a]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def changed(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_words):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def test_minhash_uses_circulant_shifts_and_estimates_jaccard_similarity():
    hasher = CirculantMinHash.drawn(200, seed=1)
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    left, right = hasher.signatures([values[:800], values[200:]])
    positions = hasher.scatter[values[:800] % UNIVERSE_SIZE]
    for shift in (0, 1, 999):
        assert (
            left[shift]
            == np.roll(hasher.circle[:UNIVERSE_SIZE], -shift)[positions].min()
        )
    assert (left == right).mean() == pytest.approx(0.6, abs=0.05)
    assert (1 - 0.8**5) ** min_bands_for_threshold(0.8, 1e-6) <= 1e-6


@pytest.mark.parametrize("n_cells", [1, 7, 1000])
def test_similar_sets_share_prefix_shingle_with_approximate_counts(n_cells):
    rng = random.Random(n_cells)
    sets = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(150)]
    values = np.array([value for shingle_set in sets for value in shingle_set])
    counts = np.bincount(values % n_cells)[values % n_cells]
    set_ids, prefix_shingles = select_prefix_shingles(
        values, np.array(list(map(len, sets))), counts, Fraction(4, 5)
    )
    for a, b in combinations(range(len(sets)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            assert set(prefix_shingles[set_ids == a]) & set(
                prefix_shingles[set_ids == b]
            )


@pytest.mark.parametrize("block_nodes", [200, 4])
def test_groups_match_brute_force(cluster, monkeypatch, block_nodes):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", block_nodes)
    rng = random.Random(3)
    dense_base, sparse_base, template, chain_text = (
        generate_text(rng, n) for n in (300, 120, 80, 150)
    )
    templated = [
        f"{template} {generate_text(rng, rng.randint(5, 30))}" for _ in range(60)
    ]
    texts = [
        *[changed(rng, dense_base, rng.randint(0, 2)) for _ in range(60)],
        *[changed(rng, sparse_base, rng.randint(1, 3)) for _ in range(60)],
        *templated,
        *[
            f"{text} {generate_text(rng, rng.randint(10, 30))}"
            for text in templated[:30]
        ],
        *[chain_text := changed(rng, chain_text, 2) for _ in range(20)],
        *[generate_text(rng, rng.randint(1, 40)) for _ in range(30)],
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(documents(cluster, enumerate(texts)))
    assert_same_rows(groups_df, brute_force_near_dedup(dict(enumerate(texts)), 80))


def test_edge_case_texts_and_similarity_at_threshold(cluster):
    rng = random.Random(4)
    words = generate_text(rng, 24).split()
    long_text = generate_text(rng, 60_000)
    other_words = generate_text(rng, 24).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "ONE",
            "one\ttwo",
            "One  Two ",
            "😀 äöü 漢字\x00",
            "x " * 5,
            "x " * 500,
            "x " * 4,
        ],
        *[
            " ".join(part)
            for part in (words, words[:21], other_words, other_words[:20])
        ],
        *[
            long_text,
            changed(rng, long_text, 100),
            long_text[: len(long_text) * 4 // 5],
        ],
    ]
    groups_df = find_near_duplicate_groups(
        documents(cluster, enumerate(texts, -5)), 0.85
    )
    assert_same_rows(groups_df, brute_force_near_dedup(dict(enumerate(texts, -5)), 85))


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "kept"), [(i, "kept") for i in (1, 3, 4, None)]
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_duplicate_groups(spark):
    texts = {row.doc_id: row.text for row in read_table_rows(sample_dir(), "documents")}
    assert_same_rows(
        queries.duplicate_groups(spark, sample_dir()), brute_force_near_dedup(texts, 85)
    )
