"""Tests for top-k search against a brute-force reference that sorts all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from estiva.llm import sorted_lists, top_k_search as search_module
from estiva.llm.sorted_lists import NOBODY, top_k
from estiva.llm.top_k_search import quantise, top_k_search
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows, evaluate, collect_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return result


@pytest.mark.parametrize("extent", [0, 1, 40, 10**5, 10**9])
@pytest.mark.parametrize("n_rows, k", [(1, 3), (4, 9), (300, 1), (300, 7)])
def test_top_k_matches_brute_force_including_ties(monkeypatch, extent, n_rows, k):
    monkeypatch.setattr(sorted_lists, "RUN_LENGTH", 128)
    vectors = np.random.default_rng(k).integers(-extent, extent + 1, (n_rows, 6))
    query_ids = np.arange(0, n_rows, 7)
    indices, scores = top_k(vectors[query_ids], vectors, query_ids, k)
    actual = [
        (query_ids[q], r + 1, indices[q, r], scores[q, r])
        for q, r in np.argwhere(indices != NOBODY)
    ]
    assert actual == brute_force_top_k(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), k
    )


def test_scan_stops_early_when_remaining_rows_cannot_reach_top_k(monkeypatch):
    scanned_batches = []
    original_read_in_step = sorted_lists.read_in_step

    def spy_read_in_step(lists):
        for bounds in original_read_in_step(lists):
            scanned_batches.append(bounds)
            yield bounds

    monkeypatch.setattr(sorted_lists, "read_in_step", spy_read_in_step)
    vectors = np.arange(1000)[:, None] + np.random.default_rng(0).integers(
        0, 5, (1000, 4)
    )
    indices, _ = top_k(np.ones((1, 4), int), vectors, np.array([NOBODY]), 3)
    assert (
        indices[0].tolist()
        == np.argsort(-vectors.sum(axis=1), kind="stable")[:3].tolist()
    )
    assert len(scanned_batches) == 1


def test_multiple_shards_and_blocks_with_edge_case_rows(cluster, monkeypatch):
    monkeypatch.setattr(search_module, "SHARD_VALUES", 200)
    monkeypatch.setattr(search_module, "BLOCK_VALUES", 60)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (120, 4)).tolist(), -20)
    )
    vectors |= {i: [3, 3, 3, 3] for i in range(200, 260)} | {
        300: [],
        305: [9],
        310: [1] * 6,
    }
    invalid_rows = [
        (400, None),
        (405, [1, None, 2, 3]),
        (None, [9] * 4),
        (305, [8]),
        (200, [3] * 4),
    ]
    vectors_df = table(cluster, [*vectors.items(), *invalid_rows], SCHEMA)
    result_df = top_k_search(vectors_df.where(col("vec_id") % 5 == 0), vectors_df, 10)
    assert_same_rows(
        result_df, brute_force_top_k(vectors, [i for i in vectors if i % 5 == 0], 10)
    )


def test_fewer_than_k_rows_and_empty_inputs(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 5, exclude_self=False),
        [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)],
    )
    assert (
        collect_rows(top_k_search(vectors_df, empty_df, 5))
        == collect_rows(top_k_search(empty_df, vectors_df, 5))
        == []
    )


def test_quantise(spark):
    vectors = [[0.5, -0.001, 1e30], [math.nan, math.inf, -math.inf, None], None]
    assert evaluate(
        spark, lambda vector: quantise(vector, 64), vectors, "array<float>"
    ) == [
        [32, -1, 2**63 - 1],
        [None] * 4,
        None,
    ]
