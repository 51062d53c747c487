"""Test that the cube method preserves inclusion probabilities and totals, and mixes meet targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from estiva.llm import cube, mixing, queries
from estiva.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix,
    build_mixing_plan,
    named_weights,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, sample_dir, table
from tests.support.compare import collect_rows, read_table_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := {n: 2 * sizes[n] for n in targets if targets[n] > 2 * sizes[n]}
        ):
            return capped | targets
        capped |= over_cap


def assert_balanced(plan: list, sizes: dict[str | None, int]) -> None:
    by_source = defaultdict(list)
    targets = compute_expected_targets(sizes)
    for row in plan:
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6
        assert abs(sum(r.copies for r in rows) - sampling_rate * len(rows)) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack([rng.integers(0, 4, 60) ** 4, np.ones(60)])
    initial_probs = rng.random(60)
    draws = np.tile(initial_probs, (2000, 1))
    for probs in draws:
        cube.run_flight_phase(probs, balancing_vars, 2, rng)
    assert np.allclose(draws @ balancing_vars, initial_probs @ balancing_vars)
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() <= 2
    assert np.abs(draws.mean(axis=0) - initial_probs).max() < 0.04


def test_landing_phase_has_much_lower_error_than_independent_sampling():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.lognormal(5, 1, 50).round())[::-1]
    draws = np.full((200, 50), 0.4)
    for probs in draws:
        cube.run_landing_phase(probs, np.column_stack([sizes, np.ones(50)]), rng)
    assert set(draws.ravel()) == {0, 1}
    assert np.abs((draws - 0.4) @ sizes).mean() < 0.05 * np.sqrt(
        0.24 * (sizes**2).sum()
    )
    assert np.abs(draws.mean(axis=0) - 0.4).max() < 0.15


def test_balances_skewed_source_deterministically_over_multiple_passes(
    cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 24)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rng = random.Random(2)
    sources = ["hot"] * 8 + ["Z", "a", "é", "😀", "\uffff", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 20_000,
        *["w " * rng.randint(1, 300) for _ in range(600)],
    ]
    rows = [(i, text, rng.choice(sources)) for i, text in enumerate(texts)] + [
        (-1, "", "mute")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    plan = build_mixing_plan(
        table(cluster, rows, SCHEMA), queries.STANDARD_MIX_CONFIG
    ).collect()
    assert len(plan) == len(rows)
    assert_balanced(plan, sizes)
    rerun_df = build_mixing_plan(
        table(cluster, rows[::-1], SCHEMA).coalesce(1), queries.STANDARD_MIX_CONFIG
    )
    assert set(rerun_df.collect()) == set(plan)


def test_mix_upsamples_entire_rows(spark):
    rows = [
        (1, "a b", "twice"),
        (1, "a b", "twice"),
        (None, "c", None),
        (2, "d e f", "left out"),
    ]
    docs_df = table(spark, rows, SCHEMA)
    mixed_df = mix(docs_df, MixConfig(named_weights({"twice": 3, None: 1}), budget=5))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_rows(mixed_df.select("doc_id", "copies"))) == {
        (1, "copies"): 4,
        (None, "copies"): 2,
    }


def test_empty_input(spark):
    assert (
        collect_rows(mix(table(spark, [], SCHEMA), MixConfig(cyclic_weights(1)))) == []
    )


def test_source_mix(spark):
    sizes = Counter()
    for row in read_table_rows(sample_dir(), "documents"):
        sizes[row.source] += len(row.text.encode().split())
    plan = queries.source_mix(spark, sample_dir()).collect()
    assert_balanced(plan, sizes)
    assert sum(row.taken for row in plan) == pytest.approx(
        1.5 * sizes.total(), rel=0.002
    )
