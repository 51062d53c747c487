"""Tests for text statistics against a Python reference, and for calibrated cutoff risk bounds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_contains, xxhash64

from estiva.llm import queries
from estiva.llm.quality_rules import (
    RiskControl,
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
)
from estiva.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, sample_dir, table
from tests.support.compare import (
    assert_same_rows,
    evaluate,
    collect_rows,
    read_table_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed, not base_failed


def test_only_base_rules_apply_without_labels(cluster):
    rng = random.Random(0)
    tokens = [
        "a",
        "b",
        "ab",
        "😀",
        "<#>",
        "c\u00a0d",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    repeated_phrase = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(tokens, k=rng.randint(1, 400))) for _ in range(150)],
        *[
            "x x x",
            "x x x x",
            "x " * 100_000,
            generate_text(rng, 49),
            generate_text(rng, 50),
        ],
        *[
            f"{repeated_phrase} {generate_text(rng, n)} {repeated_phrase}"
            for n in (29, 30)
        ],
    ]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, "a", "en"),
        (4, "one", None),
    ]
    result_df = apply_quality_rules(
        table(cluster, rows, SCHEMA), table(cluster, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        result_df.drop("stratum", "broken_rules"),
        [(i, *compute_expected_counts(text)) for i, text, _ in rows],
    )


def test_cutoffs_apply_only_to_strata_with_enough_labels(cluster):
    rng = random.Random(1)
    rows = []
    labels = [(None, 1), (0, None), (1, 0), (2, 1)]
    for lang, n_docs in (("en", 300), (None, 300), ("rare", 40)):
        for index in range(n_docs):
            text, is_good = generate_text(rng, rng.randint(60, 160)), index % 4 > 0
            labels.append((len(rows), int(is_good)))
            rows.append(
                (len(rows), text if is_good else text.replace(" ", "$$$ "), lang)
            )
    result_df = apply_quality_rules(
        table(cluster, rows, SCHEMA), table(cluster, labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", array_contains("broken_rules", "symbols")),
        [
            (i, is_kept := "$" not in text or lang == "rare", not is_kept)
            for i, text, lang in rows
        ],
    )


def test_risk_is_controlled_simultaneously_across_strata(spark):
    """Good texts have uniform symbol ratios; bad ones span an upper range that varies by stratum."""
    rng, rows, labels = random.Random(2), [], []
    for overlap in range(0, 200, 5):
        for index in range(1500):
            is_good = index % 5 > 2
            n_symbols = rng.randint(1 if is_good else 100 * (1000 - overlap), 100_000)
            labels.append((len(rows), is_good))
            rows.append(
                (len(rows), str(overlap), False, 20_000, 100_000, n_symbols, 0, 0)
            )
    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    stats_df = create_local_dataframe(
        spark,
        rows,
        f"doc_id long, stratum string, base_failed boolean, {counts_schema}",
    )
    stats_df = stats_df.withColumn("text_hash", xxhash64("doc_id"))
    hypothesis_tests = calibrate_cutoffs(
        stats_df,
        create_local_dataframe(spark, labels, "doc_id long, good boolean"),
        RiskControl(),
    )
    hypothesis_tests = sorted(hypothesis_tests.collect(), key=lambda test: test.p_value)
    risks = {certified: [] for certified in (True, False)}
    for test in hypothesis_tests:
        risks[test.certified].append(1 - test.cutoffs[0].cutoff)
    assert 0 < max(risks[True]) <= 0.05 < max(risks[False])
    passes_holm = [
        test.p_value * (len(hypothesis_tests) - rank) <= 0.1
        for rank, test in enumerate(hypothesis_tests)
    ]
    assert len(risks[True]) == passes_holm.index(False)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 60), (3, 200), (20, 20), (4900, 10_000), (5000, 10_000)]

    def spark_cdf(probability: float) -> list:
        return evaluate(
            spark,
            lambda kn: binomial_cdf(kn[0], kn[1], probability),
            cases,
            "array<bigint>",
        )

    def exact_cdf(k: int, n: int, n_outcomes: int) -> float:
        numerator = sum(
            math.comb(n, i) * (n_outcomes - 1) ** (n - i)
            for i in range(max(0, k - 900), k + 1)
        )
        return float(Fraction(numerator, n_outcomes**n))

    assert spark_cdf(0.5) == pytest.approx(
        [exact_cdf(k, n, 2) for k, n in cases], rel=1e-8
    )
    assert spark_cdf(0.05)[:4] == pytest.approx(
        [exact_cdf(k, n, 20) for k, n in cases[:4]], rel=1e-8
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            apply_quality_rules(
                table(spark, [], SCHEMA), table(spark, [(1, 1)], LABELS_SCHEMA)
            )
        )
        == []
    )


def test_rule_verdicts(spark):
    true_labels = {
        row.doc_id: row.quality for row in read_table_rows(sample_dir(), "labels")
    }
    results = queries.rule_verdicts(spark, sample_dir()).collect()
    assert not any(row.kept for row in results if row.base_failed)
    outcomes = Counter(
        (true_labels.get(row.doc_id), row.kept)
        for row in results
        if not row.base_failed
    )
    assert (
        outcomes[1, False] <= 0.05 * outcomes[1, True]
        and outcomes[0, False] > outcomes[1, False]
    )
