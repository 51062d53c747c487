"""Tests for the byte-level quality classifier: gradients, input coverage and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from estiva.llm import quality_classifier, queries
from estiva.llm.quality_classifier import (
    FILTER_WIDTH,
    ByteNetwork,
    Chunks,
    TrainingConfig,
    drop_low_quality,
    fit_quality_classifier,
    quality_score,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.compare import collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
SHORT_TRAINING = TrainingConfig(max_steps=120)


@pytest.fixture(scope="module")
def examples() -> tuple[list, list]:
    """Return synthetic documents and labels, with every third document corrupted by symbols."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(5, 90)) for _ in range(120)]
    rows = [
        (i, text if i % 3 else text.replace(" ", "### "))
        for i, text in enumerate(texts)
    ]
    return rows, [(i, int(i % 3 > 0)) for i, _ in rows]


@pytest.fixture(scope="module")
def network(spark, examples) -> ByteNetwork:
    rows, labels = examples
    return fit_quality_classifier(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        training=SHORT_TRAINING,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *[rng.normal(0, 0.2, w.shape) for w in ByteNetwork.untrained(rng).weights()]
    )
    texts = pa.array([generate_text(random.Random(0), 120), "é", ""])
    labels = np.array([1, 0, 1])
    chunks = Chunks.of(texts)
    gradients = network.gradients(
        chunks, np.arange(len(chunks.starts)), chunks.bounds, labels
    )
    for weights, gradient in zip(network.weights(), gradients):
        step = rng.normal(0, 1e-5, weights.shape)
        losses = []
        for delta in (step, -2 * step, step):
            weights += delta
            losses.append(
                -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


@pytest.mark.parametrize("size", [4, 255, 256, 257, 496, 497, 5000])
def test_convolution_windows_cover_every_byte_ngram(size):
    data = random.Random(size).randbytes(size)
    windows = Chunks.of(pa.array([data])).windows(slice(None)).reshape(-1, FILTER_WIDTH)
    ngrams = {tuple(data[i : i + FILTER_WIDTH]) for i in range(size - FILTER_WIDTH + 1)}
    assert {
        window for window in map(tuple, windows.tolist()) if max(window) < 256
    } == ngrams


def test_drop_low_quality_scores_full_text_and_preserves_columns(spark, network):
    rng = random.Random(1)
    clean_text, noisy_text = generate_text(rng, 60_000), generate_text(
        rng, 60_000
    ).replace(" ", "### ")
    docs = documents(
        spark,
        [
            (1, clean_text[:9000] + noisy_text),
            *[(None, noisy_text[:9000] + clean_text)] * 2,
        ],
    )
    filtered_df = drop_low_quality(docs, network)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df.select("doc_id", "score")) == [(None, "score")] * 2


def test_score_is_independent_of_other_rows(spark, network):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS)).orderBy("doc_id")
    scores = [
        score
        for (score,) in collect_rows(docs.select(quality_score(col("text"), network)))
    ]
    assert scores == [
        network.probabilities(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    ]
    assert all(0 <= score <= 1 for score in scores)


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    cluster, examples, network
):
    rows, labels = examples
    docs = documents(
        cluster, rows[::-1] + rows[:9] + [(None, "x"), (500, "y"), (501, None)]
    )
    labels = table(
        cluster,
        labels * 2 + [(None, 1), (500, 0), (500, 1), (501, None), (9999, 1)],
        LABELS_SCHEMA,
    )
    retrained = fit_quality_classifier(docs, labels, training=SHORT_TRAINING)
    assert all(map(np.array_equal, retrained.weights(), network.weights()))


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_documents=7), TrainingConfig(max_bytes=2000)]
)
def test_training_sample_respects_size_limits(spark, examples, monkeypatch, training):
    captured_args = []
    monkeypatch.setattr(
        quality_classifier, "_descend", lambda _, *args: captured_args.extend(args)
    )
    rows, labels = examples
    fit_quality_classifier(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA), training=training
    )
    assert 0 < len(captured_args[1]) <= training.max_documents
    assert np.count_nonzero(captured_args[0].data) <= training.max_bytes


def test_empty_tables(spark):
    network = fit_quality_classifier(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert network.probabilities(pa.array(["anything"])).tolist() == [0.5]
    assert collect_rows(drop_low_quality(documents(spark, []), network)) == []


def test_quality_scores(spark):
    true_labels = {
        row.doc_id: row.quality for row in read_table_rows(sample_dir(), "labels")
    }
    results = queries.quality_scores(spark, sample_dir()).collect()
    assert len(results) == len(read_table_rows(sample_dir(), "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(row.predicted == (row.score >= 0.3) for row in results)
    for label, min_recall in ((1, 0.95), (0, 0.7)):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
