"""Test language identification against a Python naive Bayes reference and on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from estiva.llm import language_id, queries
from estiva.llm.language_id import NGramFeatures, fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcde", "bb": "abcdf", "cy": "абвгд"}
FEATURES = NGramFeatures(longest=3, bits=10)


def counts_by_hand(text: str) -> np.ndarray:
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    normalized = f" {' '.join(words)} "
    counts = np.zeros(2**FEATURES.bits)
    for start in range(len(normalized)):
        ngram_hash = 0
        for character in normalized[start : start + FEATURES.longest]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - FEATURES.bits] += 1
    return counts


@pytest.fixture
def training():
    rng = random.Random(0)
    languages = rng.choices(list(ALPHABETS), k=60)
    return [
        (i, generate_text(rng, 20, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def test_scores_match_naive_bayes_posteriors(cluster, training, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW", 37)
    monkeypatch.setattr(language_id, "_MAX_TASK_CELLS", 1500)
    invalid_rows = [(None, None, "aa"), (1, "abc", None), (2, "123", "zz")]
    model = fit_language_model(
        table(cluster, training + invalid_rows, SCHEMA), features=FEATURES
    )
    assert model.languages == list(ALPHABETS)

    by_language = [
        [text for _, text, lang in training if lang == name] for name in ALPHABETS
    ]
    counts = np.array([sum(map(counts_by_hand, texts)) for texts in by_language])
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    weights = np.log(
        0.99 * frequencies + 0.01 * (0.99 * frequencies.mean(axis=0) + 0.01 / 1024)
    )
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 30), "abcdABCD!7") + "a" for _ in range(40)
    ] + ["ВГД"]
    predictions = collect_rows(
        identify_languages(documents(cluster, enumerate(texts)), model).orderBy(
            "doc_id"
        )
    )
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        log_joint = np.log(
            [len(texts) for texts in by_language]
        ) + weights @ counts_by_hand(text)
        assert language == model.languages[log_joint.argmax()]
        assert score == pytest.approx(
            1 / np.exp(log_joint - log_joint.max()).sum(), abs=1e-4
        )


def test_handles_edge_case_rows_and_scores_long_texts_in_full(spark, training):
    model = fit_language_model(table(spark, training, SCHEMA))
    rng = random.Random(2)
    long_text = (
        f"{generate_text(rng, 20_000, 'abcde')} {generate_text(rng, 60_000, 'абвгд')}"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    predictions = collect_rows(
        identify_languages(documents(spark, rows), model).orderBy("doc_id")
    )
    assert predictions[:2] == [(None, "cy", 1.0)] * 2
    for text, (_, language, score) in zip(
        EDGE_CASE_TEXTS, predictions[2:], strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and score > 0
        else:
            assert (language, score) == ("und", 0)


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        table(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    assert_same_rows(
        identify_languages(documents(spark, [(1, "x")]), model), [(1, "a", 0.5)]
    )


def test_empty_inputs(spark):
    model = fit_language_model(table(spark, [], SCHEMA))
    assert collect_rows(identify_languages(documents(spark, [(1, "abc")]), model)) == [
        (1, "und", 0)
    ]
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_rejects_model_too_large_to_broadcast(spark, training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 2048)
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_model(table(spark, training, SCHEMA), features=FEATURES)


def test_document_languages(spark):
    labels = {
        row.doc_id: row.lang for row in read_table_rows(sample_dir(), "documents")
    }
    predictions = queries.document_languages(spark, sample_dir()).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
