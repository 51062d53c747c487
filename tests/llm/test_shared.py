"""Tests for shared operator behaviour: custom column names, invalid UTF-8 and join prefiltering."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from estiva.llm import bpe, prefilter, queries
from estiva.llm.language_id import fit_language_model, identify_languages
from estiva.llm.line_dedup import drop_repeated_lines
from estiva.llm.near_dedup import drop_near_duplicates
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows, collect_rows


def test_custom_column_names_and_invalid_utf8(spark):
    # The texts are deliberately invalid UTF-8; the default columns hold values that must be ignored.
    texts = [
        b"a damaged \xff line of some length",
        b"A damaged \xfe line of some length",
    ]
    rows = [(page_id, text, "decoy", 9) for page_id, text in enumerate(texts)]
    docs = table(spark, rows, "`page.id` int, body binary, text string, doc_id int")
    docs = docs.withColumn("body", col("body").cast("string"))
    column_kwargs = {"id_col": "page.id", "text_col": "body"}
    for deduplicate in (drop_repeated_lines, drop_near_duplicates):
        deduped_df = deduplicate(docs, **column_kwargs).select(
            "`page.id`", "text", "doc_id"
        )
        assert collect_rows(deduped_df) == [(0, "decoy", 9)]
    model = fit_language_model(docs, text_col="body", lang_col="text")
    assert_same_rows(
        identify_languages(docs, model, **column_kwargs),
        [(0, "decoy", 1), (1, "decoy", 1)],
    )
    encoded_df = bpe.encode(
        docs, queries.standard_vocabulary(spark), decode_again=True, **column_kwargs
    )
    expected = [text.decode(errors="replace") for text in texts]
    assert_same_rows(encoded_df.select("doc_id", "decoded"), enumerate(expected))


@pytest.mark.parametrize("n_words, most", [(1, 10_000), (2**20, 110)])
def test_join_prefilter_has_no_false_negatives(spark, monkeypatch, n_words, most):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", n_words)
    candidates = collect_rows(
        prefilter.prefilter_by_keys(
            spark.range(10_000), spark.range(0, 10_000, 100), "id"
        )
    )
    assert set(zip(range(0, 10_000, 100))) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most
