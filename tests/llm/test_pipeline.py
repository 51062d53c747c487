"""Tests for the corpus pipeline stages, each run on the output of the previous stage."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import corpus_pipeline
from estiva.llm import long_lines
from estiva.llm.corpus import SCHEMAS, read_corpus_table
from estiva.session import create_local_dataframe, materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, sample_dir, table
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support.compare import collect_rows, read_table_rows


def collect_stage_results(spark, docs, data_dir: str) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def assert_decoded_text_matches(encoded: list, mixed: list) -> None:
    digests = [
        (r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in mixed
    ]
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        digests
    )


def test_every_stage_takes_effect(spark):
    docs = read_corpus_table(spark, sample_dir(), "documents")
    filtered, line_deduped, near_deduped, mixed, encoded = collect_stage_results(
        spark, docs, sample_dir()
    )

    retained_ids = {row.doc_id for row in filtered}
    outcomes = Counter(
        (row.quality, row.doc_id in retained_ids)
        for row in read_table_rows(sample_dir(), "labels")
    )
    assert (
        outcomes[1, True] > 20 * outcomes[1, False]
        and outcomes[0, False] > 5 * outcomes[0, True]
    )

    lines = [
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines)) and 0.85 * len(filtered) < len(
        line_deduped
    ) < len(filtered)
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    groups = brute_force_near_dedup({row.doc_id: row.text for row in line_deduped}, 80)
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        i for i, *_, is_kept in groups if is_kept
    )

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert abs(words_after / words_before - 1.5) < 0.01
    assert_decoded_text_matches(encoded, mixed)


def test_near_duplicate_with_most_lines_edited_is_removed_before_mixing(spark):
    # Synthetic texts; the near-duplicate deliberately has one word replaced in most lines.
    rng = random.Random(0)
    original, unrelated = (
        [generate_text(rng, 40).split() for _ in range(10)] for _ in range(2)
    )
    near_duplicate = original[:2] + [
        [*words[:20], "changed", *words[21:]] for words in original[2:]
    ]
    texts = [
        "\n".join(map(" ".join, lines))
        for lines in (original, unrelated, near_duplicate)
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    docs = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, sample_dir()))
    assert collect_rows(docs.orderBy("doc_id")) == rows[:2]


def test_line_dedup_does_not_broadcast_filter_from_driver(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_values.append(value)
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    line = generate_text(random.Random(1), 40)
    rows = [
        (i, text, "en", "web", len(text)) for i, text in enumerate([line, f"{line}!!!"])
    ]
    docs = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    assert (
        collect_rows(corpus_pipeline.remove_repeated_lines(spark, docs, sample_dir()))
        == rows[:1]
    )
    assert not broadcast_values


def test_lines_sharing_only_a_phrase_are_not_dedup_candidates(spark, monkeypatch):
    row_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(long_lines, "materialize", spy_materialize)
    # Synthetic lines, each containing one of a few boilerplate phrases.
    rng = random.Random(2)
    phrases = [generate_text(rng, 20)[:50] for _ in range(5)]
    texts = [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 30)}"
        for phrase in phrases * 200
    ]
    rows = [
        (i, text, "en", "web", len(text))
        for i, text in enumerate([*texts, f"{texts[7]}!!!"])
    ]
    docs = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, sample_dir())
    assert collect_rows(deduped_df.orderBy("doc_id")) == rows[:-1]
    assert max(row_counts) < len(texts) / 20


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    create_local_dataframe(spark, [], SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 50_000, "ONE"]),
        (4, "one"),
        (None, "no id"),
    ]
    docs = table(
        spark, [(i, text, None, None, None) for i, text in texts], SCHEMAS["documents"]
    )
    *_, near_deduped, mixed, encoded = collect_stage_results(spark, docs, str(tmp_path))
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        [*range(len(EDGE_CASE_TEXTS) + 1), None]
    )
    assert_decoded_text_matches(encoded, mixed)


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_local_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
