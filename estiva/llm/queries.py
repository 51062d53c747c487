"""Predefined queries that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from estiva.llm import bpe
from estiva.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from estiva.llm.corpus import assign_fold, read_corpus_table
from estiva.llm.identifiers import IDENTIFIERS
from estiva.llm.language_id import fit_language_model, identify_languages
from estiva.llm.line_dedup import deduplicate_lines
from estiva.llm.mixing import MixConfig, cyclic_weights, build_mixing_plan
from estiva.llm.near_dedup import find_near_duplicate_groups
from estiva.llm.quality_classifier import (
    DEFAULT_THRESHOLD,
    fit_quality_classifier,
    quality_score,
)
from estiva.llm.quality_rules import apply_quality_rules
from estiva.llm.sanitisation import TERM, sanitise
from estiva.llm.top_k_search import quantise, top_k_search

TOKENIZER_FILE = "byte_bpe_50k.json"
STANDARD_MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), budget=1.5, max_repeats=2)


def standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_vocabulary(spark, f"{directory.rstrip('/')}/{TOKENIZER_FILE}")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding.

    Embeddings are quantised in steps of 1/64.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within two edits of, or 95% similar to, an earlier line."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's certified cutoffs."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% five-word shingle similarity."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4).eqNullSafe(2)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifiers, revealing terms and the hash of its sanitised text."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM.name)
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind.name) for kind in IDENTIFIERS],
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(TERM.name),
        sha2(coalesce("text", lit("")), 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a data mix with a budget of 1.5x the corpus size."""
    plan = build_mixing_plan(
        read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX_CONFIG
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in one of five folds are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    score = quality_score(col("text"), fit_quality_classifier(docs, labels))
    return docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, standard_vocabulary(spark), decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
