"""Convert raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
materialized as Parquet for the next stage, so executor loss never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from estiva.llm import bpe
from estiva.llm.corpus import read_corpus_table
from estiva.llm.line_dedup import drop_repeated_lines
from estiva.llm.mixing import mix
from estiva.llm.near_dedup import drop_near_duplicates
from estiva.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from estiva.llm.queries import STANDARD_MIX_CONFIG, standard_vocabulary
from estiva.session import build_session, scratch_space
from estiva.sinks.store import publish


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_classifier(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that contained only duplicates.

    A line is a duplicate if it is within edit distance 2 of, or 95% similar to, an earlier line.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return mix(docs, STANDARD_MIX_CONFIG)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents and hash the decoded text.

    Returns ``(doc_id, ids, n_tokens, decoded_sha256)``.
    """
    encoded = bpe.encode(docs, standard_vocabulary(spark), decode_again=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each output once the next one is written."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with scratch_space(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )


def main() -> None:
    """Run the pipeline and publish its result as the table ``tokens``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result")
    options = parser.parse_args()
    publish(
        options.output, "tokens", run(build_session("corpus pipeline"), options.data)
    )


if __name__ == "__main__":
    main()
