"""Corpus table schemas and shared helpers for words, fold assignment and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    lit,
    ltrim,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)

from estiva.functions.columns import column
from estiva.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """``(doc_id, text, *more)``. Working on this, an operator can't clash with other columns."""
    return docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        replace_invalid_utf8(text_col),
        *extra_cols,
    )


def replace_invalid_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8, which occurs in crawled data, with U+FFFD and alias as ``text``."""
    return make_valid_utf8(column(text_col).cast("string")).alias("text")


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct. Use ``select("row.*")`` to unpack it."""
    return struct(*map(column, docs.columns)).alias("row")


def words(text: Column) -> Column:
    """Split the text into words, preserving order. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether the text has a word (null if null), without decoding it as a regex would."""
    return octet_length(ltrim(text, lit(" \t\n\x0b\x0c\r"))) > 0


def digest(value: Column | str) -> list[Column]:
    """Return a 128-bit fingerprint as the columns ``digest_a`` and ``digest_b``."""
    return [
        xxhash64(value).alias("digest_a"),
        xxhash64(lit(1), value).alias("digest_b"),
    ]


DIGEST_COLUMNS = ["digest_a", "digest_b"]


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign a fold using the CRC-32 of the id string modulo ``n_folds``. Null ids yield null."""
    value = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(value.cast("string")) % n_folds


def binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return ``(doc_id, good)`` for ids whose labels are all 1 or all 0, ignoring other values."""
    label = column(label_col).try_cast("double")
    return (
        labels.where(column(id_col).isNotNull() & label.isin(0, 1))
        .groupBy(column(id_col).cast("bigint").alias("doc_id"))
        .agg(avg(label).alias("share"))
        .where(col("share").isin(0, 1))
        .select("doc_id", (col("share") == 1).alias("good"))
    )
