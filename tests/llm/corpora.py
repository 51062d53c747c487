"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from estiva.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "\u00a0",
    "😀 ÄÖÜ 漢字\x00",
    "12 + 3",
]

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "block col copies count digest_a first ids kept key label length line line_no node place rank"
    " removed root row score size spans stratum target term tile unit version weight words a.b"
).split()


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate random words separated by single spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, list(rows), schema).repartition(3)
    extra_columns = [
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` plus the ``CLASHING_NAMES`` columns."""
    return table(spark, rows, "doc_id bigint, text string")
