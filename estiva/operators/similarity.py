"""Match strings at edit distance 1 without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    md5,
    sequence,
    substr,
    unhex,
)

from estiva.session import get_shuffle_partitions


def find_single_edit_edges(df: DataFrame, text_col: str) -> DataFrame:
    """Return edges ``(a, b)`` whose connected components group strings chained by single edits.

    Each blocking key (``gap``) combines a position with the string left after removing zero or
    one character there. Two distinct strings share a key if and only if they differ by a single
    insertion, deletion or substitution. Strings sharing a key are linked to the smallest of them,
    so the edge count is linear in the total string length. Keys are shuffled as 128-bit hashes.
    """
    text = col(text_col)
    pos = col("_at")
    width = col("_width")
    variant = concat(left(text, pos), substr(text, pos + width + 1))
    blocking_keys = (
        df.select(text_col)
        .distinct()
        # Each string explodes into many keys, so input size underestimates the downstream work.
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_at", explode(sequence(lit(0), length(text))))
        .withColumn("_width", explode(lit([0, 1])))
        .where(pos + width <= length(text))
        .select(text.alias("a"), unhex(md5(concat_ws(":", pos, variant))).alias("gap"))
    )
    # Each key has at most one string per character of the alphabet, which bounds the window size.
    edges = blocking_keys.select(
        "a", F.min("a").over(Window.partitionBy("gap")).alias("b")
    )
    return edges.where(col("a") != col("b"))
