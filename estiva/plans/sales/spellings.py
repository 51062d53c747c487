"""Group spelling variants of product names, so typos don't split a product in the rankings."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from estiva.operators.frames import having_values
from estiva.operators.graphs import connected_components
from estiva.operators.joins import salted_join
from estiva.operators.similarity import find_single_edit_edges
from estiva.session import checkpoint


def normalize_name(name: Column) -> Column:
    """Lowercase the name, strip accents, and trim and collapse spaces.

    Spark has no built-in Unicode decomposition, so that step uses an Arrow kernel.
    """
    decomposed = arrow_udf(_decompose, "string")(lower(name))
    return trim(regexp_replace(regexp_replace(decomposed, r"\p{M}", ""), " +", " "))


def group_similar_names(sales: DataFrame) -> DataFrame:
    """Return each distinct product name with its group's most frequent name and the group size.

    Groups are connected components of the graph that links normalized names one edit apart.
    """
    names = checkpoint(
        having_values(sales, "produto")
        .groupBy("produto")
        .count()
        .withColumn("plain", normalize_name(col("produto")))
    )
    components = connected_components(find_single_edit_edges(names, "plain"))
    grouped_names = checkpoint(
        salted_join(
            names, components.withColumnRenamed("node", "plain"), ["plain"], "left"
        ).select("produto", "count", coalesce("root", "plain").alias("root"))
    )
    groups = grouped_names.groupBy("root").agg(
        min_by("produto", struct(-col("count"), "produto")).alias("canonical_name"),
        count("*").alias("group_size"),
    )
    return salted_join(grouped_names, groups, ["root"]).select(
        "produto", "canonical_name", "group_size"
    )


def _decompose(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")
