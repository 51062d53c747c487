"""Suggest a lake type from a column's name, for the columns that the type map would drop.

The model counts labels per name, per prefix (the text before the first underscore, such as ``DT``
or ``VLR``) and globally. It predicts the most frequent type for the prefix, falling back to the
global mode for unseen prefixes. A name's own counts override that prediction only when they favour
another type by a statistically significant margin.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    sqrt,
    substring_index,
    upper,
    when,
)

from estiva.functions.columns import total
from estiva.operators.frames import having_values
from estiva.operators.joins import salted_join
from estiva.plans.migration.import_rules import DEFAULT_RULES, ImportRules
from estiva.session import checkpoint
from estiva.sinks.store import Store

log = logging.getLogger(__name__)

# Vote margin, in standard deviations of a sign test, above which a name overrides its prefix.
MIN_VOTE_MARGIN = 3


def publish_suggestions(
    columns: DataFrame,
    held_out: Column,
    output: str,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``suggestions`` for unlabelled and held-out rows, plus the holdout ``accuracy``."""
    is_correct = (col("suggested_type") == col("label")).cast("int")
    with Store(columns.sparkSession, output).new_version() as version:
        version.write(suggestions=suggest_types(columns, held_out, rules))
        version.write(
            accuracy=version.read("suggestions").agg(
                count(is_correct).alias("n_held_out"), avg(is_correct).alias("accuracy")
            )
        )
    log.info(
        "on %s held-out rows the accuracy is %s", *version.read("accuracy").first()
    )
    return version.read("suggestions")


def suggest_types(
    columns: DataFrame, held_out: Column, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Train on the labelled rows that aren't held out, and suggest a type for all other rows."""
    labels = sorted(set(rules.type_map.values()))
    samples = (
        having_values(columns, "column_name")
        .withColumns({"name": upper("column_name"), "label": rules.spark_type()})
        .withColumn("held_out", isnotnull("label") & held_out)
    )
    label_counts = [
        count_if((col("label") == label) & ~col("held_out")) for label in labels
    ]
    name_votes = checkpoint(
        samples.groupBy("name")
        .agg(array(*label_counts).alias("votes"))
        .withColumn("prefix", substring_index("name", "_", 1))
    )
    summed_votes = array(*[total(col("votes")[index]) for index in range(len(labels))])
    global_votes = name_votes.agg(summed_votes).first()[0]
    prefix_votes = name_votes.groupBy("prefix").agg(summed_votes.alias("prefix_votes"))

    is_known_prefix = array_max("prefix_votes") > 0
    default_index = when(is_known_prefix, _top_label_index("prefix_votes")).otherwise(
        global_votes.index(max(global_votes))
    )
    top_votes = array_max("votes")
    default_votes = get("votes", default_index)
    is_significant = top_votes - default_votes > MIN_VOTE_MARGIN * sqrt(
        top_votes + default_votes
    )
    suggestion = get(
        lit(labels),
        when(is_significant, _top_label_index("votes")).otherwise(default_index),
    )
    model = salted_join(name_votes, prefix_votes, ["prefix"]).withColumn(
        "suggested_type", suggestion
    )
    to_predict = samples.where(col("held_out") | isnull("label"))
    return salted_join(
        to_predict, model.select("name", "suggested_type"), ["name"]
    ).drop("name")


def _top_label_index(votes_col: str) -> Column:
    """Return the index of the label with the most votes, breaking ties by lowest index."""
    return array_position(votes_col, array_max(votes_col)).cast("int") - 1
