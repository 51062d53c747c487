"""Mix corpus sources to target weights using balanced sampling (the cube method).

A source's target divided by its size is the expected number of copies of each of its documents. The
integer part is guaranteed, and the fractional part is the probability of one extra copy.
Independent sampling would deviate randomly from the target; the cube method balances the sample so
that the source's word and document counts both match their expected values.

Each source is partitioned into blocks, so it can be any size. Each block rounds the copy counts of
all but a few documents while preserving its totals exactly, and the undecided documents from many
blocks are merged in the next pass. Only numbers are shuffled, and only a source's final block
introduces rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from estiva.functions.columns import column, total
from estiva.llm import cube
from estiva.llm.corpus import select_id_and_text, pack_row, words
from estiva.operators.frames import union_all
from estiva.operators.joins import salted_join
from estiva.operators.ordered import add_row_number
from estiva.session import create_local_dataframe, materialize, scratch_space

# Approximate documents per block, and number of blocks merged into one in the next pass.
BLOCK_DOCUMENTS = 4_096
FAN_IN = 16

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_dataframe(
            sources.sparkSession, rows, "name string, weight double"
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).select(*sources.columns, coalesce("weight", lit(default)).alias("weight"))

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights to sources round-robin.

    Sources are ordered by code point, with null last.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(value) for value in weights])[
            (col("place") - 1) % len(weights)
        ]
        ranked = add_row_number(sources, [asc_nulls_last("source")])
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, allocated by weight.

    Each source is capped at ``max_repeats`` times its size. Any excess is redistributed by weight
    among the sources that are still below their cap. Sources without a positive weight are excluded.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def build_mixing_plan(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every document.

    Sizes are word counts. A source's ``taken`` total differs from its target by at most half of one
    document, usually a small one, and its copy count differs from the expected count by less than
    two. The plan is deterministic regardless of input partitioning.

    Null text has size 0, and a null source is treated as a regular source. A source with no words
    gets no copies. Rows with the same id, source and text (using null-safe equality) are sampled as
    a unit and produce one plan row, whose ``taken`` includes them all. Documents of equal size are
    processed in id order. Other columns are ignored, and empty input produces an empty plan.
    """
    plan = _plan_copies(
        _build_sampling_units(docs, id_col, text_col, source_col), config
    )
    sampled_words = col("copies") * col("size") * col("n_rows")
    return plan.select(
        "unit.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words.alias("taken"),
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each input row by its ``build_mixing_plan`` copy count, preserving all columns."""
    units = _build_sampling_units(docs, id_col, text_col, source_col)
    sampled = (
        _plan_copies(units, config).where(col("copies") > 0).select("unit", "copies")
    )
    copy_number = explode(sequence(lit(1), "copies"))
    return units.join(sampled, "unit").select("row", copy_number).select("row.*")


def _build_sampling_units(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    source = column(source_col).cast("string").alias("source")
    version = xxhash64(isnull("source"), "source", "text").alias("version")
    rows = select_id_and_text(docs, id_col, text_col, source, pack_row(docs))
    return rows.withColumn("unit", struct("doc_id", version))


def _plan_copies(units: DataFrame, config: MixConfig) -> DataFrame:
    word_count = size(words(col("text"))).cast("bigint").alias("size")
    with scratch_space(units.sparkSession) as keep:
        unit_sizes = materialize(
            units.groupBy("unit", "source", word_count).agg(count("*").alias("n_rows"))
        )
        sources = materialize(
            unit_sizes.groupBy("source").agg(
                F.sum(col("size") * col("n_rows")).alias("source_size"),
                ceil(count("*") / BLOCK_DOCUMENTS).alias("n_blocks"),
            )
        )
        sources = _with_targets(materialize(config.weights(sources)), config)
        # Wrap the key in an array for a null-safe join: arrays containing null compare equal.
        join_key = array("source")
        expected_copies = salted_join(
            unit_sizes.withColumn("key", join_key),
            sources.withColumn("key", join_key).drop("source"),
            ["key"],
        ).select(
            *unit_sizes.columns,
            "source_size",
            "target",
            "n_blocks",
            pmod(xxhash64("unit"), "n_blocks").alias("block"),
            coalesce(try_divide("target", "source_size"), lit(0.0)).alias("copies"),
        )
        max_blocks = sources.agg(F.max("n_blocks")).first()[0] or 1
        return keep(_round_copies(expected_copies, max_blocks, config.seed))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count.

    Increases the words per unit of weight until uncapped sources absorb the remaining budget.
    """
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * float(config.max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            count_if(is_capped),
            total(when(is_capped, cap)),
            # Sum as decimals so the result does not depend on aggregation order.
            total(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        prev_n_capped = n_capped
        words_per_weight = max(
            words_per_weight,
            (config.budget * n_words - capped_words) / float(uncapped_weight),
        )


def _round_copies(pending: DataFrame, max_blocks: int, seed: int) -> DataFrame:
    """Round the expected ``copies`` to integers using balanced sampling."""
    rounded_dfs = []
    is_rounded = col("copies") == floor("copies")
    while True:
        seeded = pending.withColumn(
            "seed", xxhash64("source", "block", "n_blocks", lit(seed))
        )
        sampled = materialize(
            seeded.groupBy("source", "block").applyInArrow(
                _round_block_copies, seeded.schema
            )
        )
        rounded_dfs.append(sampled.where(is_rounded))
        if max_blocks == 1:
            return union_all(rounded_dfs).withColumn(
                "copies", col("copies").cast("int")
            )
        max_blocks = -(-max_blocks // FAN_IN)
        pending = sampled.where(~is_rounded).withColumns(
            {
                "block": floor(col("block") / FAN_IN),
                "n_blocks": ceil(col("n_blocks") / FAN_IN),
            }
        )


def _round_block_copies(block: pa.Table) -> pa.Table:
    sort_keys = [
        ("size", "descending"),
        ("unit.doc_id", "ascending"),
        ("unit.version", "ascending"),
    ]
    block = block.take(pc.sort_indices(block.flatten(), sort_keys))
    rng = np.random.default_rng(block["seed"][0].as_py() % 2**64)
    inclusion_probs, base_copies = np.modf(block["copies"].to_numpy())
    n_rows = block["n_rows"].to_numpy().astype(float)
    balancing_vars = np.column_stack([block["size"].to_numpy() * n_rows, n_rows])
    cube.run_flight_phase(
        inclusion_probs, balancing_vars, BLOCK_DOCUMENTS // FAN_IN, rng
    )
    if block["n_blocks"][0].as_py() == 1:
        cube.run_landing_phase(inclusion_probs, balancing_vars, rng)
    return block.set_column(
        block.column_names.index("copies"), "copies", [base_copies + inclusion_probs]
    )
