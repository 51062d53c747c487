"""Segment stores by product mix, using k-means on their category shares.

Profiles and centroids are stored in long format, one row per category, so the job scales to any
number of stores and categories. Only a few metrics per segment are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    lower,
    max_by,
    pmod,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
)

from estiva.functions.columns import total
from estiva.operators.frames import having_values
from estiva.operators.joins import salted_join
from estiva.session import materialize, write_with_metrics, scratch_space

# Minimum distance improvement to reassign a store, so rounding errors can't cause oscillation.
_MIN_GAIN = 1e-9


def build_store_profiles(sales: DataFrame, min_lines: int) -> DataFrame:
    """Return ``(loja, n_lines, category, share)``; category is the product name's first word."""
    category = substring_index(lower("produto"), " ", 1).alias("category")
    counts = materialize(
        having_values(sales, "loja", "produto").groupBy("loja", category).count()
    )
    store_counts = counts.groupBy("loja").agg(F.sum("count").alias("n_lines"))
    eligible_stores = materialize(store_counts.where(col("n_lines") >= min_lines))
    return salted_join(counts, eligible_stores, ["loja"]).select(
        "loja", "n_lines", "category", (col("count") / col("n_lines")).alias("share")
    )


def segment_stores(
    sales: DataFrame, n_segments: int = 4, min_lines: int = 100
) -> DataFrame:
    """Return each store's ``segment`` and its ``distance`` from the segment centroid.

    All stores start in one segment. Each empty segment is seeded with a store sampled in proportion
    to its squared distance, as in k-means++. Iteration stops when no store is reassigned. Sampling
    uses hashes of the store names, so results are deterministic on any cluster.
    """
    with scratch_space(sales.sparkSession) as retain:
        profiles = materialize(build_store_profiles(sales, min_lines))
        assignments = profiles.select(
            "loja", "n_lines", lit(0).alias("segment")
        ).distinct()
        sizes = [assignments.count(), *[0] * (n_segments - 1)]
        while True:
            exp_sample = -ln(
                (pmod(xxhash64("loja", lit(sizes.count(0))), 2**32) + 0.5) / 2**32
            )
            seed_score = when(
                col("distance") > _MIN_GAIN, col("distance") ** 2 / exp_sample
            )
            assignments, (sizes, n_moved, seed_store, old_segment) = write_with_metrics(
                _reassign_stores(profiles, assignments, sizes),
                array(*[count_if(col("segment") == n) for n in range(n_segments)]),
                count_if("moved"),
                max_by("loja", seed_score),
                max_by("segment", seed_score),
            )
            if 0 in sizes and seed_store is not None:
                empty_segment = sizes.index(0)
                sizes[empty_segment], sizes[old_segment] = 1, sizes[old_segment] - 1
                new_segment = when(col("loja") == seed_store, empty_segment).otherwise(
                    col("segment")
                )
                assignments = assignments.withColumn("segment", new_segment)
            elif not n_moved:
                return retain(assignments.drop("moved"))


def _reassign_stores(
    profiles: DataFrame, assignments: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Recompute the centroids, assign each store to the nearest, and flag changes in ``moved``."""
    share, segment = col("share"), col("segment")
    active_segments = [segment_id for segment_id, size in enumerate(sizes) if size] or [
        0
    ]
    means = {segment_id: col(f"mean_{segment_id}") for segment_id in active_segments}
    assigned_profiles = profiles.join(assignments.select("loja", "segment"), "loja")
    centroids, (squared_norms, nonzero_counts) = write_with_metrics(
        assigned_profiles.groupBy("category").agg(
            count("*").alias("n_stores"),
            *[
                (total(when(segment == n, share)) / sizes[n]).alias(f"mean_{n}")
                for n in active_segments
            ],
        ),
        array(*[total(mean * mean) for mean in means.values()]),
        array(*[count_if(mean > 0) for mean in means.values()]),
    )

    def score_segment(segment_id: int, squared_norm: float, n_nonzero: int) -> Column:
        """Score a segment by Euclidean distance, including categories the store doesn't sell."""
        mean = means[segment_id]
        # With no missing categories the difference is only rounding error, which sqrt would amplify.
        missing_sum_sq = when(
            count_if(mean > 0) < n_nonzero, F.abs(squared_norm - F.sum(mean * mean))
        )
        distance = sqrt(F.sum((share - mean) ** 2) + coalesce(missing_sum_sq, lit(0)))
        move_penalty = when(segment == segment_id, 0).otherwise(
            _MIN_GAIN * (1 + segment_id / len(sizes))
        )
        return struct(
            (distance + move_penalty).alias("cost"),
            lit(segment_id).alias("segment"),
            distance.alias("distance"),
        )

    nearest = array_min(
        array(*map(score_segment, active_segments, squared_norms, nonzero_counts))
    )
    return (
        salted_join(assigned_profiles, centroids, ["category"], demand=col("n_stores"))
        .groupBy("loja", "n_lines", "segment")
        .agg(nearest.alias("nearest"))
        .withColumn("moved", col("nearest.segment") != segment)
        .select("loja", "n_lines", "nearest.segment", "nearest.distance", "moved")
    )
