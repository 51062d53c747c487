"""Load batches into a target, retrying failed batches or bisecting them to recover valid rows."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from estiva.operators.batches import halve_batches
from estiva.operators.frames import union_all
from estiva.session import materialize
from estiva.sinks.targets import Target

LOADED = "loaded"
LOADED_ON_RETRY = "loaded_on_retry"
DEAD_LETTER = "dead_letter"

RESCUED = "rescued"
REJECTED = "refused"


@dataclass(frozen=True)
class LoadAttempts:
    """Per-batch insert results for the first attempt and for the retry of failed batches."""

    first: DataFrame
    retry: DataFrame

    def dead_letters(self) -> DataFrame:
        """Return ``(batch_id, error)`` for the batches that failed both attempts."""
        return self.retry.where(isnotnull("error"))

    def fates(self) -> DataFrame:
        """Return each batch's ``attempts``, ``outcome``, ``first_error`` and retry ``error``."""
        was_retried = isnotnull("first_error")
        outcome = when(isnotnull("error"), DEAD_LETTER).when(
            was_retried, LOADED_ON_RETRY
        )
        return (
            self.first.withColumnRenamed("error", "first_error")
            .join(self.retry, "batch_id", "left")
            .withColumn("attempts", when(was_retried, 2).otherwise(1))
            .withColumn("outcome", outcome.otherwise(LOADED))
        )


def load_with_retry(batches: DataFrame, target: Target) -> LoadAttempts:
    """Insert all batches, then retry each failed batch once in full."""
    results = target.insert(batches)
    failed = results.where(isnotnull("error"))
    if failed.first() is None:
        return LoadAttempts(results, retry=failed)
    return LoadAttempts(
        results, retry=target.insert(batches.join(failed, "batch_id", "semi"))
    )


def load_with_bisection(batches: DataFrame, target: Target) -> DataFrame:
    """Insert all batches, bisecting and retrying failed ones until the bad rows are isolated.

    The target only needs to report failures per batch. Returns the rows of the batches that
    initially failed, with ``outcome`` (rescued or refused), ``n_splits`` and, for rejected rows,
    ``error``. All batches at the same split depth are submitted together, so there are only about
    log2(batch size) submissions regardless of how many batches fail.
    """
    has_error = isnotnull("error")
    is_single_row = col("batch_size") == 1
    attempted = materialize(
        batches.join(target.insert(batches).where(has_error), "batch_id")
    )
    results = []
    for n_splits in count():
        results.append(
            attempted.where(~has_error | is_single_row).withColumn(
                "n_splits", lit(n_splits)
            )
        )
        to_split = attempted.where(has_error & ~is_single_row).drop("error")
        if to_split.isEmpty():
            break
        halves = halve_batches(to_split)
        attempted = materialize(halves.join(target.insert(halves), "batch_id"))
    return union_all(results).withColumn(
        "outcome", when(has_error, REJECTED).otherwise(RESCUED)
    )
