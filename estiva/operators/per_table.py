"""Run one Spark job per table, isolating failures and persisting progress so runs can resume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from estiva.errors import first_line
from estiva.operators.versions import get_last_per_key
from estiva.session import run_as_completed, checkpoint, create_local_dataframe
from estiva.sinks.store import Store

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"

_ATTEMPT_SCHEMA = (
    "task string, attempt int, n_rows bigint, n_problems bigint, error string"
)


def run_per_table(
    tasks: DataFrame,
    job: Callable[[Row], tuple[int, int]],
    state_dir: str,
    max_workers: int = 8,
) -> DataFrame:
    """Call ``job`` for each row of ``tasks`` not yet recorded as successful in ``state_dir``.

    ``tasks`` has a unique ``task`` name and an ``obstacle`` column which, if set, gives a reason
    to skip the task. ``job`` returns its row count and problem count, and must be idempotent.
    Tables have different schemas, so each needs its own query plan. Up to ``max_workers`` jobs
    run concurrently, and each result is recorded as soon as the job finishes.

    Returns ``task``, ``status`` (done, failed or skipped), both counts and ``error`` for all tasks.
    """
    spark = tasks.sparkSession
    store = Store(spark, state_dir)
    tasks = checkpoint(tasks)
    attempt = len(store.current_versions())

    def run_task(task: Row) -> tuple:
        try:
            return task.task, attempt, *job(task), None
        except Exception as error:
            return task.task, attempt, None, None, first_line(error)

    succeeded = store.read("attempts", _ATTEMPT_SCHEMA).where(isnull("error"))
    pending = (
        tasks.where(isnull("obstacle"))
        .join(succeeded, "task", "anti")
        .toLocalIterator()
    )
    for results in run_as_completed(spark, run_task, pending, max_workers):
        store.append(attempts=create_local_dataframe(spark, results, _ATTEMPT_SCHEMA))

    latest = get_last_per_key(
        store.read("attempts", _ATTEMPT_SCHEMA), ["task"], ["attempt"]
    )
    run_status = when(isnull("error"), DONE).otherwise(FAILED)
    status = when(isnotnull("obstacle"), SKIPPED).otherwise(run_status)
    return tasks.join(latest, "task", "left").select(
        "task",
        status.alias("status"),
        "n_rows",
        "n_problems",
        coalesce("obstacle", "error").alias("error"),
    )
