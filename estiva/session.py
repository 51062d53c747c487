"""Spark session setup, shared cluster storage and persistence of intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from itertools import chain, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from estiva import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Dates, JSON and keys cost much more to compute than their compressed size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and per-table jobs repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Writer options for tables with high-cardinality columns that aren't used in filters.
PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


class _ScratchState(threading.local):
    """Tracks the intermediate result folders created in a thread's innermost ``scratch_space``."""

    folders: list[str] | None = None

    def __reduce__(self) -> tuple:
        # Closures serialized to executors may reference this object, but don't need its state.
        return _ScratchState, ()


_scratch_state = _ScratchState()


def build_session(
    app_name: str = "estiva", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on them."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="estiva-")
        filesystem.delete_dir_on_exit(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared folder for one run of ``job_name``."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/estiva/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation after executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if _scratch_state.folders is not None:
        rdd = checkpointed._jdf.queryExecution().analyzed().rdd()
        _scratch_state.folders.append(rdd.getCheckpointFile().get())
    return checkpointed


def checkpoint_with_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and sort order metadata for the planner."""
    # With adaptive query execution enabled, a checkpoint loses this metadata.
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows)


def clustered(rows: DataFrame, key: str) -> DataFrame:
    """Partition, sort and checkpoint by ``key`` so joins and aggregations on it need no shuffle."""
    return checkpoint_with_partitioning(rows.repartition(key).sortWithinPartitions(key))


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to an intermediate Parquet table and read it back.

    The write costs slightly more than ``checkpoint``, but enables column pruning and gives Spark
    accurate size statistics, so joins broadcast the table exactly when it is small. Upstream
    shuffle files are released immediately. The table's folder is deleted when the enclosing
    ``scratch_space`` exits, or otherwise on application exit. Filters on ``partition_by`` columns
    use partition pruning. ``options`` are passed to the Parquet writer.
    """
    return _write_intermediate(
        rows, _scratch_state.folders, partition_by, **(options or {})
    )


def write_with_metrics(
    rows: DataFrame,
    *aggregates: Column,
    write: Callable[[DataFrame], Result] = materialize,
) -> tuple[Result, list]:
    """Return the result of ``write(rows)`` and the aggregate values observed in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    result = write(rows.observe(observation, *metrics))
    return result, list(observation.get.values())


def create_paged_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str,
    page_size: int = 2_000,
) -> DataFrame:
    """Create a DataFrame from driver-side rows, loading them one page at a time."""
    row_iter = iter(rows)
    first_page = list(islice(row_iter, page_size))
    if len(first_page) < page_size:
        return create_local_dataframe(spark, first_page, schema)
    pages = chain([first_page], iter(lambda: list(islice(row_iter, page_size)), []))
    with _intermediate_folder(spark, _scratch_state.folders) as path:
        for page in pages:
            create_local_dataframe(spark, page, schema).coalesce(1).write.parquet(
                path, mode="append"
            )
    return spark.read.schema(schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables and checkpoints created in the block on exit.

    Yields a function that materializes a result in the outer scope, so it outlives the block.
    """
    outer_folders = _scratch_state.folders
    inner_folders = []
    _scratch_state.folders = inner_folders
    try:
        yield lambda result: _write_intermediate(result, outer_folders)
    finally:
        _scratch_state.folders = outer_folders
        for folder in inner_folders:
            filesystem.delete_dir(spark, folder)


def _write_intermediate(
    rows: DataFrame,
    scope: list[str] | None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    spark = rows.sparkSession
    with _intermediate_folder(spark, scope) as path:
        with settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            rows.write.options(**options).parquet(
                path, partitionBy=list(partition_by) or None
            )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _intermediate_folder(spark: SparkSession, scope: list[str] | None) -> Iterator[str]:
    path = new_run_folder(spark, "intermediate")
    try:
        yield path
    finally:
        if scope is None:
            filesystem.delete_dir_on_exit(spark, path)
        else:
            scope.append(path)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Only the thread that changed one restores it."""
    previous = {
        name: old
        for name, new in changes.items()
        if (old := spark.conf.get(name)) != new
    }
    for name in previous:
        spark.conf.set(name, changes[name])
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_struct_array(pa.array(rows, to_arrow_type(struct_type)))
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 8,
) -> list[Result]:
    """Submit one Spark action per item, ``limit`` at a time, so that small jobs overlap."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(_inherit_thread_context(spark, action), item) for item in items
        ]
        return [future.result() for future in futures]


def run_as_completed(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 8,
) -> Iterator[list[Result]]:
    """Like ``run_concurrently``, but consume items lazily and yield results as they complete.

    An error stops further submissions and is raised after the remaining results are yielded.
    """
    item_iter, pending, done, errors = iter(items), set(), set(), []
    with ThreadPoolExecutor(limit) as pool:
        while True:
            errors += [future.exception() for future in done if future.exception()]
            next_items = islice(item_iter, 0 if errors else 2 * limit - len(pending))
            pending |= {
                pool.submit(_inherit_thread_context(spark, action), item)
                for item in next_items
            }
            if results := [
                future.result() for future in done if not future.exception()
            ]:
                yield results
            if not pending:
                break
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
    if errors:
        raise errors[0]


def _inherit_thread_context(
    spark: SparkSession, action: Callable[[Item], Result]
) -> Callable[[Item], Result]:
    """Wrap ``action`` to run in another thread with this thread's job group and scratch space."""
    folders = _scratch_state.folders

    def run(item: Item) -> Result:
        _scratch_state.folders = folders
        return action(item)

    return inheritable_thread_target(spark)(run)
