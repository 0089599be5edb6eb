"""Helpers for materializing intermediate results, moving small data to and from the driver, and parallelism.

Throughout the library, a *stored* (materialized) table is one read from files or a checkpoint, optionally with
row-wise transformations applied, so reusing it costs a scan but no shuffle.
"""

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.errors import SparkConfigError, SizeLimitError
from marketloom.sources.paths import resolve_hadoop_path

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 8

# Boosting scans its input once per level of every tree, so overhead would dominate smaller tasks.
TREE_ROWS_PER_TASK = (30_000, 2_000_000)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results that is accessible to all executors.

    It is located under ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise SparkConfigError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="marketloom-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet so Spark has accurate size statistics.

    A checkpoint would inherit its source plan's size estimate. Thread-safe, as it does not modify the session config.
    """
    folder = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def override_session_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value within the block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, letting Spark clean up shuffle files it no longer needs."""
    with override_session_conf(
        frame.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet. Use for results that are large or only partially read."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` that writes to a temporary directory, which is deleted on exit."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield lambda frame: _write_and_read(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Cache ``frame`` for the duration of the block. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow so Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_task_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return a task count that uses as many cores as possible within the rows-per-task bounds."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_rows_per_task
    )
    return max(1, parallelism, math.ceil(row_count / max_rows_per_task))


def get_partition_count(materialized_df: DataFrame) -> int:
    """Return the number of partitions (scan tasks) of a materialized DataFrame."""
    return materialized_df.rdd.getNumPartitions()


def repartition_across_cores(materialized_df: DataFrame) -> DataFrame:
    """Materialize small, compute-heavy input with one partition per core, unless it already has at least that many."""
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df
        if get_partition_count(materialized_df) >= cores
        else materialize(materialized_df.repartition(cores))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def time_action(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run an action and return its result and the elapsed seconds."""
    start = time.perf_counter()
    return action(), time.perf_counter() - start


def iter_row_batches(
    materialized_df: DataFrame, batch_size: int
) -> Iterator[tuple[Row, ...]]:
    """Iterate over materialized rows in batches on the driver, for use as queries against a full table."""
    num_partitions = max(1, math.ceil(materialized_df.count() / batch_size))
    return batched(
        materialized_df.repartition(num_partitions).toLocalIterator(), batch_size
    )
