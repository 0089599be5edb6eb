"""Shared test helpers for building small tables and comparing results with reference SQL."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import suppress
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.runtime import create_local_dataframe
from marketloom.sources.schemas import get_table_schema


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def get_job_test_id(parameter: object) -> str:
    """Return the pytest ID for a parameter: the job's name, or "sql" for its reference query."""
    return getattr(parameter, "__name__", "sql")


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails the task evaluating it, to simulate an interrupted job."""
    return df.where(
        assert_true(spark_partition_id() < 0, "stopped for the test").isNull()
    )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_complete_rows(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").drop_null().to_pandas()


def pairwise_concordance(
    higher: Sequence[float],
    lower: Sequence[float],
    weights: Sequence[float] | None = None,
) -> float:
    """Return the optionally weighted fraction of pairs where `higher` exceeds `lower`, counting ties as 0.5."""
    pair_scores = (
        np.sign(np.subtract.outer(np.asarray(higher), np.asarray(lower))) + 1
    ) / 2
    return np.average(pair_scores.mean(axis=1), weights=weights)


def project_onto_principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Project vectors onto the first two principal axes, each signed so its largest-magnitude loading is positive."""
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    return (
        centred
        @ np.array(
            [axis * np.sign(axis[np.abs(axis).round(9).argmax()]) for axis in axes]
        ).T
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(get_table_schema(table_name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_input_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named input table as Parquet and return the data directory."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected


def assert_rows(found: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    found = sorted(as_tuples(found), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(found: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert found.schema.names == expected.schema.names, f"columns {found.schema.names}"
    assert_rows(found, as_tuples(expected))


def _collect_stage_metrics(spark, action):
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag := f"measured-{uuid4().hex}")
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions quickly evict skipped stages from the status store. They wrote nothing, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    return stages


def measure_max_result_bytes(spark, action):
    """Return the largest stage result size of an action in bytes, including results collected for broadcasts."""
    return max(stage.resultSize() for stage in _collect_stage_metrics(spark, action))


def measure_shuffle_writes(spark, action):
    """Return the total shuffle records and bytes written by an action, from its stage metrics."""
    stages = _collect_stage_metrics(spark, action)
    record_count = sum(stage.shuffleWriteRecords() for stage in stages)
    assert record_count, "no shuffle was recorded"
    return record_count, sum(stage.shuffleWriteBytes() for stage in stages)
