"""Distributed ranks, running totals and exact quantiles that avoid a single-partition sort.

A regular window sends each group to one task. Here the rows are range-partitioned by the sort order.
Each partition is aggregated independently, and only the partition totals are collected to compute each
partition's starting offset. ``by`` is intended for a few large groups, such as classes or models.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.operators.common.joins import null_safe_join
from marketloom.runtime import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    get_partition_count,
)

SortOrder = Sequence[Column | str]

QUARTILES = (0.25, 0.5, 0.75)

_RANGE_PARTITION_COL = "_slab"
_MAX_RANGE_SUMMARY_ROWS = 500_000


def global_window() -> WindowSpec:
    """Return an unpartitioned window, for summaries whose row count does not grow with the input."""
    return Window.partitionBy()


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark limits skewed groups in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _collect_partition_summaries(
    summary_df: DataFrame, by: Sequence[str]
) -> dict[tuple, list[Row]]:
    """Collect the per-partition summary rows of each group, ordered by partition ID."""
    groups = defaultdict(list)
    for partition in sorted(
        collect_bounded(summary_df, _MAX_RANGE_SUMMARY_ROWS, "ordered groups"),
        key=lambda row: row[_RANGE_PARTITION_COL],
    ):
        groups[tuple(partition[name] for name in by)].append(partition)
    return groups


def _with_partition_values(
    partitioned_df: DataFrame, by: Sequence[str], rows: list, fields: list[StructField]
) -> DataFrame:
    """Broadcast-join the ``fields`` computed per group and partition. The number of such ``rows`` is bounded."""
    keys = [*by, _RANGE_PARTITION_COL]
    values_df = create_local_dataframe(
        partitioned_df.sparkSession,
        rows,
        StructType([partitioned_df.schema[key] for key in keys] + fields),
    )
    return null_safe_join(partitioned_df, broadcast(values_df), keys)


def with_row_numbers(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add row numbers within each group, beginning at ``start``. ``order`` must have no ties.

    ``size`` names an optional extra column holding the group's row count.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                _RANGE_PARTITION_COL: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    summary_df = partitioned_df.groupBy(*by, _RANGE_PARTITION_COL).agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    offsets = []
    for group, partitions in _collect_partition_summaries(summary_df, by).items():
        next_row_number = start
        group_size = sum(partition.rows for partition in partitions)
        for partition in partitions:
            offsets.append(
                (
                    *group,
                    partition[_RANGE_PARTITION_COL],
                    next_row_number - partition.first,
                    group_size,
                )
            )
            next_row_number += partition.rows
    fields = [
        StructField("_shift", LongType()),
        StructField(size or "_size", LongType()),
    ]
    return (
        _with_partition_values(partitioned_df, by, offsets, fields)
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop(_RANGE_PARTITION_COL, "_serial", "_shift", "_size")
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each value column.

    ``order`` must have no ties within a group, so aggregate rows with equal sort keys first.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            _RANGE_PARTITION_COL, spark_partition_id()
        )
    )
    summary_df = partitioned_df.groupBy(*by, _RANGE_PARTITION_COL).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = []
    for group, partitions in _collect_partition_summaries(summary_df, by).items():
        totals = [
            sum(partition[name] for partition in partitions) for name in value_cols
        ]
        prefix_sums = [0] * len(value_cols)
        for partition in partitions:
            offsets.append(
                (*group, partition[_RANGE_PARTITION_COL], *prefix_sums, *totals)
            )
            prefix_sums = [
                prefix_sum + partition[name]
                for prefix_sum, name in zip(prefix_sums, value_cols)
            ]
    fields = [
        StructField(f"{name}_{suffix}", summary_df.schema[name].dataType)
        for suffix in ("so_far", "total")
        for name in value_cols
    ]

    # Keep one range per task; the window's default hash partitioning would send several ranges to some tasks.
    repartitioned_df = partitioned_df.repartitionById(
        max(get_partition_count(partitioned_df), 1), _RANGE_PARTITION_COL
    )
    partition_window = (
        Window.partitionBy(*by, _RANGE_PARTITION_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        _with_partition_values(repartitioned_df, by, offsets, fields)
        .withColumns(running_totals)
        .drop(_RANGE_PARTITION_COL)
    )


def _interpolated_quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile, given distinct values and cumulative row counts."""
    position = (col("rows_total") - 1) * probability
    lower = F.min(when(col("rows_so_far") > floor(position), col(value_col))).cast(
        "double"
    )
    upper = F.min(when(col("rows_so_far") > ceil(position), col(value_col))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the named quantiles. Only the distinct values are sorted."""
    counts_df = df.groupBy(*by, value_col).agg(count("*").alias("rows"))
    quantiles = (
        _interpolated_quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        with_running_totals(counts_df, [value_col], ["rows"], by)
        .groupBy(*by)
        .agg(*quantiles)
    )


def compute_quartiles(df: DataFrame, value_col: str) -> list[float]:
    """Return the three exact quartiles of a column, or infinity for each if the input is empty."""
    probabilities = {
        f"quartile_{index}": probability
        for index, probability in enumerate(QUARTILES, 1)
    }
    return [
        math.inf if quartile is None else quartile
        for quartile in exact_quantiles(df, value_col, probabilities).first()
    ]


def group_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, for many groups of low-cardinality values such as quantities.

    Equal values are counted before the shuffle, so a skewed group has only one row per distinct value.
    """
    group_window = Window.partitionBy(*by)
    return (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "rows_so_far": F.sum("rows").over(group_window.orderBy(value_col)),
                "rows_total": F.sum("rows").over(group_window),
            }
        )
        .groupBy(*by)
        .agg(_interpolated_quantile(value_col, 0.5).alias(output_col))
    )
