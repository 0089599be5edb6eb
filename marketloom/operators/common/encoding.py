"""Categorical encoding and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    nullif,
    stddev_pop,
    when,
    zeroifnull,
)

from marketloom.functions.labels import ordinal_position
from marketloom.functions.statistics import is_non_constant
from marketloom.runtime import collect_bounded

MAX_CATEGORY_LEVELS = 20_000


@dataclass(frozen=True)
class CategoryEncoding:
    """Ordinal encoding of categorical columns, with each column's levels indexed from 0 in code-point order."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Collect the distinct levels in one pass. Fails if there are more than ``MAX_CATEGORY_LEVELS`` in total."""
        levels_df = df.unpivot([], list(columns), "column", "level").dropna().distinct()
        level_rows = collect_bounded(
            levels_df, MAX_CATEGORY_LEVELS, f"different values in {', '.join(columns)}"
        )
        return cls(
            {
                name: sorted(row.level for row in level_rows if row.column == name)
                for name in columns
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each category with its index. Null and unseen values become null."""
        codes = {
            name: nullif(ordinal_position(levels, name), lit(0)) - 1
            for name, levels in self.levels.items()
        }
        return df.withColumns(codes)


@dataclass(frozen=True)
class ScalingStats:
    """The row count, and the mean and population standard deviation of each numeric column."""

    rows: int
    means: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the statistics for all columns in one pass."""
        row_count, means, stddevs = df.agg(
            count("*"),
            array(*(zeroifnull(avg(name)) for name in columns)),
            array(
                *(
                    when(is_non_constant(name), stddev_pop(name)).otherwise(0.0)
                    for name in columns
                )
            ),
        ).first()
        return cls(row_count, dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def standardised(self, name: str) -> Column:
        """Return the column scaled to zero mean and unit variance. A constant column becomes 0."""
        stddev = self.spreads[name]
        return (col(name) - self.means[name]) / stddev if stddev else lit(0.0)
