"""Deterministic stratified splits, folds and samples with exact sizes per class.

:func:`shuffle_within_classes` assigns each row a pseudorandom position within its class. Splits, folds and
nested samples are simple predicates on that position, so they are stable across runs and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, xxhash64

from marketloom.functions.numeric import deterministic_uniform
from marketloom.operators.common.ordering import with_row_numbers

DEFAULT_SEED = 42


def random_order(keys: Sequence[str], seed: int = DEFAULT_SEED) -> list[Column | str]:
    """Return a pseudorandom sort order determined only by the keys and seed."""
    return [xxhash64(lit(seed), *keys), *keys]


def required_sample_size(tolerance: float) -> int:
    """Return the sample size needed to keep three standard errors within ``tolerance``.

    The bound holds for any proportion, and for the mean of any value whose standard deviation is at most 0.5.
    """
    return math.ceil((3 * 0.5 / tolerance) ** 2)


def draw_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic random sample of ``sample_size`` rows from a materialized DataFrame.

    Selects the rows with the lowest random values. Rows far above the cutoff are filtered out before the sort.
    """
    random_value = deterministic_uniform(seed, *keys)
    return (
        df.filter(random_value * df.count() < 2 * sample_size + 100)
        .orderBy(random_value, *keys)
        .limit(sample_size)
    )


def shuffle_within_classes(
    df: DataFrame, label_col: str, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``class_place``, a zero-based pseudorandom position within the class, and ``class_size``."""
    return with_row_numbers(
        df, random_order(keys, seed), "class_place", by=[label_col], size="class_size"
    )


def in_class_fraction(fraction: float) -> Column:
    """Select ``fraction`` of each class, rounded to the nearest row. Smaller fractions are subsets of larger ones."""
    return col("class_place") < floor(col("class_size") * fraction + 0.5)


def assign_fold(num_folds: int) -> Column:
    """Return a fold number from 1 to ``num_folds``. Within a class, fold sizes differ by at most one."""
    return (col("class_place") % num_folds + 1).cast("int")


def stratified_sample(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about ``sample_size`` rows, preserving class proportions. Return all rows if the input is no larger."""
    row_count = df.count()
    if row_count <= sample_size:
        return df
    return (
        shuffle_within_classes(df, label_col, keys, seed)
        .filter(in_class_fraction(sample_size / row_count))
        .select(df.columns)
    )
