"""Numeric column expressions that are independent of row order and avoid division by zero."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add, ge

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    pmod,
    rint,
    signum,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

_DOUBLE_MANTISSA_RANGE = 2**53
_ROUNDING_TOLERANCE = 5e-5


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, with a tolerance for floating-point error caused by summation order.

    Unlike Spark's ``round``, this stays in floating point instead of converting every value to a decimal.
    """
    scale = 10.0**decimals
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * scale + signum(value) * _ROUNDING_TOLERANCE) / scale + 0.0


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return round_half_up(col(amount) if isinstance(amount, str) else amount, 2)


def rounded_sort_key(value: Column, decimals: int = 9) -> Column:
    """Return a sort key that treats values equal to ``decimals`` decimal places as ties."""
    return rint(value * 10.0**decimals)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def weighted_sum(values: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum_columns(
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column | str) -> Column:
    """Return the Euclidean (L2) norm of an array."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalise(values: Column | str) -> Column:
    """Scale a vector to unit L2 norm."""
    norms = array_repeat(l2_norm(values), size(values))
    return zip_with(values, norms, lambda x, norm: x / norm)


def bucket_index(
    value: Column,
    edges: Sequence[float],
    compare: Callable[[Column, Column], Column] = ge,
) -> Column:
    """Count the sorted ``edges`` that satisfy ``compare(value, edge)`` by binary search. They must form a prefix."""
    edge_array = lit(np.array(edges, float))
    strides = lit(
        [2**power for power in reversed(range(len(edges).bit_length()))]
    ).cast("array<int>")

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                compare(target, get(edge_array, index + stride - 1)), index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    # Wrap the value in an array so Spark evaluates it once instead of at every search step.
    return transform(array(value), binary_search)[0]


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def deterministic_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the row's keys."""
    return (
        pmod(xxhash64(lit(seed), *keys), lit(_DOUBLE_MANTISSA_RANGE))
        / _DOUBLE_MANTISSA_RANGE
    )
