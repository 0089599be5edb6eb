"""Statistical aggregates that return null for a constant column instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation, or null if either column is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
