"""Row-wise aggregations over a wide numeric table."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, size, try_divide

from marketloom.functions.numeric import array_sum


def finite_values(values: Column | str) -> Column:
    """Drop null, NaN and infinite elements from an array. A null array becomes an empty array."""
    return F.filter(
        coalesce(values, array()).cast("array<double>"),
        lambda value: F.abs(value) < float("inf"),
    )


def row_mean(values: Column | str) -> Column:
    """Return the mean of an array, computed in the JVM, or null if the array is empty."""
    return try_divide(array_sum(values), size(values))


def apply_array_udf(
    values: Column | str, func: Callable[[np.ndarray], float]
) -> Column:
    """Apply ``func`` to each non-empty array, passing the data to Python in Arrow batches."""

    @arrow_udf("double")
    def compute_rows(batch: pa.Array) -> pa.Array:
        return pa.array(
            (func(row.values.to_numpy()) if len(row) else None for row in batch),
            pa.float64(),
        )

    return compute_rows(values)
