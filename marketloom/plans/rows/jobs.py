"""Row-wise jobs over ``embeddings`` and ``pages``."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from marketloom.operators.rows.fetches import bytes_per_host
from marketloom.operators.rows.means import finite_values, apply_array_udf, row_mean
from marketloom.sources.tables import read_table


def row_means(
    spark: SparkSession,
    data_dir: str,
    mean_fn: Callable[[np.ndarray], float] | None = None,
) -> DataFrame:
    """Compute the mean of each embedding vector.

    Nulls, NaN and infinities are skipped. If ``mean_fn`` is given, it runs as a Python UDF on each row's NumPy
    array instead of the native Spark expression.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings").withColumn(
        "values", finite_values("embedding")
    )
    mean_col = (
        row_mean("values") if mean_fn is None else apply_array_udf("values", mean_fn)
    )
    return embeddings_df.select(
        "vec_id", size("values").alias("n_values"), mean_col.alias("row_mean")
    )


def page_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes downloaded from each web host.

    One row per host, with the fetch count, the failure count and the total bytes of successful fetches.
    """
    return bytes_per_host(read_table(spark, data_dir, "pages"))
