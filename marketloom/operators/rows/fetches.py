"""Size metrics for fetched web pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, zeroifnull

from marketloom.functions.text import url_host


def bytes_per_host(pages: DataFrame) -> DataFrame:
    """Count fetches, failures and bytes per host. A null ``html`` counts as a failed fetch of 0 bytes."""
    return pages.groupBy(url_host("url").alias("host")).agg(
        count("*").alias("fetches"),
        count_if(col("html").isNull()).alias("failed"),
        F.sum(zeroifnull(octet_length("html"))).alias("total_bytes"),
    )
