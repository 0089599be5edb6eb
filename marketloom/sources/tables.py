"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketloom.sources.csv_files import read_csv
from marketloom.sources.paths import exists
from marketloom.sources.schemas import validate_schema, get_table_schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the declared columns of ``<name>.parquet``, falling back to ``<name>.csv`` if only that exists.

    Either path may be a file or a directory. Input that does not match the schema is rejected.
    Pass ``schema`` for tables without a built-in schema.
    """
    schema = schema or get_table_schema(name)
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        return read_csv(spark, csv_path, schema)
    df = spark.read.parquet(parquet_path)
    validate_schema(df.schema, schema, parquet_path)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
