"""Lossless reading and writing of CSV files with a header.

Strings keep their commas, quotes, newlines and surrounding whitespace. An empty field is null and ``""`` is
an empty string. Multiline CSV is not splittable, so large inputs should be spread across many files.
"""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from marketloom.operators.common.joins import union_all
from marketloom.runtime import collect_bounded
from marketloom.sources.paths import list_dir
from marketloom.sources.schemas import raise_on_invalid_columns, drop_fields

MAX_NAMED_EXPORTS = 1_000
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and this sentinel as null. The default, "", would also turn empty strings into null.
_NULL_SENTINEL = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip through :func:`read_csv`.

    Each file must be read by a single task, so files are capped at ``MAX_ROWS_PER_FILE`` rows.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(path)


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read ``columns`` as strings. Any column order is accepted, but it must be the same in all files."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
    }
    header = spark.read.options(**options).csv(path).columns
    raise_on_invalid_columns(
        path, missing=[name for name in columns if name not in header], mistyped=[]
    )
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return spark.read.options(**options).schema(string_schema).csv(path).select(columns)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV and cast it to ``schema``. Casts are lazy, so an invalid value fails the job that uses it."""
    raw_df = read_csv_as_strings(spark, path, schema.names)
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_validated_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_csv`, but validate eagerly in one pass and raise an error listing all mistyped columns."""
    raw_df = read_csv_as_strings(spark, path, schema.names)
    cast_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    invalid_counts = raw_df.agg(
        *(
            count_if(col(name).isNotNull() & value.isNull()).alias(name)
            for name, value in cast_cols.items()
        )
    ).first()
    raise_on_invalid_columns(
        path,
        missing=[],
        mistyped=[name for name in schema.names if invalid_counts[name]],
    )
    return raw_df.withColumns(cast_cols)


def read_named_exports(
    spark: SparkSession, folder: str, schema: StructType, name_column: str
) -> DataFrame:
    """Validate and union every ``<name>.csv`` in ``folder``, recording each row's source name in ``name_column``."""
    files = [file for file in list_dir(spark, folder) if file.endswith(".csv")]
    if not files:
        raise FileNotFoundError(f"no CSV exports in {folder}")
    return union_all(
        read_validated_csv(spark, f"{folder}/{file}", drop_fields(schema, name_column))
        .withColumn(name_column, lit(unquote(file.removesuffix(".csv"))))
        .select(schema.names)
        for file in files
    )


def write_named_exports(df: DataFrame, folder: str, name_column: str) -> None:
    """Write one ``<name>.csv`` per distinct value of ``name_column``. Inverse of :func:`read_named_exports`."""
    for (name,) in collect_bounded(
        df.select(name_column).distinct(), MAX_NAMED_EXPORTS, "exports"
    ):
        write_csv(
            df.filter(col(name_column) == name).drop(name_column),
            f"{folder}/{quote(name, safe='')}.csv",
        )
