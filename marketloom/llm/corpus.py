"""Corpus table schemas and readers, with helpers for joining results back to document rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from marketloom.operators.common.joins import (
    NUMBERS_PER_PIECE,
    content_hash,
    explode_range,
)
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.runtime import store
from marketloom.sources.tables import read_table

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "documents", StructType.fromDDL(DOCUMENTS_SCHEMA)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", StructType.fromDDL(LABELS_SCHEMA))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(documents: DataFrame) -> Column:
    """Build a non-null join key that only identical rows share, even when ids are null or duplicated."""
    return struct(doc_id(), content_hash(documents).alias("content")).alias("row_key")


def replicate_rows(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Replicate each distinct row of ``documents`` by the sum of ``copies`` for its ``row_key`` in ``wanted``.

    Rows are shuffled once, after map-side deduplication. A second shuffle spreads the copies across tasks only
    when some row needs many thousands of them.
    """
    copies = col("copies")
    copy_counts = store(
        wanted.groupBy("row_key").agg(F.sum(copies).alias("copies")).filter(copies > 0)
    )
    keyed_rows = documents.select(row_key(documents), struct("*").alias("row"))
    rows_with_counts = top_n_per_group(keyed_rows, ["row_key"], ["row_key"], 1).join(
        copy_counts, "row_key"
    )
    if copy_counts.filter(copies > NUMBERS_PER_PIECE).count():
        return explode_range(rows_with_counts, copies, "copy").select("row.*")
    return rows_with_counts.withColumn(
        "copy", explode(sequence(lit(1), copies))
    ).select("row.*")
