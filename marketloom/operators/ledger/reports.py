"""Reports on the sales ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from marketloom.functions.labels import first_match
from marketloom.functions.numeric import round_to_cents
from marketloom.operators.common.ordering import with_row_numbers, top_n_per_group
from marketloom.runtime import materialize

# Column types in plain words.
TYPE_DESCRIPTIONS = (
    (IntegralType, "whole number"),
    (FractionalType, "decimal number"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType, DateType), "date and time"),
)


def build_region_report(ledger: DataFrame) -> DataFrame:
    """Regions from largest to smallest, and whether the leader has more sales or bigger ones than the last.

    Regions are free text, so their number has no bound and they are ranked across the cluster.
    """
    totals = materialize(
        ledger.groupBy("region")
        .agg(
            F.count("*").alias("n_sales"),
            round_to_cents(F.sum("amount")).alias("total_sales"),
        )
        .withColumn("average_sale", col("total_sales") / col("n_sales"))
    )
    standing = struct(-col("total_sales"), col("region").isNull(), "region")
    whole, rivals, last_count, last_average = (
        totals.dropna(subset="total_sales")
        .agg(
            round_to_cents(F.sum("total_sales")),
            F.count("*"),
            max_by("n_sales", standing),
            max_by("average_sale", standing),
        )
        .first()
    )
    more = col("n_sales") > lit(last_count)
    bigger = col("average_sale") > lit(last_average)
    verdict = first_match(
        [(more & bigger, "both"), (more, "more"), (bigger, "bigger")], "neither"
    )
    return with_row_numbers(
        totals, [desc("total_sales"), asc_nulls_last("region")], "rank", start=1
    ).select(
        *totals.columns,
        try_divide("total_sales", lit(whole)).alias("share"),
        col("rank").cast("int"),
        when((col("rank") == 1) & lit(rivals > 1), verdict).alias("verdict"),
    )


def _amount_desc_order() -> list[Column | str]:
    return [desc("amount"), "id"]


def get_top_sales(ledger: DataFrame, count: int = 10) -> DataFrame:
    """The sales with the highest amounts, ranked, ties to the lower id."""
    return top_n_per_group(
        ledger.dropna(subset="amount"), [], _amount_desc_order(), count
    )


def get_sales_above(ledger: DataFrame, region: str, amount: float) -> DataFrame:
    """All sales of a region above an amount, ranked from the biggest."""
    big = ledger.filter((col("region") == region) & (col("amount") > amount))
    return with_row_numbers(big, _amount_desc_order(), "rank", start=1)


def _describe_type(declared: DataType) -> str:
    return next(
        (words for kind, words in TYPE_DESCRIPTIONS if isinstance(declared, kind)),
        declared.simpleString(),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Per column of any table: its type in plain words, nulls, distinct values and whether it is a key."""

    def profile(position: int, field: StructField) -> Column:
        rows = F.count("*")
        different = count_distinct(field.name)
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(_describe_type(field.dataType)).alias("plain_type"),
            (rows - F.count(field.name)).alias("null_count"),
            different.alias("distinct_count"),
            ((rows > 0) & (different == rows)).alias("is_key"),
            rows.alias("row_count"),
        )

    profiles = (
        profile(position, field) for position, field in enumerate(table.schema, 1)
    )
    return table.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
