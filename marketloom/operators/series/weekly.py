"""Build gap-filled weekly series from department reports. A null ``store`` denotes the chain-level total."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketloom.functions.dates import add_weeks, weeks_between
from marketloom.functions.labels import first_match
from marketloom.functions.numeric import round_to_cents
from marketloom.operators.common.joins import lookup_join, null_safe_join

GRAINS = ("department", "store", "chain")
SERIES_KEYS = ("store", "dept")
WEEKS_PER_QUARTER = 13
MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")

_SERIES_CHUNK_SIZE = 64


def _aggregate_by_store_and_chain(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupingSets(
        [["store", "week_date"], ["week_date"]], "store", "week_date"
    ).agg(*aggregates)


def build_weekly_series(dept_weeks: DataFrame, departments: bool = False) -> DataFrame:
    """Build a continuous weekly sales series for each store, the chain and, optionally, each department.

    Duplicate reports are counted once. Missing weeks are filled with zero sales and flagged with ``is_gap``.
    """
    reports = dept_weeks.groupBy("store", "dept", "week_date").agg(
        zeroifnull(F.max("weekly_sales")).alias("sales")
    )
    totals = _aggregate_by_store_and_chain(
        reports, F.sum("sales").alias("sales")
    ).withColumn("dept", lit(None).cast("long"))
    if departments:
        totals = totals.unionByName(reports)
    next_week = lead("week_date").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("week_date")
    )
    grain = first_match(
        [(col("dept").isNotNull(), "department"), (col("store").isNotNull(), "store")],
        "chain",
    )
    is_gap = col("step") > 0
    return (
        totals.withColumn("gap", zeroifnull(weeks_between(next_week, "week_date") - 1))
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            grain.alias("grain"),
            *SERIES_KEYS,
            add_weeks("week_date", col("step")).alias("week_date"),
            when(is_gap, 0.0).otherwise(round_to_cents("sales")).alias("sales"),
            is_gap.alias("is_gap"),
        )
    )


def build_store_series(dept_weeks: DataFrame) -> DataFrame:
    """Return ``first_week``, ``weeks``, ``regular_grid`` and a ``sales`` array for each store and the chain."""
    return (
        build_weekly_series(dept_weeks)
        .groupBy("store")
        .agg(
            F.min("week_date").alias("first_week"),
            count("*").cast("int").alias("weeks"),
            bool_and(~col("is_gap")).alias("regular_grid"),
            sort_array(collect_list(struct("week_date", "sales"))).sales.alias("sales"),
        )
    )


def explode_weeks(
    series: DataFrame,
    keep_cols: list[Column | str],
    start: Column | str,
    **arrays: Column
) -> DataFrame:
    """Explode arrays that begin in week ``start`` into one row per week, with a zero-based ``position``."""
    zipped = arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    return series.select("*", posexplode(zipped).alias("position", "week")).select(
        *keep_cols,
        "position",
        add_weeks(start, col("position")).alias("week_date"),
        "week.*",
    )


def fit_in_chunks(
    func: Callable[..., tuple | None],
    batches: Iterator[pa.Array],
    return_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Apply ``func`` to each row, yielding results in small chunks to bound worker memory at any batch size."""

    def apply_to_row(row: pa.StructScalar) -> tuple | None:
        fields = list(row.values())
        return (
            func(*(field.values.to_numpy() for field in fields))
            if all(field.is_valid for field in fields)
            else None
        )

    return (
        pa.array(map(apply_to_row, chunk), return_type)
        for batch in batches
        for chunk in batched(batch, _SERIES_CHUNK_SIZE)
    )


def apply_series_udf(
    func: Callable[..., tuple | None], schema_ddl: str, *input_cols: Column | str
) -> Column:
    """Apply a NumPy function to each row's arrays and return its tuple as a struct, or null if any input is null."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def fit_series(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return fit_in_chunks(func, batches, arrow_type)

    # Mark the UDF nondeterministic so Spark evaluates it once instead of inlining it into every filter and projection.
    return fit_series.asNondeterministic()(struct(*input_cols))


def price_index(store_weeks: DataFrame) -> DataFrame:
    """Return the weekly ``cpi`` per store and the chain-level mean, ignoring non-positive values."""
    return _aggregate_by_store_and_chain(
        store_weeks.where(col("cpi") > 0), avg("cpi").alias("cpi")
    )


def with_store_attributes(
    weekly: DataFrame, stores: DataFrame, store_weeks: DataFrame
) -> DataFrame:
    """Left join the store type, store size and weekly price index; unknown values are null."""
    with_stores = lookup_join(weekly, stores, "store", "left")
    with_cpi = null_safe_join(
        with_stores, price_index(store_weeks), ["store", "week_date"], "left"
    )
    return with_cpi.select(*weekly.columns, "store_type", "store_size", "cpi")


def find_markdown_start(dept_weeks: DataFrame, store_weeks: DataFrame) -> DataFrame:
    """Find the first sales week with any markdown recorded, and count the sales weeks before it."""
    markdown_weeks = store_weeks.where(coalesce(*MARKDOWNS).isNotNull()).select(
        "store", "week_date", lit(True).alias("tracked")
    )
    sales_weeks = (
        dept_weeks.select("store", "week_date")
        .distinct()
        .join(markdown_weeks, ["store", "week_date"], "left")
    )
    first_markdown_week = F.min(when(col("tracked"), col("week_date"))).over(
        Window.partitionBy("store")
    )
    weeks_before_markdown = count("*") - count_if(
        col("week_date") >= col("first_recorded")
    )
    return (
        _aggregate_by_store_and_chain(sales_weeks, bool_or("tracked").alias("tracked"))
        .withColumn("first_recorded", first_markdown_week)
        .groupBy("store")
        .agg(
            count("*").cast("int").alias("weeks"),
            F.max("first_recorded").alias("first_recorded"),
            weeks_before_markdown.cast("int").alias("weeks_without"),
        )
    )
