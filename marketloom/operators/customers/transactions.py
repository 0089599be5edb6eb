"""Clean raw invoice lines and aggregate them to order and customer level.

Lines are pre-aggregated by customer and invoice before the per-customer aggregation to mitigate skew:
a reseller that accounts for a third of the lines is spread over as many tasks as it has invoices.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from marketloom.functions.labels import first_match
from marketloom.functions.numeric import round_to_cents
from marketloom.functions.statistics import correlation
from marketloom.operators.common.joins import lookup_join, union_all
from marketloom.operators.common.ordering import (
    exact_quantiles,
    group_medians,
    global_window,
)
from marketloom.runtime import materialize


@dataclass(frozen=True)
class BusinessThresholds:
    """A customer who meets any of these thresholds is classified as a business."""

    median_quantity: float = 24
    order_value: float = 1000
    orders: int = 50


@dataclass(frozen=True)
class CustomerBase:
    """A materialized table with one row per customer, plus its row count and date range."""

    table: DataFrame
    customers: int
    first_date: date | None
    last_date: date | None


def rejection_reason() -> Column:
    """Return the reason an invoice line fails validation, or null if it is valid."""
    return first_match(
        [
            (col("customer_id").isNull(), "no customer"),
            (col("invoice_date").isNull(), "no date"),
            (zeroifnull("quantity") <= 0, "quantity not positive"),
            (zeroifnull("price") <= 0, "price not positive"),
        ]
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep valid purchases by known customers and add ``revenue`` and calendar ``day`` columns."""
    has_required_fields = (
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    return lines.filter(
        has_required_fields & (col("quantity") > 0) & (col("price") > 0)
    ).withColumns(
        {
            "revenue": col("quantity") * col("price"),
            "day": col("invoice_date").cast("date"),
        }
    )


def last_day(valid_lines: DataFrame) -> date | None:
    """Return the latest purchase date, or ``None`` if the input is empty."""
    return valid_lines.agg(F.max("day")).first()[0]


def aggregate_orders(valid_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and invoice, using the latest line date as the order date."""
    return valid_lines.groupBy("customer_id", "invoice").agg(
        F.max("day").alias("order_date"),
        count("*").alias("line_count"),
        F.sum("revenue").alias("amount"),
    )


def aggregate_customer_totals(
    valid_lines: DataFrame, thresholds: BusinessThresholds = BusinessThresholds()
) -> DataFrame:
    """Compute order and line counts, revenue, first and last purchase dates and a business flag per customer.

    The median quantity check avoids a sort. The median meets the threshold when more than half of the lines
    do; when exactly half do, it is the mean of the nearest quantities on either side of the threshold.
    """
    is_bulk = col("quantity") >= thresholds.median_quantity
    orders = valid_lines.groupBy("customer_id", "invoice").agg(
        count("*").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count_if(is_bulk).alias("bulk_lines"),
        F.min(when(is_bulk, col("quantity"))).alias("least_bulk"),
        F.max(when(~is_bulk, col("quantity"))).alias("most_below"),
    )
    excess_bulk_lines = 2 * F.sum("bulk_lines") - F.sum("line_count")
    midpoint = F.min("least_bulk") / 2 + F.max("most_below") / 2
    is_bulk_buyer = (excess_bulk_lines > 0) | (
        (excess_bulk_lines == 0) & (midpoint >= thresholds.median_quantity)
    )
    has_high_order_value = (
        round_to_cents(F.sum("revenue")) / count("*") >= thresholds.order_value
    )
    return orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (
            is_bulk_buyer | has_high_order_value | (count("*") >= thresholds.orders)
        ).alias("is_business"),
    )


def build_customer_base(
    valid_lines: DataFrame,
    keep_business: bool = False,
    thresholds: BusinessThresholds = BusinessThresholds(),
) -> CustomerBase:
    """Build the customer table with revenue rounded to cents, ``recency`` and ``tenure_days``.

    Businesses are excluded unless ``keep_business`` is set. Recency is measured up to the day after the
    latest purchase in the customer base, so it is at least 1.
    """
    totals = aggregate_customer_totals(valid_lines, thresholds)
    if not keep_business:
        totals = totals.filter(~col("is_business"))
    customers = materialize(
        totals.select(
            "customer_id",
            "orders",
            round_to_cents("revenue").alias("revenue"),
            "first_date",
            "last_date",
        )
    )
    customer_count, first_date, last_date = customers.agg(
        count("*"), F.min("first_date"), F.max("last_date")
    ).first()
    table = customers.withColumns(
        {
            "recency": datediff(lit(last_date), "last_date") + 1,
            "tenure_days": datediff("last_date", "first_date"),
        }
    )
    return CustomerBase(table, customer_count, first_date, last_date)


def flag_business_customers(
    valid_lines: DataFrame, thresholds: BusinessThresholds = BusinessThresholds()
) -> DataFrame:
    """Return each customer's ``is_business`` flag and the three metrics that determine it."""
    medians = group_medians(valid_lines, ["customer_id"], "quantity", "median_quantity")
    return medians.join(
        aggregate_customer_totals(valid_lines, thresholds), "customer_id"
    ).select(
        "customer_id",
        "median_quantity",
        "orders",
        (round_to_cents("revenue") / col("orders")).alias("mean_order_value"),
        "is_business",
    )


def filter_consumer_lines(
    valid_lines: DataFrame, thresholds: BusinessThresholds = BusinessThresholds()
) -> DataFrame:
    """Filter out the lines of business customers."""
    businesses = materialize(
        aggregate_customer_totals(valid_lines, thresholds)
        .filter("is_business")
        .select("customer_id")
    )
    return lookup_join(valid_lines, businesses, "customer_id", "left_anti")


def _population_medians(
    valid_lines: DataFrame, customer_populations: DataFrame
) -> DataFrame:
    """Compute the median order value and quantity per population with a single sort of the distinct values."""
    lines = lookup_join(
        valid_lines.select("customer_id", "invoice", "quantity", "revenue"),
        customer_populations,
        "customer_id",
    )
    measure_dfs = {
        "median_order_value": lines.groupBy("population", "invoice").agg(
            F.sum("revenue").alias("value")
        ),
        "median_quantity": lines.withColumn("value", col("quantity").cast("double")),
    }
    combined = union_all(
        df.select("population", lit(name).alias("measure"), "value")
        for name, df in measure_dfs.items()
    )
    medians = exact_quantiles(
        combined, "value", {"median": 0.5}, by=["population", "measure"]
    )
    return (
        medians.groupBy("population").pivot("measure", list(measure_dfs)).max("median")
    )


def compare_populations(
    valid_lines: DataFrame, thresholds: BusinessThresholds = BusinessThresholds()
) -> DataFrame:
    """Compare consumers and businesses by size, revenue, median order value and quantity, and RFM correlations."""
    population = when(col("is_business"), "business").otherwise("consumer")
    customers = materialize(
        aggregate_customer_totals(valid_lines, thresholds).withColumn(
            "population", population
        )
    )
    # Correlation is shift-invariant, so recency needs no reference date.
    recency = -unix_date("last_date")
    corr_pairs = {
        "corr_rf": (recency, "orders"),
        "corr_rm": (recency, "revenue"),
        "corr_fm": ("orders", "revenue"),
    }
    totals = customers.groupBy("population").agg(
        count("*").alias("customers"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        *(correlation(*pair).alias(name) for name, pair in corr_pairs.items()),
    )
    medians = _population_medians(
        valid_lines, customers.select("customer_id", "population")
    )
    revenue_share = try_divide("revenue", F.sum("revenue").over(global_window())).alias(
        "revenue_share"
    )
    return totals.join(medians, "population").select(
        "population",
        "customers",
        "line_count",
        "revenue",
        revenue_share,
        "median_order_value",
        "median_quantity",
        *corr_pairs,
    )
