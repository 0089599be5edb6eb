"""Estimate customer lifetime value (CLV) and customer equity from retention rates."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from marketloom.functions.dates import DAYS_PER_YEAR
from marketloom.functions.labels import bucket_label, map_lookup
from marketloom.functions.numeric import bucket_index
from marketloom.operators.common.ordering import (
    exact_quantiles,
    compute_quartiles,
    global_window,
)
from marketloom.operators.customers.retention import (
    OVERALL,
    RECENCY_BANDS,
    YEAR_DAYS,
    YearlyRetention,
    recency_band,
)
from marketloom.runtime import create_local_dataframe

TIERS = ("Low Value", "Medium Value", "High Value", "Premium")


@dataclass(frozen=True)
class Economics:
    """CLV assumptions: profit margin, annual discount rate and customer acquisition cost."""

    margin: float = 0.30
    discount_rate: float = 0.10
    acquisition_cost: float = 100.0


def yearly_contribution(margin: float) -> Column:
    """Return the annual margin. Tenure is floored at one year so a single large order is not extrapolated."""
    return (
        col("revenue")
        * margin
        / (greatest("tenure_days", lit(YEAR_DAYS)) / DAYS_PER_YEAR)
    )


def value_multiplier(
    retention_rate: Column | float, discount_rate: float
) -> Column | float:
    """Return the present value of all future years as a multiple of the annual contribution."""
    return retention_rate / (1 - retention_rate + discount_rate)


def _with_value_columns(
    customers: DataFrame, retention_rate: Column, economics: Economics
) -> DataFrame:
    multiplier = value_multiplier(col("retention_rate"), economics.discount_rate)
    return (
        customers.withColumn("retention_rate", retention_rate.cast("double"))
        .withColumn("contribution", yearly_contribution(economics.margin))
        .withColumn("future_value", col("contribution") * multiplier)
        .withColumn("lifetime_value", col("future_value") - economics.acquisition_cost)
    )


def with_lifetime_value(
    customers: DataFrame, retention: YearlyRetention, economics: Economics = Economics()
) -> DataFrame:
    """Add CLV based on the overall retention rate and bucket customers into tiers by CLV quartile."""
    clv_df = _with_value_columns(customers, lit(retention.rate()), economics)
    quartiles = compute_quartiles(clv_df, "lifetime_value")
    return clv_df.withColumn(
        "tier", bucket_label(col("lifetime_value"), quartiles, TIERS)
    )


def with_behavioural_value(
    customers: DataFrame,
    retention: YearlyRetention,
    economics: Economics = Economics(),
    years: int = 5,
) -> DataFrame:
    """Compute CLV and discounted value per year using the retention rate of each customer's recency band."""
    band_rate = map_lookup(
        col("band"), {band: retention.rate_or_overall(band) for band in RECENCY_BANDS}
    )
    clv_df = _with_value_columns(
        customers.withColumn("band", recency_band(col("recency"))), band_rate, economics
    )
    discounted_retention = col("retention_rate") / (1 + economics.discount_rate)
    year_cols = (
        (col("contribution") * discounted_retention**year).alias(f"year_{year}")
        for year in range(1, years + 1)
    )
    return clv_df.select(
        "customer_id",
        "recency",
        "contribution",
        "band",
        "retention_rate",
        "lifetime_value",
        *year_cols,
    )


def compute_equity_sensitivity(
    customers: DataFrame,
    economics: Economics = Economics(),
    retention_pcts: Sequence[int] = range(35, 96),
    discount_pcts: Sequence[int] = (5, 10, 15, 20),
) -> DataFrame:
    """Compute customer equity and the share of unprofitable customers for each retention and discount rate pair.

    A customer who is unprofitable at one multiplier is unprofitable at all lower ones. Bucketing customers by
    their number of unprofitable multipliers covers the whole grid in one pass, collecting one small row per bucket.
    """
    grid = [
        (retention, discount, value_multiplier(retention / 100, discount / 100))
        for retention in retention_pcts
        for discount in discount_pcts
    ]
    multipliers = sorted({multiplier for _, _, multiplier in grid})
    contribution = yearly_contribution(economics.margin)
    cost = economics.acquisition_cost
    loss_count = bucket_index(
        contribution,
        multipliers,
        lambda annual_margin, multiplier: annual_margin * multiplier < cost,
    )
    buckets = (
        customers.groupBy(loss_count.alias("losses"))
        .agg(count("*").alias("customers"), F.sum(contribution).alias("contribution"))
        .collect()
    )
    customer_count = sum(row.customers for row in buckets)
    total_contribution = sum(row.contribution for row in buckets)

    def unprofitable_share(multiplier: float) -> float | None:
        index = bisect_left(multipliers, multiplier)
        return (
            sum(row.customers for row in buckets if row.losses > index) / customer_count
            if customer_count
            else None
        )

    return create_local_dataframe(
        customers.sparkSession,
        [
            (
                retention,
                discount,
                multiplier,
                multiplier * total_contribution - cost * customer_count,
                unprofitable_share(multiplier),
            )
            for retention, discount, multiplier in grid
        ],
        "retention_pct int, discount_pct int, multiplier double, equity double, unprofitable_share double",
    )


def summarize_tiers(clv_df: DataFrame) -> DataFrame:
    """Summarize customer counts, CLV, equity share and unprofitable customers per tier and overall."""
    exploded = clv_df.withColumn("tier", explode(array("tier", lit(OVERALL))))
    medians = exact_quantiles(
        exploded, "lifetime_value", {"median_value": 0.5}, by=["tier"]
    )
    is_unprofitable = col("lifetime_value") < 0
    total_equity = F.max(when(col("tier") == OVERALL, col("equity"))).over(
        global_window()
    )
    return (
        exploded.groupBy("tier")
        .agg(
            count("*").alias("customers"),
            avg("lifetime_value").alias("mean_value"),
            *(
                avg(name).alias(f"mean_{name}")
                for name in ("revenue", "orders", "recency")
            ),
            F.sum("lifetime_value").alias("equity"),
            count_if(is_unprofitable).alias("unprofitable"),
            count_if(is_unprofitable & (col("orders") == 1)).alias(
                "unprofitable_one_order"
            ),
        )
        .join(medians, "tier")
        .join(
            create_local_dataframe(clv_df.sparkSession, [(OVERALL,)], "tier string"),
            "tier",
            "full",
        )
        .fillna(0, ["customers", "unprofitable", "unprofitable_one_order"])
        .select(
            "tier",
            "customers",
            "mean_value",
            "median_value",
            "mean_revenue",
            "mean_orders",
            "mean_recency",
            "equity",
            try_divide("equity", total_equity).alias("equity_share"),
            "unprofitable",
            "unprofitable_one_order",
        )
    )
