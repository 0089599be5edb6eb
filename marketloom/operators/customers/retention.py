"""Monthly cohort retention and year-over-year customer retention."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from marketloom.functions.labels import bucket_label
from marketloom.operators.customers.transactions import CustomerBase

YEAR_DAYS = 365
OVERALL = "all"

# Inclusive upper bound of each band, in days since the last purchase.
RECENCY_BANDS = {"0-29d": 29, "30-89d": 89, "90-179d": 179, "180-364d": 364}


def recency_band(days: Column) -> Column:
    """Bucket days since the last purchase into a recency band. The last band is open-ended."""
    return bucket_label(days, list(RECENCY_BANDS.values()), list(RECENCY_BANDS))


@dataclass(frozen=True)
class YearlyRetention:
    """Counts of year-one customers and of those retained in year two, per recency band and overall."""

    counts: dict[str, tuple[int, int]]

    def rate(self, band: str = OVERALL) -> float | None:
        """Return the band's retention rate, or ``None`` if the band is empty."""
        customer_count, retained_count = self.counts[band]
        return retained_count / customer_count if customer_count else None

    def rate_or_overall(self, band: str) -> float | None:
        """Return the band's retention rate, falling back to the overall rate if the band is empty."""
        return self.rate(band if self.counts[band][0] else OVERALL)


def _start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal, which allows Parquet predicate pushdown."""
    return lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")


def in_date_range(start: date, end: date) -> Column:
    """Return a predicate for invoice dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (col("invoice_date") >= _start_of_day(start)) & (
        col("invoice_date") < _start_of_day(end)
    )


def compute_yearly_retention(
    valid_df: DataFrame, base: CustomerBase
) -> YearlyRetention:
    """Compute retention over the first two 365-day years of the customer base."""
    counts = dict.fromkeys(RECENCY_BANDS, (0, 0))
    if base.customers:
        year_two_start = base.first_date + timedelta(days=YEAR_DAYS)
        days_to_year_one_end = datediff(lit(year_two_start), "day") - 1
        buyers_df = (
            valid_df.filter(
                in_date_range(
                    base.first_date, year_two_start + timedelta(days=YEAR_DAYS)
                )
            )
            .groupBy("customer_id")
            .agg(
                F.min(when(days_to_year_one_end >= 0, days_to_year_one_end)).alias(
                    "quiet_days"
                ),
                bool_or(days_to_year_one_end < 0).alias("returned"),
            )
            .filter(col("quiet_days").isNotNull())
            .join(base.table, "customer_id", "left_semi")
        )
        band_counts_df = buyers_df.groupBy(recency_band(col("quiet_days"))).agg(
            count("*"), count_if("returned")
        )
        counts.update(
            {
                band: (customer_count, retained_count)
                for band, customer_count, retained_count in band_counts_df.collect()
            }
        )
    return YearlyRetention({**counts, OVERALL: tuple(map(sum, zip(*counts.values())))})


def build_monthly_cohorts(valid_df: DataFrame, base: CustomerBase) -> DataFrame:
    """Compute retention by first-purchase month and months elapsed. Future months are omitted."""
    members_df = base.table.select(
        "customer_id", trunc("first_date", "month").alias("cohort")
    )

    def months_since_cohort(day: Column | str) -> Column:
        return months_between(trunc(day, "month"), "cohort").cast("int")

    buyer_counts_df = (
        valid_df.select("customer_id", trunc("day", "month").alias("month"))
        .distinct()
        .join(members_df, "customer_id")
        .groupBy("cohort", months_since_cohort("month").alias("period"))
        .agg(count("*").alias("buyers"))
    )
    return (
        members_df.groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "period",
            explode(sequence(lit(0), months_since_cohort(lit(base.last_date)))),
        )
        .join(buyer_counts_df, ["cohort", "period"], "left")
        .fillna({"buyers": 0})
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .withColumn(
            "period_average", avg("retention").over(Window.partitionBy("period"))
        )
    )


def cohort_matrix(cohorts_df: DataFrame, num_periods: int = 13) -> DataFrame:
    """Pivot retention to one row per cohort and one percentage column per period. Unobserved cells are null, not 0."""
    retention_pct = F.round(100 * col("retention"), 1)
    period_cols = (
        F.max(when(col("period") == period, retention_pct)).alias(f"period_{period}")
        for period in range(num_periods)
    )
    return cohorts_df.groupBy("cohort").agg(*period_cols)


def summarize_first_cohort(cohorts_df: DataFrame) -> DataFrame:
    """Return the earliest cohort's retention in months 1 and 3, and its minimum and maximum over the first year."""
    first_year_retention = when(col("period").between(1, 12), col("retention"))
    month_cols = (
        F.max(when(col("period") == month, col("retention"))).alias(f"month_{month}")
        for month in (1, 3)
    )
    summary_df = cohorts_df.groupBy("cohort").agg(
        *month_cols,
        F.min(first_year_retention).alias("low"),
        F.max(first_year_retention).alias("high"),
    )
    return summary_df.orderBy("cohort").limit(1)
