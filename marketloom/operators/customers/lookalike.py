"""Training data for churn models, split by time to prevent target leakage."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, lit, log1p

from marketloom.functions.labels import first_match
from marketloom.functions.numeric import round_to_cents
from marketloom.operators.customers.retention import in_date_range
from marketloom.runtime import create_local_dataframe

BEHAVIOUR_COLUMNS = ("orders", "revenue", "products", "recency")
MODEL_FEATURES = ("log_orders", "log_revenue", "log_products", "recency")

Period = tuple[date, date]


@dataclass(frozen=True)
class Timeline:
    """Consecutive observation, buffer and outcome periods ending on ``last_day``.

    Features come from the observation period and the label from the outcome period. The buffer between
    them is the lead time needed to act on a score, and is used for neither.
    """

    last_day: date
    observation_days: int = 84
    buffer_days: int = 14
    outcome_days: int = 28

    def periods(self) -> dict[str, Period]:
        """Return each period's start date (inclusive) and end date (exclusive)."""
        end = self.last_day + timedelta(days=1)
        outcome_start = end - timedelta(days=self.outcome_days)
        buffer_start = outcome_start - timedelta(days=self.buffer_days)
        observation_start = buffer_start - timedelta(days=self.observation_days)
        return {
            "observation": (observation_start, buffer_start),
            "buffer": (buffer_start, outcome_start),
            "outcome": (outcome_start, end),
        }

    def present(self) -> Period:
        """Return an observation period ending on ``last_day``."""
        end = self.last_day + timedelta(days=1)
        return end - timedelta(days=self.observation_days), end


def period_name(timeline: Timeline) -> Column:
    """Return the name of the period containing an invoice line, or null outside the timeline."""
    return first_match(
        (in_date_range(*bounds), name) for name, bounds in timeline.periods().items()
    )


def compute_period_behaviour(valid_df: DataFrame, period: Period) -> DataFrame:
    """Compute orders, revenue, distinct products and recency for each customer with a purchase in the period."""
    return (
        valid_df.filter(in_date_range(*period))
        .groupBy("customer_id")
        .agg(
            count_distinct("invoice").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count_distinct("stock_code").alias("products"),
            datediff(lit(period[1]), F.max("day")).alias("recency"),
        )
    )


def build_training_set(valid_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Build observation-period features and a ``lapsed`` label, which is 1 for no purchase in the outcome period."""
    periods = timeline.periods()
    buyers_df = (
        valid_df.filter(in_date_range(*periods["outcome"]))
        .select("customer_id", lit(0).alias("lapsed"))
        .distinct()
    )
    return (
        compute_period_behaviour(valid_df, periods["observation"])
        .join(buyers_df, "customer_id", "left")
        .fillna({"lapsed": 1})
    )


def summarize_periods(valid_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each period's first and last day, line count and distinct customer count."""
    periods = timeline.periods()
    period_rows = [
        (name, start, end - timedelta(days=1)) for name, (start, end) in periods.items()
    ]
    counts_df = (
        valid_df.filter(in_date_range(periods["observation"][0], periods["outcome"][1]))
        .groupBy(period_name(timeline).alias("period"))
        .agg(
            count("*").alias("lines"), count_distinct("customer_id").alias("customers")
        )
    )
    periods_df = create_local_dataframe(
        valid_df.sparkSession,
        period_rows,
        "period string, first_day date, last_day date",
    )
    return periods_df.join(counts_df, "period", "left").fillna(0)


def with_model_features(behaviour_df: DataFrame) -> DataFrame:
    """Add log-transformed counts and revenue so that a few high-volume resellers do not dominate the fit."""
    return behaviour_df.withColumns(
        {
            "log_orders": log1p("orders"),
            "log_revenue": log1p(round_to_cents("revenue")),
            "log_products": log1p("products"),
        }
    )
