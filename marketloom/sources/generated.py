"""Generate synthetic tables of any size for testing jobs before real data is available.

Random values are derived from a hash of the seed and row ID, so task retries produce the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, localtimestamp

from marketloom.functions.labels import bucket_label, map_lookup
from marketloom.functions.numeric import sum_columns, deterministic_uniform, sigmoid

# Categorical values for synthetic sales.
REGIONS = ("North", "South", "East", "West")
PRODUCTS = ("Widget", "Gadget", "Gizmo", "Doohickey", "Sprocket", "Thingamajig")

# Ground-truth churn model coefficients for synthetic subscribers, in log-odds.
CHURN_INTERCEPT = -1.6
CHURN_EFFECTS = {
    "support_calls": 0.28,
    "payment_delay": 0.06,
    "last_interaction": 0.04,
    "total_spend": -0.003,
    "tenure": -0.015,
}
CONTRACT_EFFECTS = {"Monthly": 0.9, "Quarterly": 0.2, "Annual": -0.4}


class _RandomColumns:
    """Build independent pseudorandom columns from the ``id`` column of ``spark.range``."""

    def __init__(self, seed: int) -> None:
        self.seed = seed

    def uniform(self, name: str) -> Column:
        return deterministic_uniform(f"{self.seed}/{name}", "id")

    def whole(self, name: str, low: int, high: int) -> Column:
        return (
            (low + floor(self.uniform(name) * (high - low + 1))).cast("int").alias(name)
        )

    def money(self, name: str, low: float, high: float) -> Column:
        return F.round(low + self.uniform(name) * (high - low), 2).alias(name)

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), (self.uniform(name) * len(values)).cast("int")
        ).alias(name)


def generate_uniform_table(
    spark: SparkSession, num_rows: int, num_columns: int = 10, seed: int = 42
) -> DataFrame:
    """Generate columns ``col1`` to ``colN`` with uniformly distributed values in [0, 1)."""
    names = [f"col{i}" for i in range(1, num_columns + 1)]
    return spark.range(num_rows).select(
        *(_RandomColumns(seed).uniform(name).alias(name) for name in names)
    )


def generate_sales(
    spark: SparkSession, num_rows: int = 20, seed: int = 42
) -> DataFrame:
    """Generate sales matching the ``ledger`` schema, with ``created_at`` set to the current time."""
    rng = _RandomColumns(seed)
    return spark.range(1, num_rows + 1).select(
        "id",
        rng.choice("product", PRODUCTS),
        rng.choice("region", REGIONS),
        rng.whole("quantity", 1, 20),
        rng.money("amount", 5, 500),
        localtimestamp().alias("created_at"),
    )


def generate_subscribers(
    spark: SparkSession, num_rows: int = 20_000, seed: int = 42
) -> DataFrame:
    """Generate subscribers whose churn follows a known logistic model, so the data has a learnable signal."""
    rng = _RandomColumns(seed)
    customers = spark.range(num_rows).select(
        "id",
        lit("synthetic").alias("source_file"),
        rng.whole("age", 18, 65),
        rng.choice("gender", ("Male", "Female")),
        rng.whole("tenure", 1, 60),
        rng.whole("usage_frequency", 1, 30),
        rng.whole("support_calls", 0, 10),
        rng.whole("payment_delay", 0, 30),
        rng.choice("subscription_type", ("Basic", "Standard", "Premium")),
        bucket_label(
            rng.uniform("contract"), (0.2, 0.6), tuple(CONTRACT_EFFECTS)
        ).alias("contract_length"),
        rng.money("total_spend", 100, 1000),
        rng.whole("last_interaction", 1, 30),
    )
    log_odds = (
        CHURN_INTERCEPT
        + sum_columns(col(name) * coef for name, coef in CHURN_EFFECTS.items())
        + map_lookup(col("contract_length"), CONTRACT_EFFECTS)
    )
    churn = (rng.uniform("churn") < sigmoid(log_odds)).cast("int")
    return customers.withColumn("churn", churn).withColumnRenamed("id", "customer_id")
