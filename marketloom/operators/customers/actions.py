"""Recommended marketing actions per customer segment and value tier, and campaign ROI estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from marketloom.operators.customers.retention import compute_yearly_retention
from marketloom.operators.customers.rfm import build_rfm_columns, with_segments
from marketloom.operators.customers.transactions import CustomerBase
from marketloom.operators.customers.value import TIERS, Economics, with_lifetime_value
from marketloom.runtime import create_local_dataframe, run_concurrently

# Recommended action by segment and value tier. Unlisted combinations have no action.
ACTIONS = (
    ("Can't Lose Them", "Premium", "intervene now"),
    ("Can't Lose Them", "High Value", "personal contact"),
    ("At Risk", "Premium", "targeted offer"),
    ("At Risk", "High Value", "reactivation offer"),
    ("Champions", "Premium", "reward"),
    ("Champions", "High Value", "loyalty programme"),
    ("Loyal Customers", "Premium", "upsell"),
    ("Lost", "Low Value", "let go"),
    ("Hibernating", "Low Value", "low-cost reactivation"),
    ("Recent Customers", "Low Value", "nurture"),
)

# The segments and tiers of each win-back audience.
AUDIENCES = {
    "urgent": (["Can't Lose Them", "At Risk"], ["High Value", "Premium"]),
    "lost": (["Lost"], ["Low Value"]),
}


def compute_segments_and_values(
    valid_df: DataFrame, base: CustomerBase, economics: Economics = Economics()
) -> DataFrame:
    """Return each customer's segment, tier and future value. All derive from the same row, so no join is needed."""
    rfm_columns, lifetime_value_df = run_concurrently(
        valid_df.sparkSession,
        [
            lambda: build_rfm_columns(base),
            lambda: with_lifetime_value(
                base.table, compute_yearly_retention(valid_df, base), economics
            ),
        ],
    )
    return with_segments(lifetime_value_df, rfm_columns).select(
        "customer_id", "segment", "tier", "future_value"
    )


def build_action_table(customers_df: DataFrame) -> DataFrame:
    """Count customers for every combination of observed segments and tiers, adding actions for non-empty groups."""
    counts_df = customers_df.groupBy("segment", "tier").agg(
        count("*").alias("customers")
    )
    actions_df = create_local_dataframe(
        customers_df.sparkSession, ACTIONS, "segment string, tier string, action string"
    )
    return (
        counts_df.groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct("tier", "customers"))).alias(
                "per_tier"
            )
        )
        .withColumn("tiers", counts_df.agg(collect_set("tier")).scalar())
        .withColumn("tier", explode("tiers"))
        .select(
            "segment",
            "tier",
            zeroifnull(try_element_at("per_tier", "tier")).alias("customers"),
        )
        .join(broadcast(actions_df), ["segment", "tier"], "left")
        .withColumn("action", when(col("customers") > 0, col("action")))
    )


def segment_by_tier(actions_df: DataFrame) -> DataFrame:
    """Pivot the action table's customer counts to one column per tier."""
    return (
        actions_df.groupBy("segment")
        .pivot("tier", list(TIERS))
        .sum("customers")
        .fillna(0)
    )


def action_list(actions_df: DataFrame) -> DataFrame:
    """Return the groups that have an action, ordered by descending customer count."""
    actionable_df = actions_df.filter(col("action").isNotNull())
    return actionable_df.orderBy(desc("customers"), "segment", "tier").limit(
        len(ACTIONS)
    )


def estimate_campaign_roi(
    customers_df: DataFrame, cost_per_customer: float = 25.0, success_rate: float = 0.10
) -> DataFrame:
    """Estimate the cost and return of contacting each audience. Past acquisition costs are sunk and excluded."""
    audience_totals = []
    for audience, (segments, tiers) in AUDIENCES.items():
        in_audience = col("segment").isin(segments) & col("tier").isin(tiers)
        future_value = zeroifnull(F.sum(when(in_audience, col("future_value"))))
        audience_totals.append(
            struct(
                lit(audience).alias("audience"),
                count_if(in_audience).alias("customers"),
                future_value.alias("future_value"),
            )
        )
    cost = col("customers") * float(cost_per_customer)
    retained_value = col("future_value") * success_rate
    return (
        customers_df.agg(array(*audience_totals).alias("audiences"))
        .select(inline("audiences"))
        .withColumns(
            {
                "cost": cost,
                "saved": retained_value,
                "net": retained_value - cost,
                "return_per_euro": try_divide(retained_value, cost),
                "break_even_rate": try_divide(cost, "future_value"),
            }
        )
    )
