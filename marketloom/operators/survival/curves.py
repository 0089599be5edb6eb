"""Kaplan-Meier survival curves and their summary statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    exp,
    lead,
    least,
    lit,
    log,
    min_by,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketloom.functions.labels import bucket_label, first_match, ordinal_position
from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.common.ordering import compute_quartiles, global_window

Z_SCORE_95 = 1.959964
CURVE_OVERLAP_THRESHOLD = 0.05
RISK_GROUPS = ("Low", "Medium", "High", "Very high")


def censor_at(
    customers: DataFrame, end_date: date | None, inactivity_days: int = 180
) -> DataFrame:
    """Derive right-censored lifetimes from first and last purchase dates.

    Customers with no purchase in the last ``inactivity_days`` count as churned.
    """
    cutoff = date_sub(lit(end_date), inactivity_days)
    has_churned = col("last_date") <= cutoff
    observed_until = least("last_date", cutoff)
    return customers.filter(col("first_date") <= cutoff).select(
        "customer_id",
        col("first_date").alias("signup"),
        observed_until.alias("observed_until"),
        datediff(observed_until, "first_date").alias("duration_days"),
        has_churned.alias("event"),
        when(has_churned, "churned").otherwise("censored").alias("status"),
    )


def explode_dimensions(
    customers: DataFrame, dimensions: Sequence[str], overall: bool = False
) -> DataFrame:
    """Unpivot to one row per customer and dimension, with its ``level``; ``overall`` adds an ``all`` group."""
    if overall:
        customers = customers.withColumn("all", lit("all"))
        dimensions = ["all", *dimensions]
    return customers.unpivot(
        ["tenure", "churn"], list(dimensions), "dimension", "level"
    )


def build_life_table(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``churned`` and ``censored`` customers per group and tenure."""
    return customers.groupBy(*by, "tenure").agg(
        count_if(col("churn") == 1).alias("churned"),
        count_if(col("churn") == 0).alias("censored"),
    )


def kaplan_meier(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the survival probability per group and tenure, with a 95% log-log confidence interval."""
    tenure_asc_window = Window.partitionBy(*by).orderBy("tenure")
    tenure_desc_window = Window.partitionBy(*by).orderBy(desc("tenure"))
    churned = col("churned")
    at_risk = col("at_risk")
    survival = col("survival")
    greenwood_sum = F.sum(try_divide(churned / at_risk, at_risk - churned)).over(
        tenure_asc_window
    )
    half_width = when(
        (survival > 0) & (survival < 1),
        try_divide(Z_SCORE_95 * sqrt(greenwood_sum), -log(survival)),
    )
    return (
        build_life_table(customers, by)
        .withColumn(
            "at_risk", F.sum(churned + col("censored")).over(tenure_desc_window)
        )
        .withColumn("survival", product(1 - churned / at_risk).over(tenure_asc_window))
        .select(
            *by,
            "tenure",
            "at_risk",
            "churned",
            "censored",
            "survival",
            (survival ** exp(half_width)).alias("band_low"),
            (survival ** exp(-half_width)).alias("band_high"),
        )
    )


def survival_at(month: float) -> Column:
    """Aggregate a curve to its survival probability at ``month``, which is 1 before the first step."""
    return coalesce(F.min(when(col("tenure") <= month, col("survival"))), lit(1.0))


def median_lifetime() -> Column:
    """Aggregate a curve to the first tenure with survival of 0.5 or less, or null if it is never reached."""
    return F.min(when(col("survival") <= 0.5, col("tenure")))


def compute_survival_gaps(
    curves: DataFrame, early_month: int = 6, late_month: int = 24
) -> DataFrame:
    """Find the levels with the highest and lowest survival per dimension, and classify when their curves diverge."""
    level_stats = struct("level", "early", "late")
    sort_key = rounded_sort_key(col("late"))
    early_gap, late_gap = (
        col(f"best.{month}") - col(f"worst.{month}") for month in ("early", "late")
    )
    divergence = first_match(
        [
            (late_gap < CURVE_OVERLAP_THRESHOLD, "overlap"),
            (early_gap >= late_gap / 2, "early"),
        ],
        "late",
    )
    return (
        curves.groupBy("dimension", "level")
        .agg(
            survival_at(early_month).alias("early"),
            survival_at(late_month).alias("late"),
        )
        .groupBy("dimension")
        .agg(
            min_by(level_stats, struct(-sort_key, "level")).alias("best"),
            min_by(level_stats, struct(sort_key, "level")).alias("worst"),
        )
        .select(
            "dimension",
            col("best.level").alias("best_level"),
            col("worst.level").alias("worst_level"),
            col("best.late").alias(f"best_{late_month}"),
            col("worst.late").alias(f"worst_{late_month}"),
            early_gap.alias(f"gap_{early_month}"),
            late_gap.alias(f"gap_{late_month}"),
            divergence.alias("verdict"),
        )
    )


def risk_group_curves(customers: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve for each ``risk`` quartile; tied scores fall in the same group."""
    risk_group = bucket_label(
        col("risk"), compute_quartiles(customers, "risk"), RISK_GROUPS
    )
    return kaplan_meier(customers.withColumn("risk_group", risk_group), ["risk_group"])


def summarize_risk_groups(curves: DataFrame, month: int = 12) -> DataFrame:
    """Summarise outcomes per risk group, flagging groups whose survival is close to that of the next riskier one."""
    customer_count = col("churned") + col("censored")
    survival = col(f"survival_{month}")
    next_survival = lead(survival).over(
        global_window().orderBy(ordinal_position(RISK_GROUPS, "risk_group"))
    )
    return (
        curves.groupBy("risk_group")
        .agg(
            F.sum(customer_count).alias("customers"),
            (F.sum("churned") / F.sum(customer_count)).alias("churn_rate"),
            (F.sum(customer_count * col("tenure")) / F.sum(customer_count)).alias(
                "mean_tenure"
            ),
            survival_at(month).alias(f"survival_{month}"),
        )
        .withColumn(
            "overlaps_next", F.abs(survival - next_survival) < CURVE_OVERLAP_THRESHOLD
        )
    )
