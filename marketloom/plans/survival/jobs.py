"""Survival analysis of ``subscribers`` rows without nulls, and survival data derived from ``invoice_lines``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.operators.churn.subscribers import (
    KEYS,
    LABEL,
    TEXT_FEATURES,
    drop_incomplete_rows,
)
from marketloom.operators.customers.transactions import last_day, filter_valid_lines
from marketloom.operators.survival import curves, grading
from marketloom.operators.survival.comparison import compare_survival_models
from marketloom.operators.survival.features import SurvivalFeatures
from marketloom.operators.survival.linear import CoxModel, fit_cox
from marketloom.operators.survival.timeline import Timeline
from marketloom.runtime import create_local_dataframe, run_concurrently
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table


def _read_complete_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, data_dir, "subscribers"))


def _fit_cox_model(customers: DataFrame) -> CoxModel:
    features, timeline = run_concurrently(
        customers.sparkSession,
        [lambda: SurvivalFeatures.fit(customers), lambda: Timeline.of(customers)],
    )
    return fit_cox(customers, features, timeline)


def customer_lifetimes_censored(
    spark: SparkSession, data_dir: str, silent_days: int = 180
) -> DataFrame:
    """Derive right-censored customer lifetimes from transactions, which have no explicit churn event.

    Returns one row per customer whose first purchase is at least ``silent_days`` before the last transaction date.
    Customers inactive for that period count as churned; the rest are censored at the start of the period.
    """
    valid_lines = filter_valid_lines(read_table(spark, data_dir, "invoice_lines"))
    activity_spans = valid_lines.groupBy("customer_id").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )
    return curves.censor_at(activity_spans, last_day(valid_lines), silent_days)


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of subscriber retention with 95% confidence intervals.

    Returns one row per group and observed tenure. The groups are the overall population and each gender,
    subscription type and contract length.
    """
    groups = curves.explode_dimensions(
        _read_complete_subscribers(spark, data_dir), TEXT_FEATURES, overall=True
    )
    return curves.kaplan_meier(groups, ["dimension", "level"])


def survival_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dimension's highest- and lowest-retention groups at 6 and 24 months.

    Returns one row per dimension. ``verdict`` reports whether the two curves ``overlap`` or diverge ``early``
    or ``late``, which indicates when an intervention would be needed.
    """
    groups = curves.explode_dimensions(
        _read_complete_subscribers(spark, data_dir), TEXT_FEATURES
    )
    return curves.compute_survival_gaps(
        curves.kaplan_meier(groups, ["dimension", "level"])
    )


def cox_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's churn hazard ratio with a Cox proportional hazards model.

    Returns one row per feature. Ratios are per standard deviation for numeric features, and relative to the
    column's first level for categorical features.
    """
    model = _fit_cox_model(_read_complete_subscribers(spark, data_dir))
    rows = [
        (name, math.exp(coef), coef)
        for name, coef in zip(model.features.columns(), model.coefficients)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, hazard_ratio double, coefficient double"
    )


def survival_customer_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: tuple[int, ...] = (6, 12, 24),
) -> DataFrame:
    """Predict each subscriber's median survival time and survival probability at the given ``months``.

    Returns one row per subscriber. Publishes ``survival_outlook`` with the unscaled features and saves the
    model as ``hazards_model``.
    """
    outputs = JobOutputs(spark, out_dir)
    customers = _read_complete_subscribers(spark, data_dir)
    model = _fit_cox_model(customers)
    prediction_cols = {
        f"survival_{month}": col("survival")[i] for i, month in enumerate(months)
    }
    prediction_cols["median_months"] = model.median_tenure()
    outputs.save_document("hazards_model", model.to_document())
    predictions = (
        model.predict(customers, months).withColumns(prediction_cols).drop("survival")
    )
    return outputs.publish("survival_outlook", predictions).select(
        *KEYS, "tenure", LABEL, *prediction_cols
    )


def survival_customer_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict individual survival curves, with one row per subscriber and month.

    Fits a new Cox model unless ``model_dir`` points to one saved by :func:`survival_customer_outlook`.
    """
    customers = _read_complete_subscribers(spark, data_dir)
    if model_dir is None:
        return _fit_cox_model(customers).curves(customers, KEYS)
    return CoxModel.from_document(
        JobOutputs(spark, model_dir).load_document("hazards_model")
    ).curves(customers, KEYS)


def survival_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare a Cox model, a survival forest and a ranking-only model on held-out subscribers.

    Returns one row per model with its train and test concordance and, if it predicts survival curves, its
    Brier score. Publishes ``auc_over_time``.
    """
    summary, aucs = compare_survival_models(_read_complete_subscribers(spark, data_dir))
    JobOutputs(spark, out_dir).publish("auc_over_time", aucs)
    return summary


def report_concordance(customers: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Compute the concordance of a ``risk`` column and publish one concordant and one discordant example pair."""
    counts, _ = run_concurrently(
        customers.sparkSession,
        [
            lambda: grading.concordance(customers),
            lambda: outputs.publish(
                "example_pairs", grading.example_pairs(customers, KEYS)
            ),
        ],
    )
    return counts


def report_risk_groups(customers: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Bucket a ``risk`` column into quartiles, publish their observed survival curves and return a summary."""
    return curves.summarize_risk_groups(
        outputs.publish("risk_group_curves", curves.risk_group_curves(customers))
    )


def cox_risk_strata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate whether observed churn follows the order of the Cox model's risk quartiles.

    Returns one row per quartile of predicted risk. Publishes their observed curves as ``risk_group_curves``.
    """
    customers = _read_complete_subscribers(spark, data_dir)
    return report_risk_groups(
        customers.withColumn("risk", _fit_cox_model(customers).risk()),
        JobOutputs(spark, out_dir),
    )
