"""Tree-based forecasts from a materialized feature table with series levels and store attributes."""

import warnings
from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from marketloom.functions.accuracy import error_metrics, miss_pct
from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.operators.panel.features import (
    CALENDAR,
    IDENTITY,
    RELATIVE_LAGS,
    STORE_FACTS,
    trend_line,
)
from marketloom.operators.panel.trees import (
    DEPTH,
    ROW_KEYS,
    Target,
    TreeForecast,
    boosted_trees,
    fit_trees,
)
from marketloom.operators.series.weekly import WEEKS_PER_QUARTER
from marketloom.runtime import materialize

MAX_TREES = 600
SMALL_SALES_THRESHOLD = 100


def in_split(*split_names: str) -> Column:
    return col("split").isin(*split_names)


def _get_grain_features(grain: str) -> tuple[str, ...]:
    return CALENDAR + RELATIVE_LAGS + IDENTITY[grain]


def fit_store_model(
    store_features: DataFrame, max_depth: int = DEPTH, max_trees: int = MAX_TREES
) -> TreeForecast:
    """Fit one model for all stores with early stopping on validation error. Warn if it reaches ``max_trees``."""
    train_val_df = store_features.filter(~in_split("test"))
    estimator = boosted_trees(max_trees, max_depth)
    model = fit_trees(
        estimator,
        train_val_df,
        _get_grain_features("store"),
        Target.of(relative=True),
        in_split("validation"),
    )
    if model.trees == max_trees:
        warnings.warn(
            f"the validation error was still falling at most_trees={max_trees}",
            stacklevel=2,
        )
    return model


def fit_grain_model(
    estimator: GBTRegressor | RandomForestRegressor, features_df: DataFrame, grain: str
) -> TreeForecast:
    """Fit one model for all series at the given grain, using every row before the test split."""
    return fit_trees(
        estimator,
        features_df.filter(~in_split("test")),
        _get_grain_features(grain),
        Target.of(relative=True),
    )


def forecast_test_weeks(
    features_df: DataFrame, model: TreeForecast, key_cols: Sequence[str]
) -> DataFrame:
    """Return actual sales, the seasonal naive baseline and the one-week-ahead forecast for each test week."""
    return model.predict(features_df.filter(in_split("test"))).select(
        *key_cols,
        "week_date",
        col("sales").alias("actual"),
        col("lag_52").alias("seasonal_naive"),
        "forecast",
    )


def compare_errors_to_baseline(forecasts: DataFrame) -> DataFrame:
    """Compute all error metrics for the boosted model and the seasonal naive baseline."""
    return (
        forecasts.withColumnRenamed("forecast", "boosted")
        .unpivot("actual", ["boosted", "seasonal_naive"], "model", "forecast")
        .groupBy("model")
        .agg(*error_metrics())
    )


def aggregate_chain_totals(forecasts: DataFrame) -> DataFrame:
    """Sum actual, baseline and forecast sales per week."""
    totals = (
        F.sum(name).alias(name) for name in ("actual", "seasonal_naive", "forecast")
    )
    return forecasts.groupBy("week_date").agg(*totals)


def with_chain_totals(forecasts: DataFrame) -> DataFrame:
    """Flag rows with sales too low for percentage errors and add chain totals for each of the 13 test weeks."""
    rename_map = {"actual": "chain_actual", "forecast": "chain_forecast"}
    totals = (
        aggregate_chain_totals(forecasts)
        .select("week_date", *rename_map)
        .withColumnsRenamed(rename_map)
    )
    is_small = (col("actual") < SMALL_SALES_THRESHOLD).alias("is_small")
    return forecasts.join(broadcast(totals), "week_date").select(
        *forecasts.columns, is_small, *rename_map.values()
    )


def find_misleading_percent_error(
    forecasts: DataFrame, target_pct: float = 500
) -> DataFrame:
    """Return the low-sales row with percentage error closest to ``target_pct``, to show how small actuals inflate it."""
    return (
        forecasts.filter((col("actual") > 0) & (col("actual") < SMALL_SALES_THRESHOLD))
        .withColumn("miss_pct", F.abs(miss_pct()))
        .orderBy(F.abs(col("miss_pct") - target_pct), *ROW_KEYS)
        .limit(1)
    )


def hybrid_forecasts(
    store_features: DataFrame, test_weeks: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Forecast with a linear trend per store plus one boosted model fitted to the residuals without lag features.

    Trees cannot extrapolate beyond their training range; the linear trend lets a growing store's forecast do so.
    """
    if not 1 <= test_weeks <= WEEKS_PER_YEAR:
        raise ValueError(f"test_weeks must lie between 1 and {WEEKS_PER_YEAR}")
    is_train = col("weeks_ago") >= test_weeks
    slope, trend = trend_line(is_train)
    trend_df = materialize(
        store_features.withColumns({"slope": slope, "trend": trend}).dropna(
            subset="slope"
        )
    )
    residual_target = Target.of(relative=False, baseline=col("trend"))
    model = fit_trees(
        boosted_trees(),
        trend_df.filter(is_train),
        CALENDAR + STORE_FACTS,
        residual_target,
    )
    return (
        model.predict(trend_df.filter(~is_train))
        .withColumn("remainder", col("forecast") - col("trend"))
        .select(
            "store",
            "week_date",
            col("sales").alias("actual"),
            "slope",
            "trend",
            "remainder",
        )
        .withColumn("forecast", col("trend") + col("remainder"))
    )
