"""Simple exponential smoothing (level only) and Holt-Winters (level, trend and yearly seasonality)."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    element_at,
    explode,
    lit,
    max_by,
    sqrt,
    transform,
    try_divide,
)

from marketloom.functions.accuracy import mae, mape, mse
from marketloom.functions.dates import WEEKS_PER_YEAR, add_weeks
from marketloom.operators.series.baselines import seasonal_naive
from marketloom.operators.series.weekly import apply_series_udf, explode_weeks

# Search grid for the Holt-Winters smoothing parameters. The seasonal weight is not identifiable from only
# two years of data; in that case the first value is selected, which averages the two years.
LEVEL_WEIGHTS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
TREND_WEIGHTS = (0.0, 0.01, 0.05, 0.1, 0.5)
SEASON_WEIGHTS = (0.5, 0.1, 0.3, 0.7, 0.9)


def smooth(series: DataFrame, alpha_pcts: Sequence[int]) -> DataFrame:
    """Return the one-step-ahead ``forecast`` per series and alpha for every observed week and the next week."""
    alpha = col("alpha_pct") / 100
    predictions = aggregate(
        "sales",
        F.slice("sales", 1, 1),
        lambda acc, sales: array_append(
            acc, alpha * sales + (1 - alpha) * element_at(acc, -1)
        ),
    )
    series_with_alpha = series.withColumn("alpha_pct", explode(lit(list(alpha_pcts))))
    return explode_weeks(
        series_with_alpha,
        ["store", "alpha_pct"],
        "first_week",
        actual=col("sales"),
        forecast=predictions,
    )


def smoothing_errors(smoothed: DataFrame) -> DataFrame:
    """Compute one-step-ahead error metrics for :func:`smooth`, skipping the first week, which seeds the recursion."""
    return (
        smoothed.filter(col("position") > 0)
        .groupBy("store", "alpha_pct")
        .agg(
            max_by("forecast", "position").alias("next_forecast"),
            mae().alias("mae"),
            sqrt(mse()).alias("rmse"),
            mape().alias("mape"),
        )
    )


def _fit_holt_winters(sales: np.ndarray) -> tuple | None:
    """Run a vectorised grid search for the parameters with the lowest sum of squared one-step-ahead errors."""
    if len(sales) < 2 * WEEKS_PER_YEAR:
        return None
    alpha, beta, gamma = np.array(
        list(product(LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS))
    ).T
    first_year, second_year = sales[: 2 * WEEKS_PER_YEAR].reshape(2, -1)
    level = first_year.mean()
    trend = (second_year.mean() - first_year.mean()) / WEEKS_PER_YEAR
    levels = []
    trends = []
    seasonals = list(first_year - level)
    sse = 0.0
    for actual in sales[WEEKS_PER_YEAR:]:
        error = actual - (level + trend + seasonals[-WEEKS_PER_YEAR])
        correction = alpha * error
        level = level + trend + correction
        trend = trend + beta * correction
        sse = sse + error**2
        levels.append(level)
        trends.append(trend)
        seasonals.append(seasonals[-WEEKS_PER_YEAR] + gamma * (error - correction))
    best_index = sse.argmin()
    # Copy the slice: a view would keep every candidate's components in memory for the lifetime of the result.
    components = np.array([levels, trends, seasonals[WEEKS_PER_YEAR:]])[
        :, :, best_index
    ].copy()
    return alpha[best_index], beta[best_index], gamma[best_index], *components


def fit_holt_winters(history: Column) -> Column:
    """Fit additive Holt-Winters to at least two years of history.

    Returns the smoothing parameters and the weekly components from the second year onward.
    """
    param_fields = "alpha double, beta double, gamma double"
    component_fields = (
        "levels array<double>, trends array<double>, seasons array<double>"
    )
    return apply_series_udf(
        _fit_holt_winters, f"{param_fields}, {component_fields}", history
    )


def forecast_holt_winters(fit: Column, horizon: int) -> Column:
    """Forecast ``horizon`` weeks by extrapolating the final level and trend and adding last year's seasonality."""
    level = element_at(fit.levels, -1)
    trend = element_at(fit.trends, -1)
    return transform(
        seasonal_naive(fit.seasons, horizon),
        lambda seasonal, week: level + (week + 1) * trend + seasonal,
    )


def explode_holt_winters_components(fitted: DataFrame) -> DataFrame:
    """Explode each ``fit`` into level, trend and seasonality per training week, with the annualised trend in percent."""
    fit = col("fit")
    second_year_start = add_weeks("first_week", WEEKS_PER_YEAR)
    weekly_rows = explode_weeks(
        fitted,
        ["store"],
        second_year_start,
        level=fit.levels,
        trend=fit.trends,
        season=fit.seasons,
    )
    yearly_growth_pct = try_divide(100 * WEEKS_PER_YEAR * col("trend"), "level")
    return weekly_rows.drop("position").withColumn(
        "trend_pct_per_year", yearly_growth_pct
    )
