"""An interpretable additive forecast: piecewise linear trend, yearly seasonality and holiday effects.

Each series is fitted with a Bayesian linear regression. ``flexibility`` is the changepoint prior scale,
relative to the maximum absolute sales and the length of the training period.
"""

from collections.abc import Hashable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    try_divide,
    unix_date,
    when,
)

from marketloom.functions.dates import DAYS_PER_YEAR
from marketloom.operators.series.weekly import apply_series_udf, explode_weeks

Calendar = Mapping[Hashable, Sequence[int]]

DEFAULT_FLEXIBILITY = 0.05
NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_FOURIER_ORDER = 10

_WEAK_PRIOR_SCALE = 10.0
_Z_SCORE_95 = 1.96
_COMPONENTS = ("trend", "yearly", "holidays", "margin")


def _fit_components(
    holidays: Calendar, flexibility: float, days: np.ndarray, sales: np.ndarray
) -> tuple:
    """Fit on ``sales``, which covers a prefix of ``days``, and return the components and margin for all days."""
    train_size = len(sales)
    scaled_time = np.arange(len(days)) / (train_size - 1)
    angles = np.outer(
        2 * np.pi * days / DAYS_PER_YEAR, np.arange(1, YEARLY_FOURIER_ORDER + 1)
    )
    holiday_indicators = [
        flags
        for dates in holidays.values()
        if (flags := np.isin(days, dates))[:train_size].any()
    ]
    feature_blocks = [
        np.column_stack(
            [
                np.ones(len(days)),
                np.maximum(
                    scaled_time[:, None]
                    - np.linspace(0, CHANGEPOINT_RANGE, NUM_CHANGEPOINTS + 1),
                    0,
                ),
            ]
        ),
        np.column_stack([np.sin(angles), np.cos(angles)]),
        np.reshape(holiday_indicators, (-1, len(days))).T,
    ]
    design = np.hstack(feature_blocks)
    scale = np.abs(sales).max() or 1.0
    prior_scales = np.full(design.shape[1], _WEAK_PRIOR_SCALE * scale)
    prior_scales[2 : 2 + NUM_CHANGEPOINTS] = flexibility * scale

    # The ridge penalty depends on the noise level, which must be estimated from a fit. Two iterations are enough.
    gram_matrix = design[:train_size].T @ design[:train_size]
    noise_std = 0.05 * scale
    for _ in range(2):
        inverse = np.linalg.inv(gram_matrix + np.diag((noise_std / prior_scales) ** 2))
        coefficients = inverse @ (design[:train_size].T @ sales)
        residual_dof = max(train_size - np.sum(inverse * gram_matrix), 1.0)
        noise_std = max(
            np.linalg.norm(sales - design[:train_size] @ coefficients)
            / np.sqrt(residual_dof),
            1e-4 * scale,
        )
    block_coefficients = np.split(
        coefficients, np.cumsum([block.shape[1] for block in feature_blocks[:-1]])
    )
    margin = (
        _Z_SCORE_95 * noise_std * np.sqrt(1 + np.sum(design @ inverse * design, axis=1))
    )
    return (
        *(
            block @ weights
            for block, weights in zip(feature_blocks, block_coefficients)
        ),
        margin,
    )


def forecast_additive(
    holdouts: DataFrame, holidays: Calendar, flexibility: float = DEFAULT_FLEXIBILITY
) -> DataFrame:
    """Return the forecast, components and 95% prediction interval for each holdout's training and test weeks.

    ``holidays`` maps each holiday to its dates, in days since the Unix epoch.
    """
    if flexibility <= 0:
        raise ValueError("flexibility must be positive")
    actuals = concat("history", "actuals")
    first_day = unix_date("first_week")
    days = sequence(first_day, first_day + 7 * (size(actuals) - 1), lit(7))
    schema = ", ".join(f"{component} array<double>" for component in _COMPONENTS)
    fitted = holdouts.withColumn(
        "fit",
        apply_series_udf(
            partial(_fit_components, holidays, flexibility), schema, days, "history"
        ),
    )
    forecast = col("trend") + col("yearly") + col("holidays")
    components = {component: col("fit")[component] for component in _COMPONENTS}
    return explode_weeks(
        fitted,
        ["store", "fold", "test_from"],
        "first_week",
        actual=actuals,
        **components,
    ).select(
        "store",
        "fold",
        "week_date",
        "actual",
        (col("week_date") >= col("test_from")).alias("is_test"),
        "trend",
        "yearly",
        "holidays",
        forecast.alias("forecast"),
        (forecast - col("margin")).alias("band_low"),
        (forecast + col("margin")).alias("band_high"),
    )


def additive_summary(forecasts: DataFrame) -> DataFrame:
    """Summarize each series' component magnitudes, plus trend drift and interval coverage in the test period."""
    test_week = when(col("is_test"), col("week_date"))
    drift = try_divide(max_by("trend", test_week), min_by("trend", test_week)) - 1
    in_interval = when(
        col("is_test"), col("actual").between(col("band_low"), col("band_high"))
    )
    return forecasts.groupBy("store").agg(
        F.max("yearly").alias("seasonal_peak"),
        max_by("week_date", "yearly").alias("peak_week"),
        F.min("yearly").alias("seasonal_low"),
        min_by("week_date", "yearly").alias("low_week"),
        max_by("holidays", F.abs("holidays")).alias("largest_holiday_effect"),
        (max_by("trend", "week_date") - min_by("trend", "week_date")).alias(
            "trend_change"
        ),
        (100 * drift).alias("trend_drift_pct"),
        avg(in_interval.cast("double")).alias("coverage"),
    )
