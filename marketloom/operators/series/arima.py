"""The seasonal model SARIMA(1,0,1)(0,1,1,52), fitted by conditional least squares."""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column

from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.operators.series.weekly import apply_series_udf

_SEARCH_STEPS = (0.25, 0.0625)
_MAX_COEFFICIENT = 0.95


def _compute_residuals(
    seasonal_diffs: np.ndarray, ar: np.ndarray, ma: np.ndarray, seasonal_ma: np.ndarray
) -> np.ndarray:
    """Compute each candidate's weekly residuals, inverting the non-seasonal and then the seasonal MA term."""
    residuals = (
        seasonal_diffs[:, None] - ar * np.append(0.0, seasonal_diffs[:-1])[:, None]
    )
    for week in range(1, len(residuals)):
        residuals[week] -= ma * residuals[week - 1]
    for week in range(WEEKS_PER_YEAR, len(residuals)):
        residuals[week] -= seasonal_ma * residuals[week - WEEKS_PER_YEAR]
    return residuals


def _fit_seasonal_arima(horizon: int, sales: np.ndarray) -> tuple | None:
    """Fit by coarse-to-fine grid search and forecast ``horizon`` weeks. Ties go to the offsets nearest 0."""
    if len(sales) <= WEEKS_PER_YEAR:
        return None
    seasonal_diffs = sales[WEEKS_PER_YEAR:] - sales[:-WEEKS_PER_YEAR]
    offsets = np.array(list(product((0, -1, 1, -2, 2, -3, 3), repeat=3)))
    best_params = np.zeros(3)
    for step in _SEARCH_STEPS:
        candidates = (best_params + step * offsets).clip(
            -_MAX_COEFFICIENT, _MAX_COEFFICIENT
        )
        residuals = _compute_residuals(seasonal_diffs, *candidates.T)
        best_index = np.square(residuals).sum(axis=0).argmin()
        best_params = candidates[best_index]

    ar, ma, seasonal_ma = best_params
    ma_polynomial = np.convolve(
        [1, ma], np.r_[1, np.zeros(WEEKS_PER_YEAR - 1), seasonal_ma]
    )
    ma_terms = np.convolve(
        np.append(residuals[:, best_index], np.zeros(horizon)), ma_polynomial
    )[len(seasonal_diffs) :][:horizon]
    extended_sales = list(sales)
    seasonal_diff = seasonal_diffs[-1]
    for ma_term in ma_terms:
        seasonal_diff = ar * seasonal_diff + ma_term
        extended_sales.append(extended_sales[-WEEKS_PER_YEAR] + seasonal_diff)
    return ar, ma, seasonal_ma, extended_sales[-horizon:]


def fit_seasonal_arima(history: Column, horizon: int) -> Column:
    """Return the three fitted coefficients and ``forecasts``. Requires more than a year of history."""
    schema = "ar double, ma double, seasonal_ma double, forecasts array<double>"
    return apply_series_udf(partial(_fit_seasonal_arima, horizon), schema, history)
