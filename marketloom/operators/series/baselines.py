"""Baseline forecasts that need no fitting. Each maps a sales history array to ``horizon`` weekly forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    element_at,
    flatten,
    lit,
    size,
    try_divide,
    zip_with,
)

from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.functions.numeric import array_sum, round_to_cents
from marketloom.operators.series.weekly import WEEKS_PER_QUARTER


def naive(history: Column, horizon: int) -> Column:
    """Repeat the last observed value over the horizon."""
    return array_repeat(element_at(history, -1), horizon)


def mean(history: Column, horizon: int) -> Column:
    """Repeat the historical mean over the horizon."""
    return array_repeat(array_sum(history) / size(history), horizon)


def seasonal_naive(history: Column, horizon: int) -> Column:
    """Repeat the last year of observations over the horizon."""
    repeated_years = array_repeat(
        F.slice(history, -WEEKS_PER_YEAR, WEEKS_PER_YEAR), horizon // WEEKS_PER_YEAR + 1
    )
    return F.slice(flatten(repeated_years), 1, horizon)


def growth(history: Column, horizon: int) -> Column:
    """Scale the seasonal naive forecast by the last quarter's year-over-year growth factor."""
    last_quarter_total, prior_year_quarter_total = (
        round_to_cents(
            array_sum(F.slice(history, -WEEKS_PER_QUARTER - lag, WEEKS_PER_QUARTER))
        )
        for lag in (0, WEEKS_PER_YEAR)
    )
    growth_factors = array_repeat(
        coalesce(try_divide(last_quarter_total, prior_year_quarter_total), lit(1.0)),
        horizon,
    )
    return zip_with(
        seasonal_naive(history, horizon),
        growth_factors,
        lambda sales, factor: sales * factor,
    )
