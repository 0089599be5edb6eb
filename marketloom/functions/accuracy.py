"""Forecast accuracy metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from marketloom.functions.statistics import is_non_constant


def miss_pct(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Return the signed error as a percentage of the actual value, or null if the actual value is not positive."""
    return when(
        col(actual) > 0, try_divide(100 * (col(actual) - col(forecast)), actual)
    )


def mae(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Aggregate: the mean absolute error."""
    return avg(F.abs(col(actual) - col(forecast)))


def mse(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Aggregate: the mean squared error."""
    return avg((col(actual) - col(forecast)) ** 2)


def mape(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Aggregate: the mean absolute percentage error over rows with a positive actual value."""
    return avg(F.abs(miss_pct(actual, forecast)))


def error_metrics(actual: str = "actual", forecast: str = "forecast") -> list[Column]:
    """Aggregates: MAE, MSE, RMSE, MAPE, R-squared and MAPE expressed as a monetary amount."""
    mean_squared_error = mse(actual, forecast)
    return [
        mae(actual, forecast).alias("mae"),
        mean_squared_error.alias("mse"),
        sqrt(mean_squared_error).alias("rmse"),
        mape(actual, forecast).alias("mape"),
        when(
            is_non_constant(actual), 1 - try_divide(mean_squared_error, var_pop(actual))
        ).alias("r2"),
        (mape(actual, forecast) / 100 * avg(actual)).alias("mape_money"),
    ]
