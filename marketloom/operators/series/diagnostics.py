"""Forecastability diagnostics: trend, seasonality, autocorrelation and stationarity."""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.functions.numeric import rounded_sort_key, round_to_cents
from marketloom.functions.statistics import is_non_constant
from marketloom.operators.common.joins import null_safe_join
from marketloom.operators.series.weekly import apply_series_udf, explode_weeks

MAX_LAGS = 60
MIN_P_VALUE = 1e-9

# Augmented Dickey-Fuller test: number of lagged differences, minimum observations and 5% critical value.
ADF_LAGS = 4
ADF_MIN_OBSERVATIONS = 20
ADF_CRITICAL_VALUE = -2.86


def _explode_observed_sales(
    series: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    return explode_weeks(
        series, ["store", *passthrough_cols], "first_week", observed=col("sales")
    )


def _annual_trend_pct(value_col: str) -> Column:
    """Return an aggregate expression for the annualised least-squares slope as a percentage of the mean."""
    slope = regr_slope(value_col, "position")
    return when(
        round_to_cents(F.sum(value_col)) != 0,
        try_divide(100 * WEEKS_PER_YEAR * slope, avg(value_col)),
    )


def _slope_p_value(fit: np.ndarray) -> tuple[float]:
    """Compute a slope's two-sided Student's t-test p-value from its R-squared and degrees of freedom.

    The distribution is a power series in 1 - R^2 (Abramowitz and Stegun 26.7.3 and 26.7.4). The leading
    terms sum to the central probability and the rest to the tail probability, so a small p-value is
    summed directly to avoid catastrophic cancellation.
    """
    r_squared, (num_central_terms, dof_parity) = min(fit[0], 1.0), divmod(
        int(fit[1]), 2
    )
    numerators = 2 * np.arange(10 * num_central_terms + 30) + 1 + dof_parity
    first_term = np.sqrt(r_squared) * (
        2 / np.pi * np.sqrt(1 - r_squared) if dof_parity else 1
    )
    terms = np.append(
        first_term, (1 - r_squared) * numerators / (numerators + 1)
    ).cumprod()
    tail_probability = (
        1
        - dof_parity * 2 / np.pi * np.arcsin(np.sqrt(r_squared))
        - terms[:num_central_terms].sum()
    )
    return (
        max(
            (
                tail_probability
                if tail_probability > 1e-3
                else terms[num_central_terms:].sum()
            ),
            MIN_P_VALUE,
        ),
    )


def run_trend_tests(series: DataFrame, prices: DataFrame) -> DataFrame:
    """Test each series for a linear trend in nominal and real sales, using its first non-null CPI as the base."""
    cpi_position = when(col("cpi").isNotNull(), col("position"))
    base_cpi = min_by("cpi", cpi_position).over(Window.partitionBy("store"))
    is_testable = (count("value") >= 3) & is_non_constant("value")
    fit = when(col("r_squared").isNotNull(), array("r_squared", col("weeks") - 2))
    return (
        null_safe_join(
            _explode_observed_sales(series), prices, ["store", "week_date"], "left"
        )
        .withColumns(
            {
                "nominal": col("observed"),
                "real": col("observed") * (base_cpi / col("cpi")),
            }
        )
        .unpivot(["store", "position"], ["nominal", "real"], "basis", "value")
        .groupBy("store", "basis")
        .agg(
            count("value").cast("int").alias("weeks"),
            when(is_testable, regr_slope("value", "position")).alias("slope"),
            when(is_testable, _annual_trend_pct("value")).alias("pct_per_year"),
            when(is_testable, regr_r2("value", "position")).alias("r_squared"),
        )
        .withColumn(
            "p_value", apply_series_udf(_slope_p_value, "p_value double", fit).p_value
        )
    )


def _centred_yearly_mean() -> Column:
    """Return the centred 53-week moving average with half-weighted endpoints, or null near a series' ends."""
    half_year = WEEKS_PER_YEAR // 2
    ordered_window = Window.partitionBy("store").orderBy("position")
    left_sum = F.sum("observed").over(
        ordered_window.rowsBetween(-half_year, half_year - 1)
    )
    right_sum = F.sum("observed").over(
        ordered_window.rowsBetween(1 - half_year, half_year)
    )
    has_full_window = col("position").between(half_year, col("weeks") - half_year - 1)
    return when(has_full_window, (left_sum + right_sum) / (2 * WEEKS_PER_YEAR))


def _remove_component(value: Column, component: Column) -> Column:
    return when(col("model") == "additive", value - component).otherwise(
        try_divide(value, component)
    )


def decompose(series: DataFrame) -> DataFrame:
    """Decompose each series of at least two years into trend, yearly seasonality and residual.

    The trend is a centred yearly moving average. Strictly positive series also get a multiplicative
    decomposition, which removes components by division instead of subtraction.
    """
    models = F.slice(
        lit(["additive", "multiplicative"]),
        1,
        when(array_min("sales") > 0, 2).otherwise(1),
    )
    eligible_series = series.filter(col("weeks") >= 2 * WEEKS_PER_YEAR).withColumn(
        "models", models
    )
    detrended = _remove_component(col("observed"), col("trend"))
    phase_mean = col("phase_mean")
    phase_window = Window.partitionBy(
        "store", "model", col("position") % WEEKS_PER_YEAR
    )
    first_year_phase_mean = when(col("position") < WEEKS_PER_YEAR, phase_mean)
    return (
        _explode_observed_sales(eligible_series, "weeks", "models")
        .withColumn("trend", _centred_yearly_mean())
        .withColumn("model", explode("models"))
        .withColumn("phase_mean", avg(detrended).over(phase_window))
        .withColumn(
            "seasonal",
            _remove_component(
                phase_mean,
                avg(first_year_phase_mean).over(Window.partitionBy("store", "model")),
            ),
        )
        .withColumn("residual", _remove_component(detrended, col("seasonal")))
        .select(
            "store", "model", "week_date", "observed", "trend", "seasonal", "residual"
        )
    )


def _correlogram(lags: int, values: np.ndarray) -> tuple | None:
    """Compute autocorrelations, then partial autocorrelations using the Durbin-Levinson recursion."""
    if values.min() == values.max():
        return None
    deviations = values - values.mean()
    acf = np.correlate(deviations, deviations, "full")[len(values) :][:lags] / (
        deviations @ deviations
    )
    coefficients, pacf = np.empty(0), []
    for order, correlation in enumerate(acf):
        partial_corr = (correlation - coefficients @ acf[:order][::-1]) / (
            1 - coefficients @ acf[:order]
        )
        coefficients = np.append(
            coefficients - partial_corr * coefficients[::-1], partial_corr
        )
        pacf.append(partial_corr)
    return acf, pacf


def correlogram(lags: int = MAX_LAGS) -> Column:
    """Return the ``acf`` and ``pacf`` arrays for each row's ``sales``, or null if the series is constant."""
    return apply_series_udf(
        partial(_correlogram, lags), "acf array<double>, pacf array<double>", "sales"
    )


def autocorrelations(series: DataFrame, lags: int = MAX_LAGS) -> DataFrame:
    """Return each series' ACF and PACF at lags 1 to ``lags``, with the 95% confidence band for white noise."""
    confidence_band = 1.96 / sqrt("weeks")
    return (
        series.withColumn("found", correlogram(lags))
        .select("store", "weeks", "found.*")
        .select("store", "weeks", posexplode(arrays_zip("acf", "pacf")))
        .select(
            "store",
            (col("pos") + 1).alias("lag"),
            "col.*",
            confidence_band.alias("band"),
            (F.abs("col.acf") > confidence_band).alias("significant"),
        )
    )


def _dickey_fuller(values: np.ndarray) -> tuple[int, float | None]:
    """Return the ADF regression's observation count and test statistic.

    The statistic is ``None`` if there are too few observations or the fit is perfect or rank-deficient.
    """
    num_observations = max(len(values) - 1 - ADF_LAGS, 0)
    if num_observations < ADF_MIN_OBSERVATIONS:
        return num_observations, None
    regression_data = np.column_stack(
        [values[ADF_LAGS:-1], sliding_window_view(np.diff(values), ADF_LAGS + 1)]
    )
    regression_data -= regression_data.mean(axis=0)
    regressors = regression_data[:, :-1]
    differences = regression_data[:, -1]
    tolerance = 1e-10 * np.linalg.norm(values)
    coefficients, _, _, singular_values = np.linalg.lstsq(regressors, differences)
    residual_norm = np.linalg.norm(differences - regressors @ coefficients)
    if min(singular_values.min(), residual_norm) <= tolerance:
        return num_observations, None
    standard_error = (
        residual_norm
        / np.sqrt(num_observations - ADF_LAGS - 2)
        * np.linalg.norm(np.linalg.pinv(regressors)[0])
    )
    return num_observations, coefficients[0] / standard_error


def dickey_fuller(values: Column | str) -> Column:
    """Run the augmented Dickey-Fuller test on an array, returning ``observations`` and ``statistic``."""
    return apply_series_udf(
        _dickey_fuller, "observations int, statistic double", values
    )


def run_stationarity_tests(series: DataFrame) -> DataFrame:
    """Run the ADF stationarity test on each series' levels and first differences."""
    current_sales, lagged_sales = (
        F.slice("sales", start, col("weeks") - 1) for start in (2, 1)
    )
    values_by_form = create_map(
        lit("level"),
        "sales",
        lit("difference"),
        zip_with(
            current_sales, lagged_sales, lambda current, previous: current - previous
        ),
    )
    return (
        series.select("store", explode(values_by_form).alias("form", "values"))
        .withColumn("test", dickey_fuller("values"))
        .select(
            "store",
            "form",
            "test.*",
            (col("test.statistic") < ADF_CRITICAL_VALUE).alias("stationary"),
        )
    )


def summarize_diagnostics(series: DataFrame) -> DataFrame:
    """Return one row of diagnostics per series, including seasonal peak and trough. Expects materialized input."""
    trends = (
        _explode_observed_sales(series)
        .groupBy("store")
        .agg(_annual_trend_pct("observed").alias("trend_pct_per_year"))
    )
    detrended = col("seasonal") + col("residual")
    explained_variance_ratio = 1 - try_divide(var_pop("residual"), var_pop(detrended))
    seasonal_stats = (
        decompose(series)
        .filter(col("model") == "additive")
        .groupBy("store")
        .agg(
            when(
                is_non_constant(F.round(detrended, 6)),
                greatest(explained_variance_ratio, lit(0.0)),
            ).alias("seasonal_strength"),
            *(
                (F.max(component) - F.min(component)).alias(f"{component}_swing")
                for component in ("seasonal", "trend")
            ),
            min_by("week_date", struct(-col("seasonal"), "week_date")).alias(
                "peak_week"
            ),
            min_by("week_date", struct("seasonal", "week_date")).alias("trough_week"),
        )
    )
    acf_sort_keys = transform("found.acf", lambda value: rounded_sort_key(value))
    test_results = series.withColumns(
        {"found": correlogram(), "test": dickey_fuller("sales")}
    )
    return null_safe_join(
        null_safe_join(test_results, trends, ["store"]),
        seasonal_stats,
        ["store"],
        "left",
    ).select(
        "store",
        "weeks",
        "regular_grid",
        (col("weeks") / WEEKS_PER_YEAR).alias("cycles"),
        "trend_pct_per_year",
        "seasonal_strength",
        "seasonal_swing",
        "trend_swing",
        array_position(acf_sort_keys, array_max(acf_sort_keys))
        .cast("int")
        .alias("strongest_lag"),
        (col("test.statistic") < ADF_CRITICAL_VALUE).alias("stationary"),
        "peak_week",
        "trough_week",
    )
