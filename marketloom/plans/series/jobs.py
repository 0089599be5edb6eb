"""Diagnostics and forecasts of the weekly sales in ``dept_weeks``, per store and for the chain (null store).

Each series spans its first to its last observed week; missing weeks are filled with 0.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, element_at, lit

from marketloom.functions.accuracy import error_metrics, mape, miss_pct
from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.operators.common.joins import union_all
from marketloom.operators.series import (
    additive,
    backtest,
    diagnostics,
    events,
    smoothing,
    weekly,
)
from marketloom.operators.series.arima import fit_seasonal_arima
from marketloom.operators.series.weekly import WEEKS_PER_QUARTER
from marketloom.runtime import repartition_across_cores, materialize, time_action
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table

MIN_TRAINING_WEEKS = 2 * WEEKS_PER_YEAR
BACKTEST_FOLDS = 3


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.build_store_series(read_table(spark, data_dir, "dept_weeks"))


def _materialize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_series(spark, data_dir))


def _read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.listed_holidays(read_table(spark, data_dir, "store_weeks"))


def _build_model_holdouts(series_df: DataFrame, folds: int = 1) -> DataFrame:
    """Split materialized series into holdouts for per-series models, which need two years to fit seasonality."""
    return backtest.split_holdouts(
        repartition_across_cores(series_df), MIN_TRAINING_WEEKS, folds
    )


def weekly_sales_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate department reports into gap-filled weekly series at department, store and chain grain.

    One row per series and week, with store attributes and the price index. Reports are deduplicated, and
    ``is_gap`` flags the filled weeks. Publishes ``department_sales``, ``store_sales`` and
    ``chain_sales``.
    """
    weekly_df = weekly.build_weekly_series(
        read_table(spark, data_dir, "dept_weeks"), departments=True
    )
    store_tables = (
        read_table(spark, data_dir, name) for name in ("stores", "store_weeks")
    )
    sales_df = materialize(weekly.with_store_attributes(weekly_df, *store_tables))
    tables = {
        f"{grain}_sales": sales_df.filter(col("grain") == grain)
        for grain in weekly.GRAINS
    }
    return union_all(JobOutputs(spark, out_dir).publish_all(**tables))


def markdown_tracking_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first week with recorded markdowns. Before it, a null means unknown rather than no markdown.

    One row per store and one for the chain.
    """
    return weekly.find_markdown_start(
        read_table(spark, data_dir, "dept_weeks"),
        read_table(spark, data_dir, "store_weeks"),
    )


def series_suitability_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each series for completeness, length, trend, seasonality and stationarity before forecasting.

    One row per series. The published ``series_suitability`` also includes the seasonal peak and trough weeks.
    """
    report_df = diagnostics.summarize_diagnostics(_materialize_series(spark, data_dir))
    return (
        JobOutputs(spark, out_dir)
        .publish("series_suitability", report_df)
        .drop("peak_week", "trough_week")
    )


def series_trend_nominal_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends to nominal and inflation-adjusted sales to separate real growth from inflation.

    One row per series and ``basis``, with the slope, the annual percentage change, R-squared and a p-value.
    """
    price_index_df = weekly.price_index(read_table(spark, data_dir, "store_weeks"))
    return diagnostics.run_trend_tests(_read_series(spark, data_dir), price_index_df)


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, yearly seasonal and residual components.

    One row per week and model for series of two years or more. The multiplicative model requires positive sales
    in every week.
    """
    return diagnostics.decompose(_read_series(spark, data_dir))


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test to check whether a series needs differencing before modelling.

    One row per series and ``form``: sales levels and first differences.
    """
    return diagnostics.run_stationarity_tests(_read_series(spark, data_dir))


def series_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = diagnostics.MAX_LAGS
) -> DataFrame:
    """Compute the autocorrelation (ACF) and partial autocorrelation (PACF) of each series.

    One row per series and lag, with both values and the confidence band.
    """
    return diagnostics.autocorrelations(_read_series(spark, data_dir), lags)


def smoothing_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha_pcts: tuple[int, ...] = (20, 40, 80),
) -> DataFrame:
    """Compare exponential smoothing factors by their one-week-ahead forecast errors.

    One row per series and alpha. Publishes the weekly predictions as ``smoothed_sales``.
    """
    smoothed_df = smoothing.smooth(_read_series(spark, data_dir), alpha_pcts)
    return smoothing.smoothing_errors(
        JobOutputs(spark, out_dir).publish("smoothed_sales", smoothed_df)
    )


def baseline_forecast_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score four baseline forecasts on the last quarter, as a benchmark for fitted models.

    One row per series and model: naive, mean, seasonal naive and growth-adjusted seasonal naive. Publishes the
    weekly forecasts as ``baseline_forecasts``.
    """
    holdouts_df = backtest.split_holdouts(
        _read_series(spark, data_dir), WEEKS_PER_YEAR + WEEKS_PER_QUARTER
    )
    forecasts_df = backtest.weekly_forecasts(holdouts_df, list(backtest.BASELINES))
    published_df = JobOutputs(spark, out_dir).publish(
        "baseline_forecasts", forecasts_df
    )
    return published_df.groupBy("store", "model").agg(*error_metrics())


def christmas_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasonal naive errors in the last quarter and around Christmas to detect an optimistic holdout score.

    One row per series. ``earliest_testable`` is the first week for which a seasonal model has two years of
    training data.
    """
    return backtest.compare_christmas_errors(_read_series(spark, data_dir))


def forecast_error_bands(
    spark: SparkSession, data_dir: str, coverage: float = backtest.BAND_COVERAGE
) -> DataFrame:
    """Estimate empirical error bands from a seasonal naive backtest.

    One row per series, with the percentage band that contains a ``coverage`` fraction of the last three
    quarters' errors, and its observed coverage in the last quarter.
    """
    return backtest.compute_error_bands(
        backtest.backtest_seasonal_naive(_read_series(spark, data_dir)), coverage
    )


def forecast_miss_explanations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute large forecast errors to holidays that fell in a different week than in the previous year.

    One row per series and week of the last three quarters. The holidays, with Easter added, are published as
    ``event_calendar``.
    """
    series_df = _materialize_series(spark, data_dir)
    calendar_df = events.build_event_calendar(
        _read_holidays(spark, data_dir), events.easter_weeks(series_df)
    )
    published_df = JobOutputs(spark, out_dir).publish("event_calendar", calendar_df)
    return events.explain_forecast_errors(
        backtest.backtest_seasonal_naive(series_df), published_df
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each series' last quarter with a Holt-Winters model of level, trend and yearly seasonality.

    One row per series and test week. Publishes the weekly components as ``holt_winters_parts``, and the model
    count, MAPE and fit time in seconds as ``holt_winters_summary``.
    """
    holdouts_df = _build_model_holdouts(_materialize_series(spark, data_dir))
    fit = col("fit")
    fitted_df, fit_seconds = time_action(
        lambda: materialize(
            holdouts_df.withColumn("fit", smoothing.fit_holt_winters(col("history")))
        )
    )
    forecasts_df = backtest.explode_holdout_weeks(
        fitted_df,
        smoothing.forecast_holt_winters(fit, WEEKS_PER_QUARTER),
        alpha=fit.alpha,
        beta=fit.beta,
        gamma=fit.gamma,
        level=element_at(fit.levels, -1),
        trend=element_at(fit.trends, -1),
    )
    summary_df = forecasts_df.agg(
        (count("*") / WEEKS_PER_QUARTER).cast("long").alias("models"),
        mape().alias("mape"),
    )
    JobOutputs(spark, out_dir).publish_all(
        holt_winters_parts=smoothing.explode_holt_winters_components(fitted_df),
        holt_winters_summary=summary_df.withColumn("seconds", lit(fit_seconds)),
    )
    return forecasts_df


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' last quarter with a seasonal ARIMA, which models year-over-year differences.

    One row per series and test week, with the three fitted coefficients.
    """
    holdouts_df = _build_model_holdouts(_materialize_series(spark, data_dir))
    fit = col("fit")
    fitted_df = holdouts_df.withColumn(
        "fit", fit_seasonal_arima(col("history"), WEEKS_PER_QUARTER)
    )
    return backtest.explode_holdout_weeks(
        fitted_df, fit.forecasts, ar=fit.ar, ma=fit.ma, seasonal_ma=fit.seasonal_ma
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_arima: bool = False,
) -> DataFrame:
    """Select a model per series with a rolling-origin backtest over the last three quarters.

    One row per series and fold. Compares seasonal naive, growth-adjusted seasonal naive and Holt-Winters;
    ``with_arima`` adds seasonal ARIMA. Publishes the weekly forecasts as ``backtest_forecasts``.
    """
    models = [*backtest.CANDIDATE_MODELS, *(["seasonal_arima"] if with_arima else [])]
    forecasts_df = backtest.weekly_forecasts(
        _build_model_holdouts(_materialize_series(spark, data_dir), BACKTEST_FOLDS),
        models,
    )
    published_df = JobOutputs(spark, out_dir).publish(
        "backtest_forecasts", forecasts_df.withColumn("miss_pct", miss_pct())
    )
    scores_df = backtest.score_folds(published_df, models)
    return (
        backtest.with_near_ties(scores_df, "seasonal_arima")
        if with_arima
        else scores_df
    )


def seasonal_arima_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether seasonal ARIMA improves on the seasonal naive baseline enough to justify its cost.

    Returns the output of :func:`forecast_backtest` with seasonal ARIMA included, plus its number of near ties.
    """
    return forecast_backtest(spark, data_dir, out_dir, with_arima=True)


def forecast_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all baseline and fitted per-series models on the same last-quarter holdout.

    One row per series and model, with all error metrics and the ``rank`` by mean absolute error.
    """
    holdouts_df = _build_model_holdouts(_materialize_series(spark, data_dir))
    univariate_df = backtest.weekly_forecasts(
        holdouts_df, [*backtest.BASELINES, "holt_winters", "seasonal_arima"]
    )
    additive_df = additive.forecast_additive(
        holdouts_df, events.collect_event_days(_read_holidays(spark, data_dir))
    ).filter("is_test")
    forecasts_df = univariate_df.unionByName(
        additive_df.withColumn("model", lit("additive")), allowMissingColumns=True
    )
    return backtest.rank_models(forecasts_df)


def sales_forecast_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the next 13 weeks of each series using its best model from the backtest.

    One row per series and week, with a band covering 80% of that model's backtest errors. Publishes
    ``backtest_scores`` and upserts into ``sales_forecasts`` by store and week, preserving earlier forecasts for
    other weeks.
    """
    outputs = JobOutputs(spark, out_dir)
    series_df = _materialize_series(spark, data_dir)
    backtest_df = materialize(
        backtest.weekly_forecasts(
            _build_model_holdouts(series_df, BACKTEST_FOLDS), backtest.CANDIDATE_MODELS
        )
    )
    scores_df = outputs.publish(
        "backtest_scores", backtest.score_folds(backtest_df, backtest.CANDIDATE_MODELS)
    )
    forecasts_df = backtest.forecast_next_quarter(
        series_df, backtest_df, scores_df, backtest.CANDIDATE_MODELS
    )
    table = outputs.table(
        "sales_forecasts", schema=forecasts_df.schema, key=["store", "week_date"]
    )
    run_id = uuid4().hex
    table.upsert(forecasts_df, run_id)
    return table.rows_of(run_id)


def additive_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flexibility: float = additive.DEFAULT_FLEXIBILITY,
) -> DataFrame:
    """Forecast with an interpretable additive model of trend, yearly seasonality and holiday effects.

    One row per series and week, with a 95% prediction interval. The last quarter is held out. A higher
    ``flexibility`` allows larger trend changes. Publishes the size of each component in ``additive_summary``.
    """
    holidays = events.collect_event_days(_read_holidays(spark, data_dir))
    holdouts_df = _build_model_holdouts(_materialize_series(spark, data_dir))
    forecasts_df = materialize(
        additive.forecast_additive(holdouts_df, holidays, flexibility).drop("fold")
    )
    JobOutputs(spark, out_dir).publish(
        "additive_summary", additive.additive_summary(forecasts_df)
    )
    return forecasts_df


def holiday_calendar_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare additive forecast errors with and without Easter, which is missing from the holiday list.

    One row per series, fold and calendar. Publishes the mean MAPE of each calendar and of Holt-Winters as
    ``calendar_errors``.
    """
    series_df = _materialize_series(spark, data_dir)
    holdouts_df = _build_model_holdouts(series_df, BACKTEST_FOLDS)
    extra_events = {"with_easter": events.easter_weeks(series_df)}
    errors_df = materialize(
        events.compare_calendars(
            holdouts_df, _read_holidays(spark, data_dir), extra_events
        )
    )
    holt_winters_errors_df = (
        backtest.weekly_forecasts(holdouts_df, ["holt_winters"])
        .groupBy("store", "fold", "model")
        .agg(mape().alias("mape"))
    )
    all_errors_df = holt_winters_errors_df.select("model", "mape").union(
        errors_df.select("calendar", "mape")
    )
    JobOutputs(spark, out_dir).publish(
        "calendar_errors",
        all_errors_df.groupBy("model").agg(avg("mape").alias("mean_mape")),
    )
    return errors_df


def public_holiday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether adding US federal holidays, which exclude Easter, improves the additive forecast.

    One row per series, fold and calendar: the listed holidays alone, and combined with the federal holidays.
    """
    series_df = _materialize_series(spark, data_dir)
    extra_events = {"with_public_holidays": events.public_holiday_weeks(series_df)}
    return events.compare_calendars(
        _build_model_holdouts(series_df, BACKTEST_FOLDS),
        _read_holidays(spark, data_dir),
        extra_events,
    )
