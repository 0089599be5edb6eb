"""Backtest models on held-out weeks and forecast with the best-performing one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    weekofyear,
    when,
)

from marketloom.functions.accuracy import error_metrics, mape, miss_pct
from marketloom.functions.dates import WEEKS_PER_YEAR, add_weeks
from marketloom.functions.numeric import array_sum, rounded_sort_key
from marketloom.operators.common.joins import null_safe_join
from marketloom.operators.series import baselines
from marketloom.operators.series.arima import fit_seasonal_arima
from marketloom.operators.series.smoothing import (
    forecast_holt_winters,
    fit_holt_winters,
)
from marketloom.operators.series.weekly import WEEKS_PER_QUARTER, explode_weeks

BASELINES = {
    "naive": baselines.naive,
    "mean": baselines.mean,
    "seasonal_naive": baselines.seasonal_naive,
    "growth": baselines.growth,
}
CANDIDATE_MODELS = ("seasonal_naive", "growth", "holt_winters")
BAND_COVERAGE = 0.8
CHRISTMAS_WEEKS = (51, 52)


def split_holdouts(
    series: DataFrame,
    min_train_weeks: int,
    num_folds: int = 1,
    horizon: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Split each sufficiently long series into ``num_folds`` expanding-window folds, earliest first.

    Test periods come from the end of the series. Each row holds the test ``actuals`` and the full ``history``
    before them, which prevents look-ahead leakage.
    """
    train_weeks = col("weeks") - (num_folds - col("fold") + 1) * horizon
    return (
        series.filter(col("weeks") >= min_train_weeks + num_folds * horizon)
        .withColumn("fold", explode(sequence(lit(1), lit(num_folds))))
        .select(
            "store",
            "fold",
            "first_week",
            add_weeks("first_week", train_weeks).alias("test_from"),
            train_weeks.alias("train_weeks"),
            F.slice("sales", 1, train_weeks).alias("history"),
            F.slice("sales", train_weeks + 1, horizon).alias("actuals"),
        )
    )


def with_forecast(
    df: DataFrame, model: str, history: Column, horizon: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Add a forecast array column named after ``model``. It is null where ``history`` is null."""
    if model in BASELINES:
        return df.withColumn(
            model, when(history.isNotNull(), BASELINES[model](history, horizon))
        )
    if model == "holt_winters":
        fitted = df.withColumn(model, fit_holt_winters(history))
        return fitted.withColumn(model, forecast_holt_winters(col(model), horizon))
    if model == "seasonal_arima":
        return df.withColumn(model, fit_seasonal_arima(history, horizon).forecasts)
    raise ValueError(f"unknown forecast model {model!r}")


def weekly_forecasts(
    holdouts: DataFrame, models: Sequence[str], horizon: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Return one row per holdout, model and test week, with ``actual`` and ``forecast``."""
    for model in models:
        holdouts = with_forecast(holdouts, model, col("history"), horizon)
    keys = ["store", "fold", "test_from", "train_weeks"]
    model_forecasts = holdouts.unpivot(
        [*keys, "actuals"], list(models), "model", "forecasts"
    )
    weekly_rows = explode_weeks(
        model_forecasts,
        [*keys, "model"],
        "test_from",
        actual=col("actuals"),
        forecast=col("forecasts"),
    )
    return weekly_rows.drop("position")


def explode_holdout_weeks(
    holdouts: DataFrame, forecasts: Column, **model_params: Column
) -> DataFrame:
    """Return one row per test week, with a single model's ``forecasts`` and fitted parameters."""
    passthrough_cols = ["store", *model_params]
    weekly_rows = explode_weeks(
        holdouts.withColumns(model_params),
        passthrough_cols,
        "test_from",
        actual=col("actuals"),
        forecast=forecasts,
    )
    return weekly_rows.select("store", "week_date", "actual", "forecast", *model_params)


def backtest_seasonal_naive(series: DataFrame, num_folds: int = 3) -> DataFrame:
    """Backtest the seasonal naive forecast on the last ``num_folds`` quarters of each series."""
    return weekly_forecasts(
        split_holdouts(series, WEEKS_PER_YEAR, num_folds), ["seasonal_naive"]
    )


def rank_models(forecasts: DataFrame) -> DataFrame:
    """Compute all error metrics per series and model, and rank the models by mean absolute error."""
    rank_window = Window.partitionBy("store").orderBy(
        rounded_sort_key(col("mae"), 6), "model"
    )
    scores = forecasts.groupBy("store", "model").agg(*error_metrics())
    return scores.withColumn("rank", row_number().over(rank_window))


def _best_model_name(errors: dict[str, Column]) -> Column:
    """Return the name of the model with the lowest non-null error. Ties go to the model listed first."""
    candidates = (
        when(
            error.isNotNull(),
            struct(error.alias("error"), lit(index), lit(name).alias("model")),
        )
        for index, (name, error) in enumerate(errors.items())
    )
    return array_min(array(*candidates)).model


def score_folds(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's MAPE per series and fold, and pick the best model per fold and per series.

    ``is_hardest`` flags the fold with the highest mean MAPE across models.
    """
    errors = {model: col(f"{model}_mape") for model in models}
    non_null_errors = array_compact(array(*errors.values()))
    mean_mape = try_divide(array_sum(non_null_errors), size(non_null_errors))
    series_window = Window.partitionBy("store")
    mape_desc_window = series_window.orderBy(mean_mape.desc(), "fold")
    return (
        forecasts.groupBy("store", "fold", "test_from", "train_weeks")
        .agg(
            *(
                avg(when(col("model") == model, F.abs(miss_pct()))).alias(
                    f"{model}_mape"
                )
                for model in models
            )
        )
        .withColumns(
            {
                "fold_winner": _best_model_name(errors),
                "winner": _best_model_name(
                    {
                        model: avg(error).over(series_window)
                        for model, error in errors.items()
                    }
                ),
                "is_hardest": mean_mape.isNotNull()
                & (row_number().over(mape_desc_window) == 1),
            }
        )
    )


def with_near_ties(
    scores: DataFrame,
    model: str,
    baseline: str = "seasonal_naive",
    tolerance: float = 0.1,
) -> DataFrame:
    """Add the number of folds per series where the MAPE of ``model`` is within ``tolerance`` of the baseline's."""
    is_near_tie = F.abs(col(f"{model}_mape") - col(f"{baseline}_mape")) < tolerance
    return scores.withColumn(
        f"{model}_near_ties",
        count_if(is_near_tie).over(Window.partitionBy("store")).cast("int"),
    )


def _error_quantile(error: Column, coverage: float) -> Column:
    """Aggregate a series' test-week errors to their nearest-rank quantile at ``coverage``."""
    return get(
        sort_array(collect_list(error)),
        ceil(F.round(count(error) * coverage, 9)).cast("int") - 1,
    )


def compute_error_bands(
    forecasts: DataFrame, coverage: float = BAND_COVERAGE
) -> DataFrame:
    """Compute an empirical prediction interval per series, with its coverage overall and in the last fold."""
    series_window = Window.partitionBy("store")
    abs_pct_error = col("miss")
    in_interval = (abs_pct_error <= col("band_pct")).cast("double")
    meets_coverage = (
        try_divide(
            count(abs_pct_error).over(series_window.orderBy(abs_pct_error)),
            count(abs_pct_error).over(series_window),
        )
        >= coverage
    )
    return (
        forecasts.withColumn("miss", F.round(F.abs(miss_pct()), 6))
        .withColumn("covering", when(meets_coverage, abs_pct_error))
        .withColumns(
            {
                "band_pct": F.min("covering").over(series_window),
                "last_fold": F.max("fold").over(series_window),
            }
        )
        .groupBy("store")
        .agg(
            count(abs_pct_error).cast("int").alias("misses"),
            F.max("band_pct").alias("band_pct"),
            avg(in_interval).alias("coverage"),
            avg(when(col("fold") == col("last_fold"), in_interval)).alias(
                "last_quarter_coverage"
            ),
        )
    )


def forecast_next_quarter(
    series: DataFrame, forecasts: DataFrame, scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Refit each series' best model and forecast the next quarter, with an interval from its backtest errors.

    A series without a best model falls back to seasonal naive, or to naive if it is shorter than a year.
    """
    best_models = scores.select("store", col("winner").alias("model")).distinct()
    bands = (
        null_safe_join(forecasts, best_models, ["store", "model"], "left_semi")
        .groupBy("store", "model")
        .agg(_error_quantile(F.abs(miss_pct()), BAND_COVERAGE).alias("band_pct"))
    )
    fallback = when(col("weeks") >= WEEKS_PER_YEAR, "seasonal_naive").otherwise("naive")
    series_with_model = null_safe_join(series, bands, ["store"], "left").withColumn(
        "model", coalesce("model", fallback)
    )
    models = list(dict.fromkeys([*models, "seasonal_naive", "naive"]))
    for model in models:
        series_with_model = with_forecast(
            series_with_model, model, when(col("model") == model, col("sales"))
        )
    margin = F.abs("forecast") * col("band_pct") / 100
    next_week = add_weeks("first_week", col("weeks"))
    return explode_weeks(
        series_with_model,
        ["store", "model", "band_pct"],
        next_week,
        forecast=coalesce(*models),
    ).select(
        "store",
        "week_date",
        "model",
        "forecast",
        "band_pct",
        (col("forecast") - margin).alias("band_low"),
        (col("forecast") + margin).alias("band_high"),
    )


def compare_christmas_errors(series: DataFrame, weeks_before: int = 6) -> DataFrame:
    """Compare the seasonal naive MAPE in the final quarter and in a quarter around the latest Christmas."""
    series_window = Window.partitionBy("store")
    position = col("position")
    is_christmas = weekofyear("week_date").isin(*CHRISTMAS_WEEKS)
    candidate_start = (
        F.max(when(is_christmas, position)).over(series_window) - weeks_before
    )
    start = col("christmas_start")

    def get_date_at(index: Column | int) -> Column:
        return F.max(when(position == index, col("week_date")))

    eligible_series = series.filter(col("weeks") >= WEEKS_PER_YEAR + WEEKS_PER_QUARTER)
    return (
        explode_weeks(
            eligible_series, ["store", "weeks"], "first_week", actual=col("sales")
        )
        .withColumn(
            "christmas_start", when(candidate_start > WEEKS_PER_YEAR, candidate_start)
        )
        .withColumn(
            "forecast",
            lag("actual", WEEKS_PER_YEAR).over(series_window.orderBy(position)),
        )
        .withColumn(
            "quiet", when(position >= col("weeks") - WEEKS_PER_QUARTER, col("actual"))
        )
        .withColumn(
            "festive",
            when(position.between(start, start + WEEKS_PER_QUARTER - 1), col("actual")),
        )
        .groupBy("store")
        .agg(
            count_if(is_christmas).cast("int").alias("christmas_weeks"),
            get_date_at(2 * WEEKS_PER_YEAR).alias("earliest_testable"),
            mape("quiet").alias("quiet_mape"),
            get_date_at(start).alias("christmas_from"),
            mape("festive").alias("christmas_mape"),
        )
    )
