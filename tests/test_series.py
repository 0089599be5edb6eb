import math
import tracemalloc
import weakref
from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketloom.operators.series import smoothing
from marketloom.operators.series.events import public_holiday_weeks
from marketloom.operators.series.weekly import fit_in_chunks, apply_series_udf
from marketloom.plans.series import jobs, sql
from marketloom.sources.stored import JobOutputs
from tests.odd_tables import FIRST_FRIDAY
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    get_job_test_id,
    run_sql,
    table,
)

SQL_PARITY_CASES = [
    (jobs.weekly_sales_load, sql.WEEKLY_SALES),
    (jobs.markdown_tracking_break, sql.MARKDOWN_TRACKING_START),
    (jobs.series_decomposition, sql.DECOMPOSITION),
    (jobs.smoothing_sweep, sql.SMOOTHING_ERRORS),
    (jobs.baseline_forecast_scores, sql.BASELINE_SCORES),
    (jobs.christmas_check, sql.CHRISTMAS_ERRORS),
    (jobs.forecast_error_bands, sql.ERROR_BANDS),
    (jobs.forecast_miss_explanations, sql.FORECAST_ERROR_EXPLANATIONS),
]
GOOD_FRIDAYS = [date(2023, 4, 7), date(2024, 3, 29), date(2025, 4, 18)]


def split_by_store(result, *sort_columns):
    """Split a result into one sorted pandas DataFrame per store, with the chain total under ``None``."""
    stores = [store for (store,) in as_tuples(result.select(["store"]))]
    pdf = result.to_pandas()
    return {
        store: pdf[[row_store == store for row_store in stores]].sort_values(
            list(sort_columns)
        )
        for store in set(stores)
    }


@pytest.fixture(scope="module")
def series(odd_data):
    weekly_sales = run_sql(f"FROM ({sql.WEEKLY_SALES}) WHERE dept IS NULL", odd_data)
    return {
        store: rows.sales.to_numpy()
        for store, rows in split_by_store(weekly_sales, "week_date").items()
    }


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic sales with known components for one store.

    The series has a trend changepoint, yearly seasonality, a labelled holiday (+150) and an unlabelled Easter (+200).
    """
    weeks = [FIRST_FRIDAY + timedelta(weeks=week) for week in range(143)]
    rng = np.random.default_rng(0)
    holidays = [weeks[30], weeks[85], weeks[135]]

    def simulate_sales(week, day):
        baseline = (
            1000
            + 3 * max(week - 60, 0)
            + 100 * math.sin(2 * math.pi * 7 * week / 365.25)
        )
        return (
            baseline
            + 150 * (day in holidays)
            + 200 * (day in GOOD_FRIDAYS)
            + rng.normal(0, 3)
        )

    return write_input_tables(
        tmp_path_factory.mktemp("planted"),
        dept_weeks=[
            (1, 1, day, simulate_sales(week, day)) for week, day in enumerate(weeks)
        ],
        store_weeks=[(1, day, *[None] * 9, "Feast") for day in holidays],
    )


def compute_mape(actual, forecast):
    positive = actual > 0
    return 100 * np.mean(np.abs(actual - forecast)[positive] / actual[positive])


def holt_winters(sales, alpha, beta, gamma):
    """Return the sum of squared one-step errors and a 13-week forecast, using the Holt-Winters equations directly."""
    level = sales[:52].mean()
    trend = (sales[52:104].mean() - level) / 52
    seasonals = list(sales[:52] - level)
    sse = 0
    for actual in sales[52:]:
        seasonal, prev_level = seasonals[-52], level
        sse += (actual - level - trend - seasonal) ** 2
        level = alpha * (actual - seasonal) + (1 - alpha) * (level + trend)
        trend = beta * (level - prev_level) + (1 - beta) * trend
        seasonals.append(gamma * (actual - level) + (1 - gamma) * seasonal)
    return sse, level + trend * np.arange(1, 14) + seasonals[-52:-39]


def seasonal_arima(sales, ar, ma, seasonal_ma):
    """Return the sum of squared residuals and a 13-week forecast, using the seasonal ARIMA equations directly."""
    values = list(sales)
    seasonal_diffs = [0.0] * 53
    residuals = [0.0] * 53
    for week in range(52, len(sales) + 13):
        predicted_diff = (
            ar * seasonal_diffs[-1]
            + ma * residuals[-1]
            + seasonal_ma * (residuals[-52] + ma * residuals[-53])
        )
        if week >= len(sales):
            values.append(values[week - 52] + predicted_diff)
        seasonal_diffs.append(values[week] - values[week - 52])
        residuals.append(seasonal_diffs[-1] - predicted_diff)
    return np.square(residuals).sum(), values[-13:]


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_smoothing_reproduces_a_worked_example(spark, tmp_path):
    sales = [3, 5, 9, 20, 12, 17, 22, 23, 51, 41, 56]
    data_dir = write_input_tables(
        tmp_path,
        dept_weeks=[
            (1, 1, FIRST_FRIDAY + timedelta(weeks=n), y) for n, y in enumerate(sales)
        ],
    )
    errors = jobs.smoothing_sweep(
        spark, data_dir, str(tmp_path), alpha_pcts=(40,)
    ).first()
    smoothed = (
        JobOutputs(spark, str(tmp_path))
        .read("smoothed_sales")
        .where("store = 1")
        .orderBy("position")
        .toPandas()
    )
    assert smoothed.forecast[:6].tolist() == pytest.approx(
        [3, 3, 3.8, 5.88, 11.53, 11.72], abs=0.005
    )
    assert (errors.mae, errors.rmse) == pytest.approx((10.20, 13.60), abs=0.005)


def test_trend_lines_match_sql_and_p_values_match_t_distribution(spark, odd_data):
    trends = jobs.series_trend_nominal_real(spark, odd_data).toArrow()
    assert_matches_sql(trends.drop_columns("p_value"), sql.TREND_LINES, odd_data)
    for num_weeks, r_squared, p_value in as_tuples(
        trends.select(["weeks", "r_squared", "p_value"])
    ):
        if r_squared is None:
            assert p_value is None
            continue
        # With t = sqrt(dof) * tan(angle), the Student's t density is proportional to cos(angle) ** (dof - 1).
        angles = np.linspace(
            [math.asin(min(r_squared, 1) ** 0.5), 0], math.pi / 2, 100_001
        )
        tail_area, total_area = np.trapezoid(
            np.cos(angles) ** (num_weeks - 3), angles, axis=0
        )
        assert p_value == pytest.approx(max(tail_area / total_area, 1e-9), rel=1e-5)


def test_autocorrelations_solve_the_yule_walker_equations(spark, odd_data, series):
    results_by_store = split_by_store(
        jobs.series_autocorrelation(spark, odd_data).toArrow(), "lag"
    )
    assert set(results_by_store) == {
        store for store, sales in series.items() if np.ptp(sales)
    }
    for store, rows in results_by_store.items():
        centred, lags = series[store] - series[store].mean(), np.arange(
            min(61, len(series[store]))
        )
        acf = np.array(
            [centred[lag:] @ centred[: len(centred) - lag] for lag in lags]
        ) / (centred @ centred)
        matrix = acf[np.abs(np.subtract.outer(lags, lags))]
        assert rows.acf.tolist() == pytest.approx(acf[1:])
        assert rows.pacf.tolist() == pytest.approx(
            [np.linalg.solve(matrix[:n, :n], acf[1 : n + 1])[-1] for n in lags[1:]]
        )


def test_dickey_fuller_matches_regression_t_statistic(spark, odd_data, series):
    def compute_adf(values):
        diffs = np.diff(values)
        design = np.array(
            [
                [1, values[week], *diffs[week - 4 : week]]
                for week in range(4, len(diffs))
            ]
        )
        if len(design) < 20 or np.linalg.matrix_rank(design) < 6:
            return len(design), None, None
        coefficients, (sse,), *_ = np.linalg.lstsq(design, diffs[4:])
        t_stat = coefficients[1] / math.sqrt(
            sse / (len(design) - 6) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return len(design), t_stat, t_stat < -2.86

    expected = [
        (store, form, *compute_adf(values))
        for store, sales in series.items()
        for form, values in [("level", sales), ("difference", np.diff(sales))]
    ]
    assert_rows(jobs.series_stationarity(spark, odd_data), expected)


def test_suitability_report_combines_diagnostics_with_null_when_undefined(
    spark, odd_data, series
):
    report = {
        row.store: row
        for row in jobs.series_suitability_report(spark, odd_data).collect()
    }
    assert {store: row.weeks for store, row in report.items()} == {
        store: len(y) for store, y in series.items()
    }
    assert [store for store, row in report.items() if not row.regular_grid] == [2]

    components = run_sql(
        f"FROM ({sql.DECOMPOSITION}) WHERE store = 1 AND model = 'additive'", odd_data
    ).to_pandas()
    seasonal = report[1]
    constant = report[4]
    single_week = report[6]
    assert seasonal.seasonal_strength == pytest.approx(
        1
        - components.residual.var() / (components.seasonal + components.residual).var()
    )
    assert seasonal.trend_swing == pytest.approx(
        components.trend.max() - components.trend.min()
    )
    assert seasonal.trend_pct_per_year == pytest.approx(
        5200 * np.polyfit(range(150), series[1], 1)[0] / series[1].mean()
    )
    assert seasonal.strongest_lag == 1
    assert (
        constant.seasonal_strength,
        constant.strongest_lag,
        constant.stationary,
    ) == (None, None, None)
    assert (single_week.trend_pct_per_year, single_week.seasonal_swing) == (None, None)


@pytest.mark.parametrize(
    ("job", "equations", "parameters", "grid"),
    [
        (
            jobs.holt_winters_forecast,
            holt_winters,
            ["alpha", "beta", "gamma"],
            [0.1, 0.5],
        ),
        (
            jobs.seasonal_arima_forecast,
            seasonal_arima,
            ["ar", "ma", "seasonal_ma"],
            [-0.5, 0, 0.5],
        ),
    ],
    ids=["holt_winters", "seasonal_arima"],
)
def test_fits_match_reference_and_are_no_worse_than_coarse_grid_search(
    spark, odd_data, series, job, equations, parameters, grid
):
    forecasts_by_store = split_by_store(job(spark, odd_data).toArrow(), "week_date")
    assert set(forecasts_by_store) == {
        store for store, sales in series.items() if len(sales) >= 117
    }
    for store, forecasts in forecasts_by_store.items():
        history = series[store][:-13]
        sse, expected = equations(history, *forecasts[parameters].iloc[0])
        assert forecasts.actual.tolist() == series[store][-13:].tolist()
        assert forecasts.forecast.tolist() == pytest.approx(expected, abs=1e-6)
        assert (
            sse
            <= min(
                equations(history, *candidate)[0]
                for candidate in product(grid, repeat=3)
            )
            + 1e-6
        )


def test_backtest_uses_expanding_window_and_selects_best_models(
    spark, odd_data, series
):
    folds_by_store = split_by_store(
        jobs.seasonal_arima_backtest(spark, odd_data).toArrow(), "fold"
    )
    assert set(folds_by_store) == {
        store for store, sales in series.items() if len(sales) >= 143
    }
    for store, folds in folds_by_store.items():
        sales = series[store]
        assert folds.train_weeks.tolist() == [
            len(sales) - offset for offset in (39, 26, 13)
        ]
        for fold in folds.itertuples():
            history = sales[: fold.train_weeks]
            actual = sales[fold.train_weeks :][:13]
            growth = history[-13:].sum() / history[-65:-52].sum()
            assert fold.seasonal_naive_mape == pytest.approx(
                compute_mape(actual, history[-52:-39])
            )
            assert fold.growth_mape == pytest.approx(
                compute_mape(actual, growth * history[-52:-39])
            )
        errors = folds.filter(like="_mape").rename(
            columns=lambda name: name.removesuffix("_mape")
        )
        assert (
            folds.fold_winner.equals(errors.idxmin(axis=1))
            and (folds.winner == errors.mean().idxmin()).all()
        )
        assert list(folds.index[folds.is_hardest]) == [errors.mean(axis=1).idxmax()]
        assert (
            folds.seasonal_arima_near_ties
            == ((errors.seasonal_arima - errors.seasonal_naive).abs() < 0.1).sum()
        ).all()


def test_publish_uses_best_model_or_fallback_and_is_idempotent(
    spark, odd_data, series, tmp_path
):
    outputs = JobOutputs(spark, str(tmp_path))
    best_models = dict(
        as_tuples(
            jobs.forecast_backtest(spark, odd_data, outputs.folder).select(
                "store", "winner"
            )
        )
    )
    backtests = split_by_store(
        outputs.read("backtest_forecasts").toArrow(), "week_date"
    )
    for _ in range(2):
        jobs.sales_forecast_publish(spark, odd_data, outputs.folder)
    published = split_by_store(outputs.read("sales_forecasts").toArrow(), "week_date")

    assert {
        store: len(forecasts) for store, forecasts in published.items()
    } == dict.fromkeys(series, 13)
    for store, forecasts in published.items():
        sales = series[store]
        if store in best_models:
            abs_pct_errors = (
                backtests[store]
                .miss_pct[backtests[store].model == best_models[store]]
                .abs()
                .dropna()
            )
            band_pct = np.quantile(abs_pct_errors, 0.8, method="inverted_cdf")
            assert (forecasts.model == best_models[store]).all()
            assert forecasts.band_high.tolist() == pytest.approx(
                (forecasts.forecast * (1 + band_pct / 100)).tolist()
            )
        else:
            assert (
                forecasts.forecast
                == (sales[-52:-39] if len(sales) >= 52 else sales[-1])
            ).all()
            assert forecasts.band_pct.isna().all()


def test_additive_model_recovers_known_components_and_forecasts_holiday(
    spark, planted, tmp_path
):
    forecasts = split_by_store(
        jobs.additive_forecast(spark, planted, str(tmp_path)).toArrow(), "week_date"
    )[1]
    holdout = forecasts[forecasts.is_test]
    assert forecasts.forecast.tolist() == pytest.approx(
        (forecasts.trend + forecasts.yearly + forecasts.holidays).tolist()
    )
    assert (forecasts.holidays != 0).sum() == 3 and np.diff(
        holdout.trend, 2
    ) == pytest.approx(0, abs=1e-6)
    assert len(holdout) == 13 and compute_mape(holdout.actual, holdout.forecast) < 3
    summary = JobOutputs(spark, str(tmp_path)).read("additive_summary").first()
    assert (
        summary.largest_holiday_effect == pytest.approx(150, abs=15)
        and summary.coverage >= 0.9
    )
    assert summary.seasonal_low == pytest.approx(-100, abs=20)


def test_low_flexibility_gives_near_linear_trend(spark, planted):
    forecasts = split_by_store(
        jobs.additive_forecast(spark, planted, flexibility=1e-6).toArrow(), "week_date"
    )[1]
    assert np.ptp(np.diff(forecasts.trend)) < 0.01


def test_easter_calendar_reduces_easter_week_error(spark, planted, tmp_path):
    errors = (
        jobs.holiday_calendar_comparison(spark, planted, str(tmp_path))
        .where("store = 1")
        .toPandas()
    )
    easter_errors = errors.dropna().set_index("calendar")
    assert len(errors) == 6 and set(easter_errors.easter_week) == {GOOD_FRIDAYS[-1]}
    assert (
        abs(easter_errors.easter_miss_pct["with_easter"])
        < 3
        < 10
        < easter_errors.easter_miss_pct["holidays"]
    )
    mean_errors = dict(
        as_tuples(JobOutputs(spark, str(tmp_path)).read("calendar_errors"))
    )
    assert mean_errors["with_easter"] < min(
        mean_errors["holidays"], mean_errors["holt_winters"]
    )


def test_public_holidays_map_to_week_ending_date(spark):
    one_week_df = table(spark, "first_week date, weeks int", [(date(2024, 1, 5), 1)])
    holiday_weeks = set(as_tuples(public_holiday_weeks(one_week_df)))
    assert len(holiday_weeks) == 2 * 11
    assert holiday_weeks >= {
        (date(2024, 5, 31), "Memorial Day"),
        (date(2024, 11, 29), "Thanksgiving"),
        (date(2025, 7, 4), "Independence Day"),
        (date(2025, 9, 5), "Labor Day"),
    }


def test_public_holiday_calendar_does_not_fix_easter_week_error(spark, planted):
    easter_errors = jobs.public_holiday_comparison(spark, planted).dropna().toPandas()
    assert sorted(easter_errors.calendar) == ["holidays", "with_public_holidays"]
    assert easter_errors.mape.is_unique and (easter_errors.easter_miss_pct > 10).all()


def test_all_models_are_ranked_on_the_same_quarter(spark, planted):
    scores = jobs.forecast_model_scores(spark, planted).toArrow()
    ranked = split_by_store(scores, "rank")[1]
    assert (
        ranked["rank"].tolist() == list(range(1, 8))
        and ranked.mae.is_monotonic_increasing
    )
    assert ranked.model.iloc[0] == "additive"
    baseline_scores = scores.filter(
        np.isin(scores["model"], ["naive", "mean", "seasonal_naive", "growth"])
    )
    assert_matches_sql(
        baseline_scores.drop_columns("rank"), sql.BASELINE_SCORES, planted
    )


def test_christmas_check_matches_manual_calculation(spark, tmp_path):
    # Sales are flat except for the second Christmas week, when they double: one 50% error in 13 weeks.
    days = [FIRST_FRIDAY + timedelta(weeks=week) for week in range(143)]
    rows = [(1, 1, day, 200.0 if day == date(2024, 12, 27) else 100.0) for day in days]
    data_dir = write_input_tables(tmp_path, dept_weeks=rows)
    expected = 4, date(2025, 1, 31), 0.0, date(2024, 11, 15), 50 / 13
    assert_rows(
        jobs.christmas_check(spark, data_dir), [(1, *expected), (None, *expected)]
    )


def test_holt_winters_fit_retains_only_best_candidate_in_memory():
    series = np.random.default_rng(0).random((50, 130))
    tracemalloc.start()
    fits = [smoothing._fit_holt_winters(sales) for sales in series]
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 20_000 * len(fits)


def test_series_udf_frees_intermediate_arrays_before_batch_ends(spark):
    array_refs = []

    def fit(sales):
        array_refs.append(weakref.ref(intermediate := sales * np.ones((3, 1))))
        return intermediate[0], sum(ref() is not None for ref in array_refs)

    series_df = spark.range(1000, numPartitions=1).selectExpr(
        "array(double(id)) AS sales"
    )
    fits = series_df.select(
        "sales",
        apply_series_udf(fit, "own array<double>, alive int", "sales").alias("fit"),
    ).collect()
    assert (
        all(row.fit.own == row.sales for row in fits)
        and max(row.fit.alive for row in fits) < 100
    )


def test_fit_in_chunks_yields_results_before_batch_ends():
    fitted = []
    rows = pa.array([{"sales": [float(i)]} for i in range(1000)])

    def fit(sales):
        fitted.append(sales[0])
        return (sales[0],)

    chunks = fit_in_chunks(fit, iter([rows]), pa.struct({"own": pa.float64()}))
    first_chunk = next(chunks)
    assert len(first_chunk) == len(fitted) < 100
    assert pa.concat_arrays([first_chunk, *chunks]).field("own").to_pylist() == list(
        range(1000)
    )
