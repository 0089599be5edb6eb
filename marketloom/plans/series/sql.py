"""DuckDB reference queries for the series jobs that do not require numerical model fitting."""

WEEKLY_SERIES = """
WITH totals AS (
    SELECT store, dept, week_date, round(coalesce(sum(weekly_sales), 0), 2) AS sales
    FROM (SELECT DISTINCT * FROM dept_weeks) GROUP BY week_date, ROLLUP (store, dept)
),
grid AS (
    SELECT store, dept, unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY))::DATE AS week_date
    FROM totals GROUP BY store, dept
),
weekly AS (
    SELECT CASE WHEN grid.dept IS NOT NULL THEN 'department'
                WHEN grid.store IS NOT NULL THEN 'store' ELSE 'chain' END AS grain,
           grid.*, coalesce(totals.sales, 0) AS sales, totals.sales IS NULL AS is_gap
    FROM grid LEFT JOIN totals ON grid.week_date = totals.week_date
         AND grid.store IS NOT DISTINCT FROM totals.store AND grid.dept IS NOT DISTINCT FROM totals.dept
)"""

_SERIES_CTES = f"""{WEEKLY_SERIES},
prices AS (SELECT store, week_date, avg(cpi) AS cpi FROM store_weeks WHERE cpi > 0 GROUP BY week_date, ROLLUP (store)),
priced AS (
    SELECT weekly.*, cpi FROM weekly
    LEFT JOIN prices ON weekly.week_date = prices.week_date AND weekly.store IS NOT DISTINCT FROM prices.store
),
series AS (
    SELECT store, week_date, sales, cpi, row_number() OVER in_order - 1 AS place,
           count(*) OVER (PARTITION BY store) AS n,
           lag(sales, 52) OVER in_order AS last_year,
           CASE WHEN sales > 0 THEN 100 * (sales - last_year) / sales END AS miss_pct
    FROM priced WHERE dept IS NULL WINDOW in_order AS (PARTITION BY store ORDER BY week_date)
)"""

WEEKLY_SALES = f"""{_SERIES_CTES}
SELECT grain, store, dept, week_date, sales, is_gap, store_type, store_size, cpi
FROM priced LEFT JOIN stores USING (store)"""

MARKDOWN_TRACKING_START = """
WITH sales_weeks AS (
    SELECT store, week_date,
           bool_or(coalesce(markdown1, markdown2, markdown3, markdown4, markdown5) IS NOT NULL) AS tracked
    FROM dept_weeks LEFT JOIN store_weeks USING (store, week_date) GROUP BY week_date, ROLLUP (store)
)
SELECT store, count(*)::INT AS weeks, first_recorded,
       (count(*) FILTER (first_recorded IS NULL OR week_date < first_recorded))::INT AS weeks_without
FROM (SELECT *, min(week_date) FILTER (tracked) OVER (PARTITION BY store) AS first_recorded FROM sales_weeks)
GROUP BY store, first_recorded"""

TREND_LINES = f"""{_SERIES_CTES},
bases AS (
    SELECT store, place, 'nominal' AS basis, sales AS value FROM series
    UNION ALL
    SELECT store, place, 'real', sales * arg_min(cpi, place) OVER (PARTITION BY store) / cpi FROM series
)
SELECT store, basis, count(value)::INT AS weeks,
       CASE WHEN weeks >= 3 AND min(value) < max(value) THEN regr_slope(value, place) END AS slope,
       5200 * slope / nullif(avg(value), 0) AS pct_per_year,
       CASE WHEN slope IS NOT NULL THEN regr_r2(value, place) END AS r_squared
FROM bases GROUP BY store, basis"""

DECOMPOSITION = f"""{_SERIES_CTES},
trends AS (
    SELECT store, week_date, place, sales AS observed, min(sales) OVER (PARTITION BY store) > 0 AS positive,
           (sum(sales) OVER (in_order ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
            + (lag(sales, 26) OVER in_order + lead(sales, 26) OVER in_order) / 2) / 52 AS trend
    FROM series WHERE n >= 104 WINDOW in_order AS (PARTITION BY store ORDER BY place)
),
phases AS (
    SELECT *, avg(detrended) OVER (PARTITION BY store, model, place % 52) AS phase
    FROM (SELECT *, 'additive' AS model, observed - trend AS detrended FROM trends
          UNION ALL SELECT *, 'multiplicative', observed / trend FROM trends WHERE positive)
)
SELECT store, model, week_date, observed, trend, if(model = 'additive', phase - level, phase / level) AS seasonal,
       if(model = 'additive', detrended - seasonal, detrended / seasonal) AS residual
FROM (SELECT *, avg(phase) FILTER (place < 52) OVER (PARTITION BY store, model) AS level FROM phases)"""

SMOOTHING_ERRORS = f"""{_SERIES_CTES},
weighted AS (SELECT *, unnest([20, 40, 80]) AS alpha_pct FROM series),
predictions AS (
    SELECT now.store, alpha_pct, now.place, any_value(next_sales) AS actual,
           sum(past.sales * if(past.place = 0, 1, alpha_pct / 100) * (1 - alpha_pct / 100) ** (now.place - past.place))
               AS forecast
    FROM (SELECT *, lead(sales) OVER (PARTITION BY store ORDER BY place) AS next_sales FROM series) now
    JOIN weighted past ON now.store IS NOT DISTINCT FROM past.store AND past.place <= now.place
    GROUP BY now.store, alpha_pct, now.place
)
SELECT store, alpha_pct, arg_max(forecast, place) AS next_forecast, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) ** 2)) AS rmse,
       avg(100 * abs(actual - forecast) / actual) FILTER (actual > 0) AS mape
FROM predictions GROUP BY store, alpha_pct"""

BASELINE_SCORES = f"""{_SERIES_CTES},
history AS (
    SELECT store, arg_max(sales, place) AS latest, avg(sales) AS mean,
           coalesce(sum(sales) FILTER (place >= n - 26)
                    / nullif(round(sum(last_year) FILTER (place >= n - 26), 2), 0), 1) AS growth
    FROM series WHERE n >= 78 AND place < n - 13 GROUP BY store
),
errors AS (
    SELECT series.store, sales, unnest(['naive', 'mean', 'seasonal_naive', 'growth']) AS model,
           sales - unnest([latest, mean, last_year, last_year * growth]) AS miss
    FROM series JOIN history ON series.store IS NOT DISTINCT FROM history.store WHERE place >= n - 13
)
SELECT store, model, avg(abs(miss)) AS mae, avg(miss ** 2) AS mse, sqrt(mse) AS rmse,
       avg(100 * abs(miss) / sales) FILTER (sales > 0) AS mape,
       CASE WHEN min(sales) < max(sales) THEN 1 - mse / var_pop(sales) END AS r2, mape / 100 * avg(sales) AS mape_money
FROM errors GROUP BY store, model"""

CHRISTMAS_ERRORS = f"""{_SERIES_CTES},
marked AS (
    SELECT *, max(place - 6) FILTER (weekofyear(week_date) IN (51, 52) AND place - 6 > 52) OVER (PARTITION BY store)
           AS run_up
    FROM series WHERE n >= 65
)
SELECT store, (count(*) FILTER (weekofyear(week_date) IN (51, 52)))::INT AS christmas_weeks,
       max(week_date) FILTER (place = 104) AS earliest_testable,
       avg(abs(miss_pct)) FILTER (place >= n - 13) AS quiet_mape,
       max(week_date) FILTER (place = run_up) AS christmas_from,
       avg(abs(miss_pct)) FILTER (place BETWEEN run_up AND run_up + 12) AS christmas_mape
FROM marked GROUP BY store"""

ERROR_BANDS = f"""{_SERIES_CTES},
banded AS (
    SELECT store, place >= n - 13 AS is_latest, round(abs(miss_pct), 6) AS miss,
           quantile_disc(miss, 0.8) OVER (PARTITION BY store) AS band_pct
    FROM series WHERE n >= 91 AND place >= n - 39
)
SELECT store, count(miss)::INT AS misses, band_pct, avg((miss <= band_pct)::INT) AS coverage,
       avg((miss <= band_pct)::INT) FILTER (is_latest) AS last_quarter_coverage
FROM banded GROUP BY store, band_pct"""

FORECAST_ERROR_EXPLANATIONS = f"""{_SERIES_CTES},
easters AS (
    SELECT y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 20) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS week_date
    FROM (SELECT DISTINCT year(week_date) AS y FROM series)
),
calendar AS (
    SELECT week_date AS day, coalesce(min(holiday), 'Easter') AS event
    FROM (SELECT week_date, holiday FROM store_weeks WHERE holiday IS NOT NULL
          UNION SELECT week_date, NULL FROM easters)
    GROUP BY week_date
)
SELECT store, week_date, sales AS actual, last_year AS forecast, miss_pct, now.event AS event_now,
       past.event AS event_before,
       CASE WHEN event_now IS DISTINCT FROM event_before
            THEN if(event_now IS NULL, 'copied from last year', 'event this year') END AS reason,
       miss_pct IS NOT NULL AND row_number() OVER largest <= 3 AS is_top
FROM series LEFT JOIN calendar now ON now.day = week_date LEFT JOIN calendar past ON past.day = week_date - 364
WHERE n >= 91 AND place >= n - 39
WINDOW largest AS (PARTITION BY store ORDER BY round(abs(miss_pct), 6) DESC NULLS LAST, week_date)"""
