"""DuckDB SQL equivalent of the panel feature table."""

from marketloom.plans.series.sql import WEEKLY_SERIES

PANEL_FEATURES = f"""{WEEKLY_SERIES}
SELECT grain, store, dept, week_date, sales, lag(sales) OVER in_order AS lag_1, lag(sales, 52) OVER in_order AS lag_52,
       round(avg(sales) OVER (in_order ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 6) AS roll_4,
       weekofyear(week_date)::INT AS week, month(week_date)::INT AS month,
       round(sin(2 * pi() * week / 52), 6) AS week_sin, round(cos(2 * pi() * week / 52), 6) AS week_cos,
       ((week_date - min(week_date) OVER ()) // 7)::INT AS t,
       CASE (max(week_date) OVER () - week_date) // 91 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END
           AS split
FROM weekly WINDOW in_order AS (PARTITION BY store, dept ORDER BY week_date)
QUALIFY row_number() OVER in_order > 52"""
