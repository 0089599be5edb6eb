"""DuckDB SQL equivalents of the survival jobs that do not require a fitted model."""

from marketloom.plans.churn.sql import COMPLETE_SUBSCRIBERS
from marketloom.plans.customers.sql import VALID_LINES

CENSORED_LIFETIMES = f"""{VALID_LINES},
spans AS (
    SELECT customer_id, min(day) AS signup, max(day) AS latest, max(max(day)) OVER () - 180 AS cut_off
    FROM valid GROUP BY customer_id
)
SELECT customer_id, signup, least(latest, cut_off) AS observed_until, (observed_until - signup)::INT AS duration_days,
       latest <= cut_off AS event, if(event, 'churned', 'censored') AS status
FROM spans WHERE signup <= cut_off"""

_CURVE_CTES = f"""{COMPLETE_SUBSCRIBERS},
members AS (
    SELECT tenure, churn, unnest(['all', 'contract_length', 'subscription_type', 'gender']) AS dimension,
           unnest(['all', contract_length, subscription_type, gender]) AS level
    FROM complete
),
life AS (
    SELECT dimension, level, tenure,
           (sum(count(*)) OVER (PARTITION BY dimension, level ORDER BY tenure DESC))::BIGINT AS at_risk,
           sum(churn)::BIGINT AS churned, sum(1 - churn)::BIGINT AS censored
    FROM members GROUP BY dimension, level, tenure
),
curves AS (
    SELECT *, product(1 - churned / at_risk) OVER so_far AS survival,
           sum(churned / nullif(at_risk * (at_risk - churned), 0)) OVER so_far AS greenwood
    FROM life WINDOW so_far AS (PARTITION BY dimension, level ORDER BY tenure)
)"""

SURVIVAL_CURVES = f"""{_CURVE_CTES}
SELECT * EXCLUDE (greenwood, width), survival ** exp(width) AS band_low, survival ** exp(-width) AS band_high
FROM (
    SELECT *, CASE WHEN survival > 0 AND survival < 1 THEN 1.959964 * sqrt(greenwood) / abs(ln(survival)) END AS width
    FROM curves
)"""

GROUP_GAPS = f"""{_CURVE_CTES},
levels AS (
    SELECT dimension, level, coalesce(arg_max(survival, tenure) FILTER (tenure <= 6), 1) AS early,
           coalesce(arg_max(survival, tenure) FILTER (tenure <= 24), 1) AS late
    FROM curves WHERE dimension <> 'all' GROUP BY dimension, level
),
best AS (SELECT DISTINCT ON (dimension) * FROM levels ORDER BY round(late, 9) DESC, level),
worst AS (SELECT DISTINCT ON (dimension) * FROM levels ORDER BY round(late, 9), level)
SELECT dimension, best.level AS best_level, worst.level AS worst_level, best.late AS best_24, worst.late AS worst_24,
       best.early - worst.early AS gap_6, best.late - worst.late AS gap_24,
       CASE WHEN gap_24 < 0.05 THEN 'overlap' WHEN gap_6 >= gap_24 / 2 THEN 'early' ELSE 'late' END AS verdict
FROM best JOIN worst USING (dimension)"""
