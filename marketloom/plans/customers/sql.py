"""DuckDB SQL equivalents of the customer jobs."""

VALID_LINES = """
WITH valid AS (
    SELECT *, quantity * price AS revenue, invoice_date::DATE AS day
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND price > 0
)"""

_CONSUMER_LINES_CTE = f"""{VALID_LINES},
flags AS (
    SELECT customer_id, median(quantity)::DOUBLE AS median_quantity, count(DISTINCT invoice) AS orders,
           round(sum(revenue), 2) / orders AS mean_order_value,
           median_quantity >= 24 OR mean_order_value >= 1000 OR orders >= 50 AS is_business
    FROM valid GROUP BY customer_id
),
consumer_lines AS (SELECT valid.* FROM valid JOIN flags USING (customer_id) WHERE NOT is_business)"""

_CONSUMER_CTES = f"""{_CONSUMER_LINES_CTE},
consumers AS (
    SELECT customer_id, ((SELECT max(day) FROM consumer_lines) - max(day) + 1)::INT AS recency,
           count(DISTINCT invoice) AS frequency, round(sum(revenue), 2) AS monetary,
           (max(day) - min(day))::INT AS tenure_days
    FROM consumer_lines GROUP BY customer_id
),
scores AS (
    SELECT customer_id, recency, frequency, monetary,
           (ntile(5) OVER (ORDER BY recency DESC, customer_id))::INT AS r_score,
           (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
           (ntile(5) OVER (ORDER BY monetary, customer_id))::INT AS m_score
    FROM consumers
),
segments AS (
    SELECT *, concat(r_score, f_score, m_score) AS rfm_cell, r_score + f_score + m_score AS rfm_sum,
           concat(if(recency < median(recency) OVER (), 'H', 'L'),
                  if(frequency > median(frequency) OVER (), 'H', 'L'),
                  if(monetary > median(monetary) OVER (), 'H', 'L')) AS rfm_cube,
           CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
                WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose Them'
                WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
                WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
                WHEN r_score = 1 AND f_score <= 2 THEN 'Lost'
                ELSE 'Hibernating' END AS segment
    FROM scores
),
first_year AS (
    SELECT customer_id, 364 - max(age) FILTER (age < 365) AS quiet_days, bool_or(age BETWEEN 365 AND 729) AS came_back
    FROM (SELECT customer_id, day - min(day) OVER () AS age FROM consumer_lines)
    GROUP BY customer_id HAVING min(age) < 365
),
worth AS (
    SELECT customer_id, monetary AS revenue, frequency AS orders, recency, tenure_days, retention_rate,
           monetary * 0.30 / (greatest(tenure_days, 365) / 365.25) AS contribution,
           contribution * retention_rate / (1 - retention_rate + 0.10) AS future_value,
           future_value - 100 AS lifetime_value
    FROM (SELECT *, (SELECT avg(came_back::INT) FROM first_year) AS retention_rate FROM consumers)
),
tiers AS (
    SELECT *, CASE WHEN lifetime_value <= quantile_cont(lifetime_value, 0.25) OVER () THEN 'Low Value'
                   WHEN lifetime_value <= quantile_cont(lifetime_value, 0.5) OVER () THEN 'Medium Value'
                   WHEN lifetime_value <= quantile_cont(lifetime_value, 0.75) OVER () THEN 'High Value'
                   ELSE 'Premium' END AS tier
    FROM worth
),
bands AS (
    SELECT band, low, high, count(customer_id) AS customers, count(*) FILTER (came_back) AS returned,
           returned / nullif(customers, 0) AS retention_rate
    FROM (VALUES ('0-29d', 0, 29), ('30-89d', 30, 89), ('90-179d', 90, 179), ('180-364d', 180, 364), ('all', 0, 364))
         AS named(band, low, high)
    LEFT JOIN first_year ON quiet_days BETWEEN low AND high
    GROUP BY band, low, high
)"""

CLEAN_TRANSACTIONS = f"""{_CONSUMER_LINES_CTE}
SELECT customer_id, invoice, stock_code, invoice_date, quantity, price, revenue FROM consumer_lines"""

ORDER_HISTORY = f"""{VALID_LINES}
SELECT customer_id, invoice, max(day) AS order_date, count(*) AS line_count, sum(revenue) AS amount
FROM valid GROUP BY customer_id, invoice"""

BUSINESS_FLAGS = f"{_CONSUMER_LINES_CTE} SELECT * FROM flags"

POPULATION_COMPARISON = f"""{_CONSUMER_LINES_CTE},
tagged AS (
    SELECT valid.*, if(is_business, 'business', 'consumer') AS population FROM valid JOIN flags USING (customer_id)
),
per_customer AS (
    SELECT population, (SELECT max(day) FROM valid) - max(day) AS r, count(DISTINCT invoice) AS f, sum(revenue) AS m
    FROM tagged GROUP BY population, customer_id
),
correlations AS (
    SELECT population, count(*) AS customers, nullif(corr(r, f), 'nan') AS corr_rf,
           nullif(corr(r, m), 'nan') AS corr_rm, nullif(corr(f, m), 'nan') AS corr_fm
    FROM per_customer GROUP BY population
),
order_values AS (
    SELECT population, median(amount) AS median_order_value
    FROM (SELECT population, sum(revenue) AS amount FROM tagged GROUP BY population, invoice) GROUP BY population
),
sizes AS (
    SELECT population, count(*) AS line_count, sum(revenue) AS revenue, median(quantity)::DOUBLE AS median_quantity
    FROM tagged GROUP BY population
)
SELECT population, customers, line_count, revenue, revenue / sum(revenue) OVER () AS revenue_share,
       median_order_value, median_quantity, corr_rf, corr_rm, corr_fm
FROM sizes JOIN order_values USING (population) JOIN correlations USING (population)"""

RFM_SEGMENTS = f"{_CONSUMER_CTES} SELECT * FROM segments"

SEGMENT_PROFILE = f"""{_CONSUMER_CTES}
SELECT scheme, name, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary) AS mean_monetary
FROM (SELECT 'segment' AS scheme, segment AS name, * FROM segments UNION ALL SELECT 'cube', rfm_cube, * FROM segments)
GROUP BY scheme, name"""

RFM_PERCENTILE_RANKS = f"""{_CONSUMER_CTES}
SELECT customer_id,
       (rank() OVER (ORDER BY recency DESC) - 1) / count(*) OVER () AS more_recent_than,
       (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER () AS more_frequent_than,
       (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER () AS spends_more_than
FROM consumers"""

EXAMPLE_CUSTOMERS = f"""{_CONSUMER_CTES},
same_sum AS (
    FROM segments WHERE rfm_sum = (SELECT rfm_sum FROM segments GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
),
picks AS (
    SELECT 'typical' AS example,
           coalesce(min(customer_id) FILTER (segment = 'Champions' AND frequency BETWEEN 3 AND 6),
                    min(customer_id) FILTER (frequency = (SELECT median(frequency) FROM segments)),
                    min(customer_id)) AS customer_id
    FROM segments
    UNION ALL SELECT 'same_sum_recent', first(customer_id ORDER BY r_score DESC, customer_id) FROM same_sum
    UNION ALL SELECT 'same_sum_quiet', first(customer_id ORDER BY r_score, customer_id) FROM same_sum
)
SELECT example, customer_id, rfm_cell, rfm_sum, recency, frequency, monetary
FROM picks JOIN segments USING (customer_id)"""

MONTHLY_COHORTS = f"""{_CONSUMER_LINES_CTE},
visits AS (
    SELECT customer_id, day, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM consumer_lines
),
cells AS (
    SELECT cohort, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(day) FROM visits))))::INT AS period
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY cohort)
),
rates AS (
    SELECT cells.cohort, period, cohort_size, count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention
    FROM cells LEFT JOIN visits ON visits.cohort = cells.cohort AND date_diff('month', visits.cohort, day) = period
    GROUP BY cells.cohort, period, cohort_size
)
SELECT *, avg(retention) OVER (PARTITION BY period) AS period_average FROM rates"""

RETENTION_BY_BAND = (
    f"{_CONSUMER_CTES} SELECT band, customers, returned, retention_rate FROM bands"
)

LIFETIME_VALUES = f"{_CONSUMER_CTES} SELECT * FROM tiers"

BEHAVIOURAL_VALUES = f"""{_CONSUMER_CTES},
rated AS (
    SELECT customer_id, recency, contribution, band, coalesce(bands.retention_rate, worth.retention_rate) AS r
    FROM worth JOIN bands ON band <> 'all' AND least(recency, 364) BETWEEN low AND high
)
SELECT customer_id, recency, contribution, band, r AS retention_rate,
       contribution * r / (1 - r + 0.10) - 100 AS lifetime_value,
       contribution * (r / 1.10) AS year_1, contribution * (r / 1.10) ** 2 AS year_2,
       contribution * (r / 1.10) ** 3 AS year_3, contribution * (r / 1.10) ** 4 AS year_4,
       contribution * (r / 1.10) ** 5 AS year_5
FROM rated"""

EQUITY_GRID = f"""{_CONSUMER_CTES},
grid AS (
    SELECT *, (retention_pct / 100) / (1 - retention_pct / 100 + discount_pct / 100) AS multiplier
    FROM (SELECT range::INT AS retention_pct, unnest([5, 10, 15, 20]) AS discount_pct FROM range(35, 96))
)
SELECT *, (SELECT coalesce(sum(contribution * multiplier - 100), 0) FROM worth) AS equity,
       (SELECT avg((contribution * multiplier < 100)::INT) FROM worth) AS unprofitable_share
FROM grid"""

TIER_PROFILE = f"""{_CONSUMER_CTES}
SELECT coalesce(tiers.tier, 'all') AS tier, count(*) AS customers, avg(lifetime_value) AS mean_value,
       median(lifetime_value) AS median_value, avg(revenue) AS mean_revenue, avg(orders) AS mean_orders,
       avg(recency) AS mean_recency, sum(lifetime_value) AS equity,
       sum(lifetime_value) / nullif((SELECT sum(lifetime_value) FROM tiers), 0) AS equity_share,
       count(*) FILTER (lifetime_value < 0) AS unprofitable,
       count(*) FILTER (lifetime_value < 0 AND orders = 1) AS unprofitable_one_order
FROM tiers GROUP BY ROLLUP (tiers.tier)"""

ACTION_TABLE = f"""{_CONSUMER_CTES},
cells AS (SELECT segment, unnest((SELECT list(DISTINCT tier) FROM tiers)) AS tier FROM segments GROUP BY segment),
counts AS (SELECT segment, tier, count(*) AS members FROM segments JOIN tiers USING (customer_id) GROUP BY ALL),
advice(segment, tier, advised) AS (VALUES
    ('Can''t Lose Them', 'Premium', 'intervene now'), ('Can''t Lose Them', 'High Value', 'personal contact'),
    ('At Risk', 'Premium', 'targeted offer'), ('At Risk', 'High Value', 'reactivation offer'),
    ('Champions', 'Premium', 'reward'), ('Champions', 'High Value', 'loyalty programme'),
    ('Loyal Customers', 'Premium', 'upsell'), ('Lost', 'Low Value', 'let go'),
    ('Hibernating', 'Low Value', 'low-cost reactivation'), ('Recent Customers', 'Low Value', 'nurture')
)
SELECT segment, tier, coalesce(members, 0) AS customers, if(members > 0, advised, NULL) AS action
FROM cells LEFT JOIN counts USING (segment, tier) LEFT JOIN advice USING (segment, tier)"""

CAMPAIGN_BUSINESS_CASE = f"""{_CONSUMER_CTES},
members AS (
    SELECT future_value AS worth,
           CASE WHEN segment IN ('Can''t Lose Them', 'At Risk') AND tier IN ('High Value', 'Premium') THEN 'urgent'
                WHEN segment = 'Lost' AND tier = 'Low Value' THEN 'lost' END AS audience
    FROM segments JOIN tiers USING (customer_id)
)
SELECT audience, count(worth) AS customers, coalesce(sum(worth), 0) AS future_value, 25::DOUBLE * customers AS cost,
       0.10 * future_value AS saved, saved - cost AS net, saved / nullif(cost, 0) AS return_per_euro,
       cost / nullif(future_value, 0) AS break_even_rate
FROM (VALUES ('urgent'), ('lost')) AS named(audience) LEFT JOIN members USING (audience) GROUP BY audience"""

CUSTOMER_TOTALS = f"""{VALID_LINES}
SELECT customer_id, min(day) AS first_date, max(day) AS last_date, (last_date - first_date)::INT AS tenure_days,
       count(DISTINCT invoice) AS orders, count(*) AS line_count, sum(revenue) AS revenue
FROM valid GROUP BY customer_id"""

LAPSE_TRAINING_SET = f"""{VALID_LINES},
aged AS (SELECT *, max(day) OVER () - day AS days_back FROM valid)
SELECT customer_id, count(DISTINCT invoice) AS orders, sum(revenue) AS revenue, count(DISTINCT stock_code) AS products,
       (min(days_back) - 41)::INT AS recency,
       (customer_id NOT IN (SELECT customer_id FROM aged WHERE days_back < 28))::INT AS lapsed
FROM aged WHERE days_back BETWEEN 42 AND 125 GROUP BY customer_id"""
