"""DuckDB reference queries for the expected output of each streaming job once all rows have arrived."""

from marketloom.plans.baskets.sql import BASKET_ITEMS
from marketloom.plans.customers.sql import VALID_LINES

REGION_TOTALS = """
SELECT region, count(*) AS n_sales, sum(amount) AS total_sales, max(id) AS newest_id FROM ledger GROUP BY region"""

CUSTOMER_RFM = f"""{VALID_LINES}
SELECT customer_id, max(day) AS last_date, ((SELECT max(day) FROM valid) - max(day) + 1)::INT AS recency,
       count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
FROM valid GROUP BY customer_id"""

STORE_WEEK_SALES = """
WITH weeks AS (
    SELECT store, week_date, count(*)::INT AS depts, round(coalesce(sum(weekly_sales), 0), 2) AS sales
    FROM (SELECT DISTINCT * FROM dept_weeks) GROUP BY store, week_date
)
SELECT now.*, past.sales AS last_year,
       CASE WHEN now.sales > 0 THEN 100 * (now.sales - past.sales) / now.sales END AS miss_pct
FROM weeks now LEFT JOIN weeks past ON past.store = now.store AND past.week_date = now.week_date - 364"""

ITEM_SUPPORT = f"""{BASKET_ITEMS}
SELECT item, count(*) AS baskets, count(*) / (FROM everyone) AS support FROM held GROUP BY item"""
