"""DuckDB SQL equivalents of the ledger reports."""

REGION_REPORT = """
WITH regions AS (
    SELECT region, count(*) AS n_sales, round(sum(amount), 2) AS total_sales, total_sales / n_sales AS average_sale,
           total_sales / nullif(round(sum(total_sales) OVER (), 2), 0) AS share,
           (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, region NULLS LAST))::INT AS rank
    FROM ledger GROUP BY region
),
weakest AS (FROM regions WHERE total_sales IS NOT NULL AND rank > 1 ORDER BY rank DESC LIMIT 1)
SELECT regions.*,
       CASE WHEN weakest.rank IS NULL THEN NULL
            WHEN regions.n_sales > weakest.n_sales THEN if(regions.average_sale > weakest.average_sale, 'both', 'more')
            ELSE if(regions.average_sale > weakest.average_sale, 'bigger', 'neither') END AS verdict
FROM regions LEFT JOIN weakest ON regions.rank = 1"""

BIG_SALES = """
SELECT 'top_ten' AS list_name, row_number() OVER (ORDER BY amount DESC, id) AS rank, * EXCLUDE (created_at)
FROM ledger WHERE amount IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'north_big', row_number() OVER (ORDER BY amount DESC, id), * EXCLUDE (created_at)
FROM ledger WHERE region = 'North' AND amount > 250"""

_COLUMN_TYPE_LABELS = {
    "id": "whole number",
    "product": "text",
    "region": "text",
    "quantity": "whole number",
    "amount": "decimal number",
    "created_at": "date and time",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{type_label}' AS plain_type,
           count(*) FILTER ({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count,
           count(*) > 0 AND distinct_count = count(*) AS is_key, count(*) AS row_count
    FROM ledger"""
    for position, (name, type_label) in enumerate(_COLUMN_TYPE_LABELS.items(), 1)
)
