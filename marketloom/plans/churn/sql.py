"""DuckDB reference queries for the churn jobs that do not require a fitted model."""

COMPLETE_SUBSCRIBERS = (
    "WITH complete AS (SELECT * FROM subscribers WHERE COLUMNS(*) IS NOT NULL)"
)

NUMBERED_SUBSCRIBERS = f"""{COMPLETE_SUBSCRIBERS}
SELECT source_file, customer_id, row_number() OVER (ORDER BY source_file DESC, customer_id) - 1 AS subscriber_no,
       * EXCLUDE (source_file, customer_id)
FROM complete"""

FEATURE_CORRELATIONS = f"""{COMPLETE_SUBSCRIBERS},
encoded AS (
    SELECT * EXCLUDE (source_file, customer_id) REPLACE (
        dense_rank() OVER (ORDER BY gender) AS gender,
        dense_rank() OVER (ORDER BY subscription_type) AS subscription_type,
        dense_rank() OVER (ORDER BY contract_length) AS contract_length)
    FROM complete
),
correlations AS (
    SELECT feature, nullif(corr(value, churn), 'nan') AS correlation
    FROM (SELECT COLUMNS(*)::DOUBLE FROM encoded UNION ALL BY NAME SELECT NULL AS churn)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE churn)))
    GROUP BY feature
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (ORDER BY correlation DESC, feature) = 1 AS is_highest,
       correlation IS NOT NULL AND row_number() OVER (ORDER BY correlation, feature) = 1 AS is_lowest,
       correlation IS NOT NULL AND row_number() OVER (ORDER BY abs(correlation), feature) = 1 AS is_weakest
FROM correlations"""
