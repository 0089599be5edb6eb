"""DuckDB reference queries for the row-wise jobs."""

ROW_MEANS = """
SELECT vec_id, coalesce(len(finite), 0)::INT AS n_values, list_avg(finite) AS row_mean
FROM (SELECT vec_id, [value::DOUBLE FOR value IN embedding IF isfinite(value)] AS finite FROM embeddings)"""

BYTES_PER_HOST = """
SELECT nullif(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host, count(*) AS fetches,
       count(*) FILTER (html IS NULL) AS failed, coalesce(sum(strlen(html)), 0)::BIGINT AS total_bytes
FROM pages GROUP BY 1"""
