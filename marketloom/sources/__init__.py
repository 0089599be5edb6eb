"""Input schemas, readers for Parquet, CSV and JSON, and job output tables."""
