"""Streaming jobs that incrementally update a stored table as Parquet files arrive in a directory."""
