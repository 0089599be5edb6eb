"""Per-series construction, diagnostics, forecasting and backtesting for weekly sales.

Spark aggregates the raw reports into one value per series and week. The length of a series is then bounded
by its date range, regardless of input volume, so each series is stored as an array in a single row and all
series are processed in parallel.
"""
