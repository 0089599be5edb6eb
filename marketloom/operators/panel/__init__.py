"""Panel forecasting with a global tree model trained across many weekly time series."""
