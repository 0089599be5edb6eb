"""Jobs that predict subscriber churn."""
