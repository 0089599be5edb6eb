"""Survival analysis jobs that predict when customers will churn."""
