"""Survival analysis of customer churn.

Each row has ``tenure``, the number of whole periods observed, and ``churn``: 1 if the customer churned
at that tenure, 0 if censored. Fitting and evaluation aggregate rows by tenure, so the data collected in
one place scales with the number of distinct tenures rather than the number of customers.
"""
