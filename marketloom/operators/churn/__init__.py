"""Churn prediction: subscriber preprocessing, model training, selection and evaluation."""
