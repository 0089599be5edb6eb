"""Customer analytics on retail invoice data: segmentation, retention, lifetime value and churn."""
