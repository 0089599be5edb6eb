"""Operators for object detection results, model evaluation and training run metrics."""
