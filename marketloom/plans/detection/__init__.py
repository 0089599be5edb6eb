"""Jobs that analyze object detection results and training runs."""
