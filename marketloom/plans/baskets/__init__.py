"""Market basket analysis jobs for grocery transactions."""
