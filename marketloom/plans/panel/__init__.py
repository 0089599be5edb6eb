"""Jobs that forecast all weekly sales series with a single global tree-based model."""
