"""Jobs that cluster shoppers by their attributes."""
