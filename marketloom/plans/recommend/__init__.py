"""Recommendation jobs over the movie catalogue and its ratings."""
