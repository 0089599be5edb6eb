"""Market basket analysis. A basket is the set of items bought by one member on one date."""
