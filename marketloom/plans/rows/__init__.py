"""Jobs for row-wise computations."""
