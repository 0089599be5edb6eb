"""Recommenders: genre-based, user- and item-based collaborative filtering, and bias and latent factor models."""
