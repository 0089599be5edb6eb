"""Utilities shared across operator packages."""
