"""Utilities for exact, evenly distributed joins, ranking and sampling on skewed data."""
