"""Reusable row-level and aggregate column expressions."""
