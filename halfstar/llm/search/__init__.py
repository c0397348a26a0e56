"""Approximate and exact nearest-neighbour search over embeddings."""
