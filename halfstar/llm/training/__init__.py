"""Prepare training data from a clean corpus: data mixtures, token ids and preference pairs."""
