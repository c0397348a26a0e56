"""Filter pages and documents by URL, quality and toxicity."""
