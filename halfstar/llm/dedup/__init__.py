"""Detection and removal of near-duplicate documents and repeated passages."""
