"""DataFrame transformations for exploration, data splitting, modeling and evaluation."""
