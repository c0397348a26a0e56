"""Row-level validation and parsing expressions for ratings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_RATINGS = tuple(half_stars / 2 for half_stars in range(1, 11))

# Key column for each entity type that a rating references.
ENTITY_KEYS = {"user": "user_id", "movie": "movie_id"}


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < math.inf


def is_valid_rating() -> Column:
    """Check that a row is usable for training: both ids are non-null and the rating is finite."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL") & is_finite("rating")


def is_whole_star() -> Column:
    """Check that the rating is finite and has no fractional part."""
    return is_finite("rating") & (F.rint("rating") == F.col("rating"))


def is_fractional_star() -> Column:
    """Check that the rating is finite and has a fractional part, not necessarily 0.5."""
    return is_finite("rating") & (F.rint("rating") != F.col("rating"))


def is_off_scale() -> Column:
    """Check that the rating is not one of 0.5, 1, ..., 5. Returns null for a null rating."""
    return ~F.col("rating").isin(*VALID_RATINGS)


def parse_genres() -> Column:
    """Split the pipe-delimited `genres` column into distinct, trimmed, non-empty names."""
    genres = F.transform(F.split("genres", r"\|"), lambda genre: F.trim(genre))
    return F.array_distinct(F.array_remove(genres, ""))
