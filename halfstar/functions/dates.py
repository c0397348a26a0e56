"""UTC date conversions that use epoch arithmetic to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def _seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_to_date(column: str) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    seconds = F.col(column)
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), _seconds_to_date(seconds))


def epoch_to_month(column: str) -> Column:
    """Truncate the result of `epoch_to_date` to the first day of the month."""
    return F.trunc(epoch_to_date(column), "month")


def timestamp_to_utc_date(column: str) -> Column:
    """Convert a timestamp to a UTC date."""
    return _seconds_to_date(F.unix_seconds(column))
