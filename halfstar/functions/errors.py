"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary with summation order by less than this; treat closer values as equal.
SUMMATION_TOLERANCE = 1e-12


def rmse(error: Column) -> Column:
    """Aggregate the non-null errors into their root mean square, or null if there are none."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def shifted_sum_of_squares(
    n: Column, total: Column, sum_squares: Column, shift: Column
) -> Column:
    """Compute the sum of `(x - shift)^2` from the count, sum and sum of squares of `x`."""
    return sum_squares - 2 * shift * total + n * shift * shift


def percent_improvement(old_error: Column, new_error: Column) -> Column:
    """Return the error reduction as a percentage of `new_error`; negative if the error grew."""
    return F.try_divide(100 * old_error, new_error) - 100


def round_for_ranking(effect_column: str) -> Column:
    """Round an effect to nine decimals so that floating-point noise does not affect rankings."""
    return F.round(effect_column, 9)
