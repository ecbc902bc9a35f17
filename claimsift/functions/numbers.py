"""Numeric expressions and aggregates that handle empty or constant input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def stable_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation: exactly 0 for equal values, null for a single value.

    Merging partial aggregates can leave floating-point error where the result should be 0, and
    dividing by that error would turn every row into an outlier.
    """
    has_variance = F.min(value) < F.max(value)
    return F.when(has_variance, F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def z_score(value_col: str, mean_col: str, stddev_col: str) -> Column:
    """Return the absolute z-score, or null if the standard deviation is null or 0."""
    return F.try_divide(F.abs(F.col(value_col) - F.col(mean_col)), F.col(stddev_col))


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability; extreme values saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-log_odds))
