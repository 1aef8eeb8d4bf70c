"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(prediction: Column, truth: Column) -> Column:
    """Return the root mean squared error over rows where both values are non-null.

    On values that are already ln(1 + cost), this is the root mean squared logarithmic error.
    """
    return F.sqrt(F.avg(F.pow(prediction - truth, 2)))


def mean_absolute_error(prediction: Column, truth: Column) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return F.avg(F.abs(prediction - truth))


def r_squared(prediction: Column, truth: Column) -> Column:
    """Return the coefficient of determination, or null if `truth` has zero variance."""
    return 1 - F.try_divide(F.avg(F.pow(prediction - truth, 2)), F.var_pop(truth))


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if constant.

    Rounding when merging partial aggregates can make `stddev_samp` nonzero for a constant column.
    """
    all_equal = (F.count(column) > 1) & (F.min(column) == F.max(column))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(column))
