"""Null-safe arithmetic and comparisons. Missing values are null; boolean flags are never null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def exceeds(col_name: str, threshold: Column | float) -> Column:
    """Return whether the column is strictly above the threshold, or false if either is null."""
    return holds(F.col(col_name) > threshold)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, null if ``total`` is 0. Divides once so ties round exactly."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage for reporting, rounded half to even to two decimal places."""
    return F.bround(percent(part, total), 2)


def share(flag_col: str) -> Column:
    """Return an aggregate expression for the fraction of rows where the flag is true."""
    return F.avg(F.col(flag_col).cast("int"))
