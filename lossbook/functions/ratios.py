"""Null-safe sums and ratios that return 0 for empty input or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide

from lossbook.functions import ColumnOrName


def sum_or_zero(col: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` without rounding, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, or 0 if the denominator is 0.

    The result is rounded half up to two decimal places. The order of operations is part of the
    metric definition: 23 out of 160 is published as 14.37.
    """
    return F.round(ratio(numerator, denominator) * 100, 2)


def clamp(col: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp values to the given bounds. Nulls become ``lower_bound``."""
    return least(greatest(col, lit(lower_bound)), lit(upper_bound))
