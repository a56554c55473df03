"""Monetary aggregations that are independent of summation order.

Amounts are doubles, so summing values such as 0.1 causes order-dependent rounding errors. Doubles
add integers exactly up to 2**53, so amounts are summed in cents. This is much cheaper than decimal
arithmetic, cannot overflow, and preserves fractional cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, rint, try_divide, when

from lossbook.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents as a double. Whole-cent amounts yield exact integer values."""
    amount = as_column(amount).cast("double")
    cents = rint(amount * 100)
    return when(cents / 100 == amount, cents).otherwise(amount * 100)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(cents) / 100


def rounded_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents for comparison and ranking.

    ``round`` uses slow decimal arithmetic, so it is only applied to amounts that need rounding.
    """
    amount = as_column(amount)
    cents = rint(amount * 100)
    return when(cents / 100 == amount, cents).otherwise(rint(F.round(amount, 2) * 100))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the sum of the non-null amounts, or null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(money_sum(amount), lit(0.0))


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return try_divide(money_sum(amount), count(amount))
