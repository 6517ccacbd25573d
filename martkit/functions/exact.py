"""Monetary calculations and rounding using integer arithmetic.

Floating-point sums depend on the order in which partitions are combined, and doubles rarely
represent rounding ties exactly. Integer cents and integer ratios keep results deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike, as_column, integer_divide


def to_cents(amount: ColumnLike) -> Column:
    """Convert an amount to integer cents, returning null for NaN or bigint overflow."""
    return F.rint(as_column(amount) * 100).try_cast("bigint")


def from_cents(cents: ColumnLike) -> Column:
    """Convert cents to currency units as the nearest double."""
    return as_column(cents) / 100


def sum_money(amount: ColumnLike) -> Column:
    """Aggregate amounts into a sum exact to the cent, or null if there are no values."""
    return from_cents(F.sum(to_cents(amount)))


def mean_money(total_cents: ColumnLike, count: ColumnLike) -> Column:
    """Compute the unrounded mean amount from a total in cents, or null if `count` is 0."""
    return F.try_divide(total_cents, as_column(count) * 100)


def rounded_ratio(total: ColumnLike, count: ColumnLike) -> Column:
    """Divide integer `total` by `count`, rounding to two decimals with ties away from zero.

    Returns null if `count` is 0. Falls back to floating-point division on integer overflow.
    """
    total, count = as_column(total), as_column(count)
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    scaled_total = F.try_add(
        F.try_multiply(total.try_cast("bigint"), F.lit(200)), rounding_offset
    )
    exact_ratio = integer_divide(scaled_total, F.when(count > 0, count * 2)) / 100
    return F.coalesce(exact_ratio, F.round(F.try_divide(total, count), 2))


def rounded_mean_money(total_cents: ColumnLike, count: ColumnLike) -> Column:
    """Compute the mean amount from a total in cents, rounded to the cent."""
    return rounded_ratio(total_cents, as_column(count) * 100)


def rounded_percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimals."""
    return rounded_ratio(as_column(part) * 100, total)
