"""Row-level business rules for orders, items, products, payments and reviews."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike, as_column, is_true
from martkit.functions.exact import from_cents, to_cents

# Order statuses as normalized by the staging layer.
DELIVERED = "DELIVERED"
FAILED_STATUSES = ("CANCELED", "UNAVAILABLE")

# Review scores range from 1 to 5; 3 is neutral.
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
NEGATIVE_UP_TO, POSITIVE_FROM = 2, 4


def delivered_on_time(
    status: ColumnLike, delivered_at: ColumnLike, estimated_at: ColumnLike
) -> Column:
    """Return whether the order was delivered at or before the estimated timestamp; never null.

    Estimates are midnight timestamps, so a delivery during the estimated day counts as late.
    """
    is_on_time = as_column(delivered_at) <= as_column(estimated_at)
    return is_true((as_column(status) == DELIVERED) & is_on_time)


def has_failed(status: ColumnLike) -> Column:
    """Return whether an uppercase order status is a terminal failure; never null."""
    return is_true(as_column(status).isin(*FAILED_STATUSES))


def total_item_cost(price: ColumnLike, freight: ColumnLike) -> Column:
    """Add price and freight, exact to the cent. Null freight counts as 0; null price gives null."""
    return from_cents(to_cents(price) + F.coalesce(to_cents(freight), F.lit(0)))


def has_invalid_values(price: ColumnLike, freight: ColumnLike) -> Column:
    """Return whether either amount is negative; never null."""
    return is_true(F.least(price, freight) < 0)


def volume_liters(
    length_cm: ColumnLike, height_cm: ColumnLike, width_cm: ColumnLike
) -> Column:
    """Compute box volume in liters, using doubles to avoid integer overflow on extreme sizes."""
    return (
        as_column(length_cm).cast("double")
        * as_column(height_cm)
        * as_column(width_cm)
        / 1000
    )


def any_missing(*values: ColumnLike) -> Column:
    """Return whether any of the values is null."""
    return reduce(or_, [as_column(value).isNull() for value in values])


def is_valid_payment(amount: ColumnLike) -> Column:
    """Return whether the payment amount is positive and not NaN."""
    return (as_column(amount) > 0) & ~F.isnan(amount)


def is_valid_score(score: ColumnLike) -> Column:
    """Return whether a review score is within the valid range."""
    return as_column(score).between(LOWEST_SCORE, HIGHEST_SCORE)


def surrogate_key(natural_key: ColumnLike) -> Column:
    """Hash a natural key into a deterministic, fixed-width key that needs no lookup table."""
    return F.md5(natural_key)
