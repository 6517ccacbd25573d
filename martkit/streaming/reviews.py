"""Join the delivery and review streams.

Either side may arrive first, with unbounded delay, so state can never be evicted. A stateful join
would hold all of an order's rows in one partition indefinitely, and can't be split for a hot key.
Both sides are therefore stored in a table, and each micro-batch is matched with batch joins, whose
skewed partitions adaptive query execution can split at runtime.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.commerce import LOWEST_SCORE, NEGATIVE_UP_TO
from martkit.functions.times import calendar_days, parse_time
from martkit.operators.joins import join, key_filter
from martkit.sources.schemas import DELIVERED_AT
from martkit.sources.tables import StoredTable
from martkit.streaming.runner import is_new_batch

WITHIN_DAYS = 30
DELIVERY_COLUMNS = ("order_id", "customer_id", "delivered_at")
COMPLAINT_COLUMNS = ("order_id", "review_id", "review_score", "reviewed_at")


def deliveries_and_complaints(
    raw_orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Union deliveries and negative reviews. Each event has `delivered_at` or `reviewed_at`."""
    deliveries = raw_orders.withColumn("delivered_at", parse_time(DELIVERED_AT))
    complaints = raw_reviews.where(
        F.col("review_score").between(LOWEST_SCORE, NEGATIVE_UP_TO)
    ).withColumn("reviewed_at", parse_time("review_creation_date"))
    return (
        deliveries.select(*DELIVERY_COLUMNS)
        .unionByName(complaints.select(*COMPLAINT_COLUMNS), allowMissingColumns=True)
        .where(
            "order_id IS NOT NULL AND coalesce(delivered_at, reviewed_at) IS NOT NULL"
        )
    )


def bad_reviews_after_delivery(
    deliveries: DataFrame, complaints: DataFrame, within_days: int = WITHIN_DAYS
) -> DataFrame:
    """Join each delivery to the order's negative reviews written within `within_days` after it."""
    delivery_events = deliveries.select(*DELIVERY_COLUMNS).where(
        "delivered_at IS NOT NULL"
    )
    review_events = complaints.select(*COMPLAINT_COLUMNS).where(
        "reviewed_at IS NOT NULL"
    )
    delay_days = calendar_days("delivered_at", "reviewed_at")
    return (
        join(delivery_events, review_events, "order_id")
        .where(delay_days.between(0, within_days))
        .select(
            "order_id",
            "customer_id",
            "review_id",
            "review_score",
            "delivered_at",
            "reviewed_at",
        )
        .withColumn("delay_days", delay_days)
    )


def append_matches(
    matches: StoredTable, events: StoredTable, batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's new delivery-review matches, and only then store its events."""
    progress = {"batch": batch_id}
    if is_new_batch(matches, batch_id):
        new_matches = bad_reviews_after_delivery(batch, batch)
        if events.exists():
            prior_events = events.read(keep=key_filter(batch, "order_id"))
            for join_inputs in ((batch, prior_events), (prior_events, batch)):
                new_matches = new_matches.union(
                    bad_reviews_after_delivery(*join_inputs)
                )
        matches.append(new_matches, properties=progress)
    if is_new_batch(events, batch_id):
        events.append(batch, properties=progress)
