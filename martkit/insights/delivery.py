"""Fulfilment analytics: delivery times, order backlog and related review scores."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.basics import is_true
from martkit.functions.commerce import has_failed, is_valid_score
from martkit.functions.exact import from_cents, sum_money
from martkit.functions.times import calendar_days, day_of, elapsed_hours, month_of
from martkit.models.rollups import order_review_totals
from martkit.models.rollups import item_totals
from martkit.operators.joins import join
from martkit.operators.quantiles import exact_quantiles
from martkit.sources.schemas import (
    DELIVERED_AT,
    ORDER_LIFECYCLE_COLUMNS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED,
)
from martkit.sources.scratch import materialize

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    **dict(
        zip(
            ("approval", "handling", "transit"),
            pairwise(ORDER_LIFECYCLE_COLUMNS),
            strict=True,
        )
    ),
    "total": (PURCHASED_AT, DELIVERED_AT),
}
QUANTILES = {"median_hours": 0.5, "p90_hours": 0.9}


def aggregate_by_region(order_fact: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, mean delivery time and on-time percentage by customer region."""
    return order_fact.groupBy("customer_region").agg(
        F.count("*").alias("order_count"),
        sum_money("total_order_value").alias("revenue"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        (100 * F.count_if("delivered_on_time") / F.count("*")).alias("on_time_pct"),
    )


def compute_review_delays(
    reviews: DataFrame, orders: DataFrame, limit_days: int = 30
) -> DataFrame:
    """Compute the days from delivery to each review and flag delays over `limit_days`."""
    deliveries = orders.groupBy("order_id").agg(
        day_of(F.min(DELIVERED_AT)).alias("delivery_date")
    )
    delay = calendar_days("delivery_date", "review_creation_date")
    return join(reviews, deliveries, "order_id", "left").select(
        "review_id",
        "order_id",
        "review_score",
        day_of("review_creation_date").alias("review_date"),
        "delivery_date",
        delay.alias("delay_days"),
        is_true(delay > limit_days).alias("is_delayed"),
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 duration in hours per purchase month and stage."""
    durations = (
        orders.select(
            month_of(PURCHASED_AT).alias("purchase_month"),
            *[
                elapsed_hours(start, end).alias(stage)
                for stage, (start, end) in STAGES.items()
            ],
        )
        .unpivot("purchase_month", list(STAGES), "stage", "hours")
        .where("purchase_month IS NOT NULL AND hours >= 0")
    )
    duration_stats = exact_quantiles(
        durations, ["purchase_month", "stage"], "hours", QUANTILES, "mean_hours"
    )
    return duration_stats.withColumnRenamed("value_count", "order_count")


def ratings_by_days_late(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review count, mean score and share of negative reviews by `days_late`."""
    review_totals = order_review_totals(reviews.where(is_valid_score("review_score")))
    review_count = F.sum("review_count")
    return (
        join(orders, review_totals, "order_id")
        .groupBy("days_late")
        .agg(
            review_count.alias("review_count"),
            (F.sum("score_sum") / review_count).alias("avg_rating"),
            (F.sum("negative_reviews") / review_count).alias("negative_share"),
        )
    )


def _delta_entry(day: Column, **deltas: Column | int) -> Column:
    """Build a struct of metric deltas effective on `day`, to be summed into running totals."""
    columns = [
        F.lit(delta).cast("bigint").alias(name) for name, delta in deltas.items()
    ]
    return F.struct(day.alias("day"), *columns)


def compute_rolling_scorecard(
    items: DataFrame, orders: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute rolling units, orders, revenue and late shipment rate per seller and sale date.

    Each sale emits a positive delta on its date and a negative one `window_days` later, so the
    rolling metrics are running sums over at most one row per day. An order with several purchase
    dates is subtracted early when it recurs, which keeps the distinct order count exact.
    """
    seller_items = item_totals(items, "order_id", "seller_id", "shipping_limit_date")
    dated_orders = orders.where(F.col(PURCHASED_AT).isNotNull())
    order_headers = dated_orders.groupBy(
        "order_id", day_of(PURCHASED_AT).alias("sold"), SHIPPED
    ).count()
    is_late = F.col(SHIPPED) > F.col("shipping_limit_date")
    units = F.col("item_count") * F.col("count")
    measures = {
        "units": F.sum(units),
        "cents": F.coalesce(F.sum(F.col("price_cents") * F.col("count")), F.lit(0)),
        "late": F.sum(F.when(is_late, units).otherwise(0)),
        "timed": F.sum(F.when(is_late.isNotNull(), units).otherwise(0)),
    }
    sales = (
        join(seller_items, order_headers, "order_id")
        .groupBy("seller_id", "order_id", "sold")
        .agg(*[agg_expr.alias(name) for name, agg_expr in measures.items()])
        .withColumn(
            "sold_again",
            F.lead("sold").over(
                Window.partitionBy("order_id", "seller_id").orderBy("sold")
            ),
        )
    )
    expiry_date = F.date_add("sold", window_days)
    deltas = F.array(
        _delta_entry(
            F.col("sold"), sales=1, orders=1, **{name: F.col(name) for name in measures}
        ),
        _delta_entry(
            expiry_date, sales=0, orders=0, **{name: -F.col(name) for name in measures}
        ),
        _delta_entry(
            F.least(expiry_date, "sold_again"),
            sales=0,
            orders=-1,
            **dict.fromkeys(measures, 0),
        ),
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    return (
        sales.select("seller_id", F.inline(deltas))
        .groupBy("seller_id", "day")
        .agg(*[F.sum(name).alias(name) for name in ("sales", "orders", *measures)])
        .withColumns(
            {name: F.sum(name).over(seller_window) for name in ("orders", *measures)}
        )
        .where("sales > 0")
        .select(
            "seller_id",
            F.col("day").alias("purchase_date"),
            F.col("units").alias("items_sold"),
            F.col("orders").alias("order_count"),
            from_cents("cents").alias("revenue"),
            F.try_divide("late", "timed").alias("late_shipment_rate"),
        )
    )


def compute_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the latest purchase date.

    Each order emits a positive delta when it opens or passes its estimated delivery date, and a
    negative one on delivery. Deltas are aggregated to at most one row per state and day before
    the running totals are forward-filled to every date.
    """
    open_date = day_of(PURCHASED_AT)
    close_date = day_of(DELIVERED_AT)
    overdue_date = F.when(
        F.col(ESTIMATED_DELIVERY_AT).isNotNull(),
        F.greatest(open_date, F.date_add(day_of(ESTIMATED_DELIVERY_AT), 1)),
    )
    was_open, was_overdue = (
        (start.isNotNull() & ~is_true(close_date <= start)).cast("int")
        for start in (open_date, overdue_date)
    )
    deltas = F.array(
        _delta_entry(open_date, purchases=1, open_orders=was_open, overdue_orders=0),
        _delta_entry(
            overdue_date, purchases=0, open_orders=0, overdue_orders=was_overdue
        ),
        _delta_entry(
            close_date, purchases=0, open_orders=-was_open, overdue_orders=-was_overdue
        ),
    )
    backlog_cols = ("open_orders", "overdue_orders")
    daily_deltas = materialize(
        orders.where(open_date.isNotNull() & ~has_failed("order_status"))
        .select("customer_state", F.inline(deltas))
        .groupBy("customer_state", "day")
        .agg(*[F.sum(name).alias(name) for name in ("purchases", *backlog_cols)])
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    end_date = F.coalesce(F.date_sub(F.lead("day").over(state_window), 1), "horizon")
    return (
        daily_deltas.withColumn(
            "horizon", daily_deltas.where("purchases > 0").agg(F.max("day")).scalar()
        )
        .where("day <= horizon")
        .withColumns(
            {
                "until": end_date,
                **{name: F.sum(name).over(state_window) for name in backlog_cols},
            }
        )
        .where("open_orders > 0")
        .select(
            "customer_state",
            F.explode(F.sequence("day", "until")).alias("day"),
            *backlog_cols,
        )
    )


def compute_status_transitions(status_periods: DataFrame) -> DataFrame:
    """Compute the count and duration statistics of each order status transition."""
    status_periods = materialize(status_periods)
    next_periods = status_periods.select(
        "order_id",
        (F.col("version") - 1).alias("version"),
        F.col("order_status").alias("to_status"),
    )
    transitions = status_periods.join(next_periods, ["order_id", "version"]).select(
        F.col("order_status").alias("from_status"),
        "to_status",
        elapsed_hours("valid_from", "valid_to").alias("hours"),
    )
    duration_stats = exact_quantiles(
        transitions, ["from_status", "to_status"], "hours", QUANTILES, "mean_hours"
    )
    return duration_stats.withColumnRenamed("value_count", "transitions")
