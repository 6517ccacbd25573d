"""Business logic checks for the consistency of order timestamps and amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.classifiers import first_matching_label
from martkit.functions.commerce import DELIVERED
from martkit.functions.exact import from_cents, to_cents
from martkit.functions.times import parse_time
from martkit.models.rollups import item_totals
from martkit.operators.frames import union_all
from martkit.operators.joins import join
from martkit.sources.schemas import (
    DELIVERED_AT,
    ORDER_LIFECYCLE_COLUMNS,
    ORDER_TIME_COLUMNS,
)

TOLERANCE_CENTS = 1


def find_timeline_violations(raw_orders: DataFrame) -> DataFrame:
    """Return timestamp violations per order and column.

    `fault` is 'invalid_time', 'out_of_order' or 'missing' (delivered with no delivery timestamp).
    """
    parsed = {name: F.col(f"{name}_parsed") for name in ORDER_TIME_COLUMNS}
    missing_delivery_time = F.col(DELIVERED_AT).isNull() & (
        F.upper("order_status") == DELIVERED
    )
    checks = [(DELIVERED_AT, "missing", missing_delivery_time)]
    for name in ORDER_TIME_COLUMNS:
        checks.append(
            (name, "invalid_time", F.col(name).isNotNull() & parsed[name].isNull())
        )
    latest_time = parsed[ORDER_LIFECYCLE_COLUMNS[0]]
    for name in ORDER_LIFECYCLE_COLUMNS[1:]:
        checks.append((name, "out_of_order", parsed[name] < latest_time))
        latest_time = F.greatest(latest_time, parsed[name])
    violations = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.lit(fault).alias("fault")),
        )
        for name, fault, condition in checks
    ]
    return (
        raw_orders.where("order_id IS NOT NULL")
        .withColumns(
            {f"{name}_parsed": parse_time(name) for name in ORDER_TIME_COLUMNS}
        )
        .select("order_id", F.inline(F.array(*violations)))
        .where("fault IS NOT NULL")
        .distinct()
    )


def find_payment_mismatches(
    items: DataFrame, payments: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Return orders whose staged item and payment totals differ, aggregating a union of both."""
    amounts_due = items.select("order_id", to_cents("total_item_cost").alias("due"))
    amounts_paid = payments.select("order_id", to_cents("payment_value").alias("paid"))
    balances = (
        amounts_due.unionByName(amounts_paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    )
    due, paid = F.col("due"), F.col("paid")
    difference = F.coalesce(paid, F.lit(0)) - F.coalesce(due, F.lit(0))
    mismatch_type = first_matching_label(
        [
            (paid.isNull() & due.isNotNull(), "no_payment"),
            (due.isNull() & paid.isNotNull(), "no_items"),
            (difference > tolerance_cents, "overpaid"),
            (difference < -tolerance_cents, "underpaid"),
        ]
    )
    return balances.where(mismatch_type.isNotNull()).select(
        "order_id",
        from_cents(due).alias("amount_due"),
        from_cents(paid).alias("amount_paid"),
        from_cents(difference).alias("difference"),
        mismatch_type.alias("finding"),
    )


def measure_join_fanout(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return the extra items and amount from join fan-out, per duplicate key in a staged table."""
    order_totals = item_totals(items, "order_id")
    joined = join(
        orders.select("order_id", "customer_id").distinct(), order_totals, "order_id"
    )
    sums = [F.sum(name).alias(name) for name in ("item_count", "cost_cents")]
    inputs_by_key = {
        "order_id": (orders, order_totals),
        "customer_id": (customers, joined.groupBy("customer_id").agg(*sums)),
        "product_id": (products, item_totals(items, "product_id")),
        "seller_id": (sellers, item_totals(items, "seller_id")),
    }
    duplicate_count = F.col("count") - 1
    return union_all(
        parent_df.groupBy(key)
        .count()
        .where(duplicate_count > 0)
        .join(totals, key, "left")
        .fillna(0)
        .select(
            F.lit(key).alias("column_name"),
            F.col(key).alias("value"),
            F.col("count").alias("copies"),
            (duplicate_count * F.col("item_count")).alias("extra_items"),
            from_cents(duplicate_count * F.col("cost_cents")).alias("extra_amount"),
        )
        for key, (parent_df, totals) in inputs_by_key.items()
    )
