"""Compute model control totals and reconcile row counts and amounts from silver to gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.exact import from_cents, sum_money, to_cents
from martkit.models.catalog import ITEMS, MARTS, MODELS, ORDERS
from martkit.operators.frames import literal_rows, union_all
from martkit.sources.exports import Tables
from martkit.sources.scratch import materialize

# Key column for each table's distinct key count. Unlisted tables use `order_id`.
CONTROL_KEYS = {
    f"{prefix}_{entity}s": f"{entity}_id"
    for prefix in ("stg", "dim")
    for entity in ("customer", "product", "seller")
}

# Amount column summed for each table's control total.
CONTROL_AMOUNTS = {
    "stg_order_items": "total_item_cost",
    "stg_payments": "payment_value",
    "int_orders_enhanced": "total_payment",
    "int_order_items_enriched": "total_item_cost",
    "fct_orders": "total_order_value",
    "dim_customers": "total_lifetime_value",
    "dim_products": "total_cost_value",
    "dim_sellers": "total_gross_cost",
}

# Totals that should match when the source data is clean, as (measure, source, target).
RECONCILIATION_CHECKS = (
    ("row_count", "stg_orders", ORDERS),
    ("row_count", "stg_order_items", ITEMS),
    ("row_count", ORDERS, "fct_orders"),
    ("row_count", "stg_customers", "dim_customers"),
    ("row_count", "stg_products", "dim_products"),
    ("row_count", "stg_sellers", "dim_sellers"),
    ("amount", "stg_payments", ORDERS),
    ("amount", "stg_order_items", ITEMS),
    *[("amount", ITEMS, mart) for mart in MARTS],
)


def control_totals(models: Tables) -> DataFrame:
    """Compute each model's row count, distinct key count and total amount in one aggregation."""

    def select_control_columns(name: str, df: DataFrame) -> DataFrame:
        amount = (
            F.col(CONTROL_AMOUNTS[name]) if name in CONTROL_AMOUNTS else F.lit(None)
        )
        return df.select(
            F.lit(name).alias("table_name"),
            F.col(CONTROL_KEYS.get(name, "order_id")).alias("key"),
            amount.cast("double").alias("amount"),
        )

    totals = (
        union_all(select_control_columns(name, df) for name, df in models.items())
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            sum_money("amount").alias("amount"),
        )
    )
    layers = [(name, MODELS[name].layer) for name in models]
    layers_df = literal_rows(
        totals.sparkSession, layers, "table_name string, layer string"
    )
    all_totals = layers_df.join(totals, "table_name", "left").fillna(
        0, ["row_count", "key_count"]
    )
    return all_totals.select("layer", *totals.columns)


def reconcile_totals(totals: DataFrame) -> DataFrame:
    """Compare the `control_totals` of all models according to `RECONCILIATION_CHECKS`.

    A positive difference indicates join fan-out from duplicate keys. A negative one indicates
    orphaned rows whose order, customer, product or seller doesn't exist.
    """
    values = materialize(totals).unpivot(
        "table_name", ["row_count", "amount"], "measure", "value"
    )
    checks_df = literal_rows(
        totals.sparkSession,
        RECONCILIATION_CHECKS,
        "measure string, source string, target string",
    )
    joined = checks_df
    for side in ("source", "target"):
        joined = joined.join(
            values.toDF(side, "measure", f"{side}_value"), [side, "measure"]
        )
    difference = from_cents(to_cents("target_value") - to_cents("source_value"))
    return joined.fillna(0).select(
        *checks_df.columns,
        "source_value",
        "target_value",
        difference.alias("difference"),
        (difference == 0).alias("passed"),
    )
