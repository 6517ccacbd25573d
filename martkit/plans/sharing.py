"""Shuffle a stored table once for all the models that group and join it by the same key."""

import logging
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.models.catalog import (
    ITEMS,
    MARTS,
    MODELS,
    ORDERS,
    REVIEWS,
    get_model_table,
)
from martkit.operators.joins import copartition
from martkit.sources.exports import Tables
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Each entry is (models, join key, inputs that those models first join on that key).
COPARTITION_GROUPS = (
    ({ORDERS}, "order_id", ("stg_orders", "stg_payments")),
    (set(MARTS), "order_id", (ORDERS, ITEMS, REVIEWS)),
    ({"dim_customers"}, "customer_id", ("stg_customers",)),
)


@contextmanager
def shared_inputs(warehouse: Warehouse, names: Collection[str]) -> Iterator[Tables]:
    """Yield stored inputs of the named models, co-partitioned by join key.

    Inputs read by more than one of the models are cached until the context exits.
    """
    ref_counts = Counter(source for name in names for source in MODELS[name].inputs)
    shared = {}
    for models, key, inputs in COPARTITION_GROUPS:
        if models.isdisjoint(names):
            continue
        try:
            shared |= copartition(
                {
                    s: _read_required_columns(warehouse, s)
                    for s in inputs
                    if ref_counts[s]
                },
                key,
            )
        except Exception:
            log.exception(
                "%s can't be shared, so each model reads its own inputs", inputs
            )
    cached = [df.persist() for name, df in shared.items() if ref_counts[name] > 1]
    try:
        yield shared
    finally:
        for df in cached:
            df.unpersist()


def _read_required_columns(warehouse: Warehouse, name: str) -> DataFrame:
    """Read only the columns the marts need, since Spark does not prune columns when caching."""
    df = get_model_table(warehouse, name).read()
    if name == ITEMS:
        amount_columns = "price", "freight_value", "total_item_cost"
        return df.select("order_id", "product_id", "seller_id", *amount_columns)
    if name == REVIEWS:
        has_review_id = F.when(
            F.col("review_id").isNotNull(), True
        )  # Review IDs are only counted
        return df.select("order_id", has_review_id.alias("review_id"), "review_score")
    return df
