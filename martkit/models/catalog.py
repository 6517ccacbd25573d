"""Catalog of the 13 core models, with each model's layer, transformation function and inputs."""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martkit.inputs import Sources
from martkit.models import intermediate, marts, staging
from martkit.models.audit import (
    CHANGE_TRACKING_COLUMNS,
    add_audit_columns,
    drop_audit_columns,
)
from martkit.sources.descriptions import with_descriptions
from martkit.sources.exports import Tables
from martkit.sources.schemas import RAW_TABLES
from martkit.sources.scratch import materialize
from martkit.sources.tables import StoredTable, Warehouse

ORDERS = "int_orders_enhanced"
ITEMS = "int_order_items_enriched"
REVIEWS = "stg_reviews"


@dataclass(frozen=True)
class Model:
    """A model definition. `tests_status` is true if `function` accepts `literal_status`."""

    layer: str
    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    tests_status: bool = False

    def build(
        self, inputs: Sequence[DataFrame], literal_status: bool = False
    ) -> DataFrame:
        options = {"literal_status": literal_status} if self.tests_status else {}
        return self.function(*inputs, **options)


STAGING = {
    "stg_orders": Model(
        "silver", staging.clean_orders, ("raw_orders",), tests_status=True
    ),
    "stg_order_items": Model("silver", staging.clean_order_items, ("raw_order_items",)),
    "stg_customers": Model("silver", staging.clean_customers, ("raw_customers",)),
    "stg_sellers": Model("silver", staging.clean_sellers, ("raw_sellers",)),
    "stg_products": Model("silver", staging.clean_products, ("raw_products",)),
    "stg_payments": Model("silver", staging.clean_payments, ("raw_payments",)),
    REVIEWS: Model("silver", staging.clean_reviews, ("raw_reviews",)),
}
INTERMEDIATE = {
    ORDERS: Model(
        "silver",
        intermediate.enhance_orders,
        ("stg_orders", "stg_customers", "stg_payments"),
    ),
    ITEMS: Model(
        "silver",
        intermediate.enrich_items,
        ("stg_order_items", "stg_products", "stg_sellers"),
    ),
}
MARTS = {
    "fct_orders": Model("gold", marts.order_fact, (ORDERS, ITEMS, REVIEWS)),
    "dim_customers": Model(
        "gold",
        marts.customer_dimension,
        ("stg_customers", ORDERS, ITEMS, REVIEWS),
        tests_status=True,
    ),
    "dim_products": Model(
        "gold", marts.product_dimension, ("stg_products", ITEMS, REVIEWS)
    ),
    "dim_sellers": Model(
        "gold",
        marts.seller_dimension,
        ("stg_sellers", "stg_products", ORDERS, ITEMS, REVIEWS),
    ),
}
MODELS = {**STAGING, **INTERMEDIATE, **MARTS}
LAYERS = dict.fromkeys(RAW_TABLES, "bronze") | {
    name: model.layer for name, model in MODELS.items()
}


def get_model_table(warehouse: Warehouse, name: str) -> StoredTable:
    return warehouse.table(MODELS[name].layer, name)


def prepare_for_storage(name: str, df: DataFrame) -> DataFrame:
    """Add descriptions and audit columns to a model's DataFrame."""
    return add_audit_columns(with_descriptions(name, df), MODELS[name].layer)


class Models:
    """A registry that resolves source and model names to DataFrames.

    Models persisted in `warehouse` are read from there. All others are lazy plans over their
    inputs, from which Spark prunes whatever the final query doesn't need.
    """

    def __init__(
        self,
        sources: Tables,
        warehouse: Warehouse | None = None,
        literal_status: bool = False,
    ):
        self._sources = sources
        self._warehouse = warehouse
        self._literal_status = literal_status
        self._plans: dict[str, DataFrame] = {}

    @classmethod
    def over(cls, spark: SparkSession, source_dir: str) -> "Models":
        """Create a registry from an export, or from a warehouse of persisted models."""
        return cls(Sources(spark, source_dir), Warehouse(spark, source_dir))

    def with_sources(self, **overrides: DataFrame) -> "Models":
        """Return a new registry that recomputes the models with the given source overrides."""
        return Models(
            ChainMap(overrides, self._sources), literal_status=self._literal_status
        )

    def computing_once(self, *names: str) -> "Models":
        """Materialize the named models for reuse across plans, unless they are already persisted."""
        for name in names:
            if not (
                self._warehouse and get_model_table(self._warehouse, name).exists()
            ):
                self._plans[name] = materialize(self[name])
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = (
                self._plan(name) if name in MODELS else self._sources[name]
            )
        return self._plans[name]

    def _plan(self, name: str) -> DataFrame:
        if (
            self._warehouse
            and (table := get_model_table(self._warehouse, name)).exists()
        ):
            return drop_audit_columns(table.read()).drop(*CHANGE_TRACKING_COLUMNS)
        model = MODELS[name]
        return model.build(
            [self[source] for source in model.inputs], self._literal_status
        )
