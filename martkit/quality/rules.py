"""Data quality rules for the source tables. The rules are checked but not enforced."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import is_true
from martkit.sources.schemas import ESTIMATED_DELIVERY_AT, PURCHASED_AT, RAW_SCHEMAS

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """A single-column check. Values are compared as stored, and only `not_null` fails on nulls."""

    table: str
    column: str
    test: str
    accepted: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.column}_{self.test.removesuffix('_values')}"

    @property
    def is_row_level(self) -> bool:
        """Whether the rule can be evaluated on each row independently."""
        return self.test != UNIQUE

    def suspects(self) -> Column:
        """Return a predicate for rows that fail a row-level rule or could fail a `unique` rule."""
        value = F.col(self.column)
        if self.test == ACCEPTED_VALUES:
            return is_true(~value.isin(*self.accepted))
        return value.isNull() if self.test == NOT_NULL else value.isNotNull()


@dataclass(frozen=True)
class Relationship:
    """A foreign key: every non-null child value must exist in the same-named parent column."""

    child: str
    column: str
    parent: str


def not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, column, NOT_NULL) for column in columns]


def primary_key(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, NOT_NULL), Rule(table, column, UNIQUE)]


def accepted_values(table: str, column: str, values: tuple) -> list[Rule]:
    return [Rule(table, column, ACCEPTED_VALUES, values)]


# The order statuses and payment types that the marketplace uses.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

ORDER_RULES = (
    *primary_key("raw_orders", "order_id"),
    *not_null("raw_orders", "customer_id"),
    *accepted_values("raw_orders", "order_status", ORDER_STATUSES),
    *not_null("raw_orders", PURCHASED_AT, ESTIMATED_DELIVERY_AT),
)

SOURCE_RULES = (
    *ORDER_RULES,
    *not_null("raw_order_items", *RAW_SCHEMAS["raw_order_items"].names),
    *primary_key("raw_customers", "customer_id"),
    *not_null(
        "raw_customers", "customer_zip_code_prefix", "customer_city", "customer_state"
    ),
    *primary_key("raw_sellers", "seller_id"),
    *not_null("raw_sellers", "seller_zip_code_prefix", "seller_city", "seller_state"),
    *primary_key("raw_products", "product_id"),
    *not_null("raw_payments", "order_id", "payment_sequential"),
    *accepted_values("raw_payments", "payment_type", PAYMENT_TYPES),
    *not_null("raw_payments", "payment_installments", "payment_value"),
    *not_null(
        "raw_reviews", "review_id", "order_id", "review_score", "review_creation_date"
    ),
    *not_null("raw_geolocation", *RAW_SCHEMAS["raw_geolocation"].names),
    *primary_key("raw_category_names", "product_category_name"),
    *not_null("raw_category_names", "product_category_name_english"),
)

SOURCE_RELATIONSHIPS = (
    Relationship("raw_orders", "customer_id", "raw_customers"),
    Relationship("raw_order_items", "order_id", "raw_orders"),
    Relationship("raw_order_items", "product_id", "raw_products"),
    Relationship("raw_order_items", "seller_id", "raw_sellers"),
    Relationship("raw_payments", "order_id", "raw_orders"),
    Relationship("raw_reviews", "order_id", "raw_orders"),
    Relationship("raw_products", "product_category_name", "raw_category_names"),
)
