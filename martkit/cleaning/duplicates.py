"""Deduplicate order reviews and resolve customer identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.components import connected_components, with_group_min_node
from martkit.operators.frames import union_all
from martkit.operators.joins import join
from martkit.sources.scratch import materialize

# Sort columns for deduplication, in priority order. The review with the highest values is kept.
REVIEW_PRECEDENCE = (
    "review_creation_date",
    "review_answer_timestamp",
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest staged review per order, counting discarded rows in `rows_dropped`."""
    latest_reviews = reviews.groupBy("order_id").agg(
        F.max(F.struct(*REVIEW_PRECEDENCE)).alias("winner"),
        (F.count("*") - 1).alias("rows_dropped"),
    )
    review_cols = [
        f"winner.{name}" for name in reviews.columns if name in REVIEW_PRECEDENCE
    ]
    return latest_reviews.select("order_id", *review_cols, "rows_dropped")


def _build_identity_edges(
    raw_customers: DataFrame, raw_orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Build graph edges between `customer_unique_id` values that share an account or a review.

    Accounts, reviewed orders and reviews are each represented, in that order, by their minimum
    `customer_unique_id`. This yields at most one edge per input row, regardless of group size.
    """
    account_holders = raw_customers.select(
        "customer_id", F.col("customer_unique_id").alias("person")
    )
    account_edges = materialize(
        with_group_min_node(account_holders.dropna(), "customer_id", "person")
    )
    review_orders = raw_reviews.select("review_id", "order_id").dropna().distinct()

    def get_representatives(edges: DataFrame, group_col: str) -> DataFrame:
        return edges.select(group_col, F.col("leader").alias("person")).distinct()

    orders_with_reviews = join(
        raw_orders, review_orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    buyers = join(
        orders_with_reviews,
        get_representatives(account_edges, "customer_id"),
        "customer_id",
    )
    order_edges = materialize(
        with_group_min_node(buyers.select("order_id", "person"), "order_id", "person")
    )
    reviewers = join(
        review_orders, get_representatives(order_edges, "order_id"), "order_id"
    )
    review_edges = with_group_min_node(reviewers, "review_id", "person")
    return union_all(
        edges.select("person", "leader")
        for edges in (account_edges, order_edges, review_edges)
    )


def resolve_identities(
    raw_customers: DataFrame, raw_orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Map each `customer_unique_id` to its `identity_id` (lowest linked id) and `group_size`."""
    components = connected_components(
        _build_identity_edges(raw_customers, raw_orders, raw_reviews)
    )
    components = components.toDF("customer_unique_id", "identity_id")
    group_sizes = components.groupBy("identity_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    identities = (
        raw_customers.select("customer_unique_id")
        .dropna()
        .distinct()
        .join(components, "customer_unique_id", "left")
        .withColumn("identity_id", F.coalesce("identity_id", "customer_unique_id"))
    )
    return join(identities, group_sizes, "identity_id", "left").select(
        *components.columns, F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
