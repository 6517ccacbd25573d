"""Customer analytics. A customer is a `customer_unique_id` and may have multiple accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.basics import integer_divide
from martkit.functions.classifiers import customer_segment
from martkit.functions.exact import from_cents, sum_money
from martkit.functions.times import calendar_days, day_of, month_of
from martkit.models.rollups import item_totals
from martkit.operators.joins import join
from martkit.operators.quantiles import order_statistics
from martkit.quality.sketches import DISTINCT_SKETCH_BITS
from martkit.sources.schemas import PURCHASED_AT
from martkit.sources.scratch import materialize

PERSON_KEY = "customer_unique_id"
SCORE_LEVELS, VIP_FROM = 5, 4


def purchases(orders: DataFrame, customers: DataFrame, *extra_cols: str) -> DataFrame:
    """Join staged orders that have a purchase timestamp to each customer on their account."""
    accounts = customers.where(F.col(PERSON_KEY).isNotNull()).select(
        "customer_id", PERSON_KEY, *extra_cols
    )
    dated_orders = orders.where(F.col(PURCHASED_AT).isNotNull()).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    return join(dated_orders, accounts.distinct(), "customer_id")


def compute_rfm_measures(order_fact: DataFrame) -> DataFrame:
    """Compute days since last purchase, distinct order count and total spend per customer."""
    customer_totals = materialize(
        order_fact.where(
            F.col(PERSON_KEY).isNotNull() & F.col(PURCHASED_AT).isNotNull()
        )
        .groupBy(PERSON_KEY)
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(sum_money("total_order_value"), F.lit(0.0)).alias("monetary"),
        )
    )
    recency = calendar_days(
        "last_purchase", customer_totals.agg(F.max("last_purchase")).scalar()
    )
    return customer_totals.select(
        PERSON_KEY, recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(rfm_measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers with a strictly worse value.

    Takes the output of `compute_rfm_measures`. To avoid a global ranking, the four quintile
    boundaries are computed and each score is one plus the number of boundaries exceeded.
    """
    metrics = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }
    unpivoted = rfm_measures.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    positions = {
        f"limit_{step}": lambda n, step=step: integer_divide(
            n * step - 1, F.lit(SCORE_LEVELS)
        )
        for step in range(1, SCORE_LEVELS)
    }
    boundary_map = F.map_from_entries(
        F.collect_list(F.struct("score", F.array(*positions)))
    )
    boundaries = order_statistics(unpivoted, ["score"], "merit", positions).agg(
        boundary_map
    )  # Three map entries
    scores = {
        name: sum(
            (metric > F.col("limits")[name][step]).cast("bigint")
            for step in range(len(positions))
        )
        + 1
        for name, metric in metrics.items()
    }
    scored = (
        rfm_measures.withColumn("limits", boundaries.scalar())
        .withColumns(scores)
        .drop("limits")
    )
    return scored.withColumn("is_vip", F.least(*scores) >= VIP_FROM)


def compute_lifetime_values(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute lifetime value and purchase cadence across accounts for each customer with orders."""
    accounts = customers.select("customer_id", PERSON_KEY).dropna().distinct()
    customer_orders = join(
        orders.select("order_id", "customer_id"), accounts, "customer_id"
    )
    order_totals = (
        orders.groupBy("order_id")
        .agg(F.min(PURCHASED_AT).alias("purchased"))
        .join(item_totals(items, "order_id"), "order_id", "left")
    )
    # Pre-aggregate by day so each customer's window partition has at most one row per day.
    daily_totals = (
        join(
            customer_orders.select(PERSON_KEY, "order_id").distinct(),
            order_totals,
            "order_id",
        )
        .groupBy(PERSON_KEY, day_of("purchased").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count("purchased").alias("timed_orders"),
            F.sum("cost_cents").alias("cents"),
            F.min("purchased").alias("first"),
            F.max("purchased").alias("last"),
        )
    )
    previous_day = F.lag("day").over(Window.partitionBy(PERSON_KEY).orderBy("day"))
    gap_days = F.coalesce(
        calendar_days(previous_day, "day"), F.when(F.col("timed_orders") > 1, 0)
    )
    lifetime_value = from_cents(F.coalesce(F.sum("cents"), F.lit(0)))
    return (
        daily_totals.withColumn("gap", gap_days)
        .groupBy(PERSON_KEY)
        .agg(
            F.sum("orders").alias("order_count"),
            lifetime_value.alias("lifetime_value"),
            (lifetime_value / F.sum("orders")).alias("value_per_order"),
            F.min("first").alias("first_purchase"),
            F.max("last").alias("last_purchase"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn("segment", customer_segment("lifetime_value"))
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    active_months = (
        purchases(orders, customers)
        .groupBy(PERSON_KEY)
        .agg(
            F.collect_set(month_of(PURCHASED_AT)).alias("months")
        )  # Bounded by the number of months
    )
    months_since = F.months_between("month", "cohort_month").cast("bigint")
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_people"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


def buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a fixed-size, mergeable HyperLogLog sketch of distinct buyers per month and state."""
    return (
        purchases(
            orders, customers.where("customer_state IS NOT NULL"), "customer_state"
        )
        .groupBy(month_of(PURCHASED_AT).alias("month"), "customer_state")
        .agg(
            F.hll_sketch_agg(F.xxhash64(PERSON_KEY), DISTINCT_SKETCH_BITS).alias(
                "buyers"
            )
        )
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by month, year and 'all', per state and overall."""
    month = F.col("month").cast("string")
    periods = F.array(
        month.substr(1, len("yyyy-MM")), month.substr(1, len("yyyy")), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .withColumn("customer_state", F.explode(F.array("customer_state", F.lit(None))))
        .groupBy("period", "customer_state")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    )
