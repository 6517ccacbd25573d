"""Rank sellers by anomalies in price, freight, cancellation rate and rating.

Each measure is converted to a z-score adjusted for sampling variance and between-seller variance
(overdispersion), which limit false positives for small and large sellers respectively. This
follows Spiegelhalter, "Handling over-dispersion of performance indicators" (Quality and Safety
in Health Care, 2005).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import finite_or_null
from martkit.functions.commerce import has_failed, is_valid_score
from martkit.insights.sales import CATEGORY
from martkit.models.rollups import order_review_totals
from martkit.operators.joins import join
from martkit.operators.ordering import rank_all
from martkit.sources.scratch import materialize

# Maps each measure to its (too low, too high) reason codes.
ANOMALY_REASONS = {
    "price": ("low_prices", "high_prices"),
    "freight": ("low_freight", "high_freight"),
    "cancellation": ("few_cancellations", "many_cancellations"),
    "rating": ("low_ratings", "high_ratings"),
}
# Square root of the chi-squared critical value (4 degrees of freedom, 0.1% false positive rate).
ANOMALY_THRESHOLD = 4.3


def score_seller_anomalies(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank sellers with sales by descending anomaly score, with z-scores and the main reason."""
    observations = _listing_observations(items, products).unionByName(
        _order_observations(items, orders, reviews)
    )
    seller_stats = materialize(
        observations.groupBy("seller_id", "measure").agg(
            F.count("*").alias("rows"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.avg(F.col("value") ** 2).alias("mean_square"),
        )
    )

    def pivot_measure(measure: str, column: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("measure") == measure, F.col(column))), F.lit(0)
        )

    sellers = (
        _with_z_scores(seller_stats)
        .groupBy("seller_id")
        .agg(
            pivot_measure("rating", "rows").alias("total_orders"),
            *[pivot_measure(m, "z").alias(f"{m}_z") for m in ANOMALY_REASONS],
        )
    )
    z_scores = {measure: F.col(f"{measure}_z") for measure in ANOMALY_REASONS}
    reasons = [
        F.struct(
            F.abs(z_scores[m]).alias("size"),
            F.when(z_scores[m] < 0, low).when(z_scores[m] > 0, high).alias("reason"),
        )
        for m, (low, high) in ANOMALY_REASONS.items()
    ]
    score = F.round(F.sqrt(sum(z**2 for z in z_scores.values())), 6)
    scored = sellers.withColumns(
        {
            "anomaly_score": score,
            "main_reason": F.greatest(*reasons)["reason"],
            "is_unusual": score > ANOMALY_THRESHOLD,
        }
    )
    return rank_all(scored, [F.desc("anomaly_score"), "seller_id"]).select(
        "rank", *scored.columns
    )


def _listing_observations(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute log price and log freight residuals per seller and product.

    Residuals come from a per-category regression on log product weight.
    """
    catalog = products.groupBy("product_id").agg(
        F.min(F.lower(CATEGORY)).alias(CATEGORY),
        F.avg(F.log("product_weight_g")).alias("heft"),
    )
    # The log of a non-positive amount is null, which excludes free shipping and data entry errors.
    log_amounts = items.groupBy("seller_id", "product_id").agg(
        F.avg(F.log(finite_or_null("price"))).alias("price"),
        F.avg(F.log(finite_or_null("freight_value"))).alias("freight"),
    )
    listings = materialize(join(log_amounts, catalog, "product_id", "left"))
    regression_aggs, residuals = [], {}
    for name in ("price", "freight"):
        # Regularise the slope to avoid overfitting categories with only two or three products.
        n = F.regr_count(name, "heft")
        slope = F.covar_pop(name, "heft") * n / (F.var_pop("heft") * n + 1)
        regression_aggs += [
            F.avg(name).alias(f"usual_{name}"),
            slope.alias(f"{name}_slope"),
        ]
        weight_effect = F.col(f"{name}_slope") * (F.col("heft") - F.col("usual_heft"))
        residuals[name] = (
            F.col(name) - F.col(f"usual_{name}") - F.coalesce(weight_effect, F.lit(0))
        )
    baselines = listings.groupBy(CATEGORY).agg(
        F.avg("heft").alias("usual_heft"), *regression_aggs
    )
    listing_residuals = join(
        listings, baselines, CATEGORY, nulls_match=True
    ).withColumns(residuals)
    return listing_residuals.unpivot("seller_id", list(residuals), "measure", "value")


def _order_observations(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the cancellation flag and mean rating per seller and order, in long format."""
    cancellation_flag = F.max(has_failed("order_status").cast("double")).alias(
        "cancellation"
    )
    ratings = order_review_totals(reviews.where(is_valid_score("review_score")))
    outcomes = (
        orders.groupBy("order_id")
        .agg(cancellation_flag)
        .join(ratings, "order_id", "full")
    )
    seller_orders = join(
        items.select("seller_id", "order_id").distinct(), outcomes, "order_id", "left"
    )
    observations = seller_orders.withColumnRenamed("avg_rating", "rating")
    return observations.unpivot(
        "seller_id", ["cancellation", "rating"], "measure", "value"
    )


def _with_z_scores(seller_stats: DataFrame) -> DataFrame:
    """Add overdispersion-adjusted z-scores. Both broadcast tables have one row per measure."""
    n = F.col("n")
    mean = F.col("mean")
    baseline = F.col("normal")
    global_mean = F.try_divide(F.sum(n * mean), F.sum(n))
    global_mean_square = F.try_divide(F.sum(n * F.col("mean_square")), F.sum(n))
    global_stats = seller_stats.groupBy("measure").agg(
        global_mean.alias("normal"),
        (global_mean_square - global_mean**2).alias("variance"),
    )

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0))

    # Cancellations are too rare for a normal approximation, so use the binomial deviance.
    binomial = 2 * (
        deviance_term(mean, baseline) + deviance_term(1 - mean, 1 - baseline)
    )
    gaussian = F.when(
        F.col("variance") > 1e-12, (mean - baseline) ** 2 / F.col("variance")
    )
    deviance = F.when(F.col("measure") == "cancellation", binomial).otherwise(gaussian)
    raw_scores = seller_stats.join(F.broadcast(global_stats), "measure").withColumn(
        "z", F.signum(mean - baseline) * F.sqrt(n * F.abs(deviance))
    )
    excess_variance = F.try_divide(F.sum(F.col("z") ** 2) - F.count("z"), F.sum(n))
    overdispersion = raw_scores.groupBy("measure").agg(
        F.greatest(excess_variance, F.lit(0)).alias("spread")
    )
    return raw_scores.join(F.broadcast(overdispersion), "measure").withColumn(
        "z", F.col("z") / F.sqrt(1 + n * F.col("spread"))
    )
