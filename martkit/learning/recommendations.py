"""Recommend products based on each customer's category affinity and each product's popularity.

A customer's next purchase is modelled in two steps: choose a category, using their own history
blended with the global history, then choose a product in it, weighted by buyer count. Most
customers have too few purchases for matrix factorization, but enough to show category preferences.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.insights.customers import PERSON_KEY
from martkit.operators.joins import join
from martkit.operators.ordering import running_totals, top_per_group
from martkit.sources.scratch import materialize

# The global prior has the same weight as this many of a customer's own purchased products.
GLOBAL_POPULARITY_WEIGHT = 4
PAGE = 1_000


def recommend(history: DataFrame, categories: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` unpurchased products for each customer in `history`.

    `history` holds (`PERSON_KEY`, `product_id`) pairs. Products are ranked by popularity within
    each category and globally; `shelf` identifies the ranking. If a customer has bought n products
    in a ranking, only its first `count` + n are needed as candidates. The result is therefore
    identical to scoring every product, using a linear number of candidates.
    """
    pairs = history.select(PERSON_KEY, "product_id").dropna().distinct()
    purchases = materialize(join(pairs, categories, "product_id", "left"))
    ranking_keys = F.array_distinct(
        F.array(F.lower("product_category_name"), F.lit(None))
    )
    exploded = purchases.withColumn("shelf", F.explode(ranking_keys))

    popularity = exploded.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("slot")
    )
    ranked_products = running_totals(
        popularity, ["shelf"], [F.desc("buyers"), "product_id"], ["slot", "buyers"]
    )

    # Generate positions in pages to spread a long purchase history across tasks and avoid skew.
    last = F.col("owned") + (count - 1)
    page = F.col("page")
    candidate_positions = (
        exploded.groupBy(PERSON_KEY, "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), last, F.lit(PAGE))))
        .repartition(PERSON_KEY, "shelf", "page")
        .withColumn(
            "slot_before", F.explode(F.sequence(page, F.least(page + (PAGE - 1), last)))
        )
    )
    affinity = F.when(
        F.col("shelf").isNotNull(), F.col("owned") / F.col("buyers_total")
    ).otherwise(0)
    score = F.col("buyers") * (
        affinity + GLOBAL_POPULARITY_WEIGHT / max(purchases.count(), 1)
    )
    candidates = join(
        candidate_positions, ranked_products, ["shelf", "slot_before"], nulls_match=True
    )
    unpurchased = (
        candidates.select(PERSON_KEY, "product_id", score.alias("score"))
        .unionByName(
            purchases.select(PERSON_KEY, "product_id"), allowMissingColumns=True
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .where("is_new")
    )
    top_products = top_per_group(
        unpurchased, [PERSON_KEY], [F.desc("score"), "product_id"], count
    )
    return top_products.select(PERSON_KEY, "rank", "product_id")
