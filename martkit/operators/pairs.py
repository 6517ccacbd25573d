"""Exact co-occurrence counts for frequent item pairs, even with heavily skewed group sizes.

Three optimizations limit the work. Infrequent items are dropped first. Each item's largest groups
are excluded from candidate generation and only checked afterwards, so a single huge group generates
no pairs; this is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning" (ICDE 2006). The remaining items are paired in tiles of about `TILE_SIDE`
items per side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join
from martkit.operators.ordering import top_per_group
from martkit.sources.scratch import materialize

TILE_SIDE = 128


def frequent_pairs(
    memberships_df: DataFrame, min_support: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the item pairs that occur together in at least `min_support` groups.

    Expects distinct (`group`, `item`) rows. Returns items `a` < `b` and their `shared` group count.
    """
    frequent_items_df = (
        memberships_df.groupBy("item").count().where(F.col("count") >= min_support)
    )
    candidates_df = join(memberships_df, frequent_items_df, "item", "left_semi")
    group_sizes_df = memberships_df.groupBy("group").agg(F.count("*").alias("size"))
    large_groups_df = group_sizes_df.where(F.col("size") > tile_side)
    if large_groups_df.isEmpty():
        counts_df = _count_in_tiles(candidates_df.withColumn("blocks", F.lit(1)))
    else:
        with_sizes_df = materialize(
            join(candidates_df, large_groups_df, "group", "left")
        )
        counts_df = _count_with_prefix_filter(with_sizes_df, min_support, tile_side)
    return counts_df.where(F.col("shared") >= min_support)


def _count_in_tiles(memberships_df: DataFrame) -> DataFrame:
    """Count pairs by hashing each group's items into `blocks` buckets.

    Each tile is the cross product of one block with another block or with itself.
    """
    item_block = F.pmod(F.hash("item"), "blocks")
    low_block = F.least(item_block, "other")
    high_block = F.greatest(item_block, "other")
    tiles_df = (
        memberships_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .select(
            "group",
            "item",
            item_block.alias("own"),
            low_block.alias("low"),
            high_block.alias("high"),
        )
        .groupBy("group", "low", "high")
        .agg(
            F.collect_list(F.when(F.col("own") == F.col("low"), F.col("item"))).alias(
                "rows"
            ),
            F.collect_list(F.when(F.col("own") > F.col("low"), F.col("item"))).alias(
                "columns"
            ),
        )
    )
    is_diagonal = F.col("low") == F.col("high")
    return (
        tiles_df.withColumn("x", F.explode("rows"))
        .withColumn(
            "y",
            F.explode(F.when(is_diagonal, F.col("rows")).otherwise(F.col("columns"))),
        )
        .where(~is_diagonal | (F.col("x") < F.col("y")))
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def _count_with_prefix_filter(
    memberships_df: DataFrame, min_support: int, tile_side: int
) -> DataFrame:
    """Count pairs, deferring up to `min_support - 1` of each item's large groups, largest first.

    Deferred groups are added to the candidate pairs' counts afterwards. No frequent pair is
    missed, because neither item defers the smallest group that the two share.
    """
    large_groups_df = memberships_df.where("size IS NOT NULL")
    largest_first = [F.desc("size"), "group"]
    deferred_df = materialize(
        top_per_group(large_groups_df, ["item"], largest_first, min_support - 1)
    )
    prefix_df = join(large_groups_df, deferred_df, ["group", "item"], "left_anti")
    block_counts_df = prefix_df.groupBy("group").agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    small_groups_df = memberships_df.where("size IS NULL").withColumn(
        "blocks", F.lit(1)
    )
    pairs_df = materialize(
        _count_in_tiles(
            small_groups_df.unionByName(join(prefix_df, block_counts_df, "group"))
        )
    )

    directed_pairs_df = pairs_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("item", "partner")
    )
    lookups_df = join(directed_pairs_df, deferred_df.select("item", "group"), "item")
    partners_df = large_groups_df.select("group", F.col("item").alias("partner"))
    deferred_matches_df = (
        join(lookups_df, partners_df, ["group", "partner"], "left_semi")
        .select(F.least("item", "partner"), F.greatest("item", "partner"), "group")
        .distinct()
        .toDF("a", "b", "group")
        .select("a", "b", F.lit(1).alias("shared"))
    )
    return (
        pairs_df.unionByName(deferred_matches_df)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
