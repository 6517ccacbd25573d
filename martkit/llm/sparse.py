"""Bloom filter join of a text table to a sparse table, to avoid shuffling unmatched texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join

# Maximum number of Bloom filter rows (two integers each), which bounds the broadcast size.
FILTER_WORDS = 2**20


def sparse_join(
    rows: DataFrame, sparse_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join.

    Rows ruled out by a Bloom filter on the join keys of `sparse_df`, which should be materialized,
    skip the shuffle. With tens of millions of keys the filter saturates and every row is shuffled,
    but the result is the same.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_hash.bitwiseAND(63).cast("int")
        )
        for bit_hash in (key_hash, F.shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = F.broadcast(
        sparse_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    may_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    # Without the hint, an inner join would broadcast `rows` if it were the smaller side on disk.
    right_df = sparse_df.hint("merge") if how == "inner" else sparse_df
    joined_df = join(
        rows.join(bloom_df, may_match, "left_semi"), right_df, on, how, nulls_match=True
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        rows.join(bloom_df, may_match, "left_anti"), allowMissingColumns=True
    )
