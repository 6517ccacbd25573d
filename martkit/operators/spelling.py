"""Find each name's most frequent match within edit distance 1, without pairwise comparison.

A pattern is a name with one wildcard that matches zero or one character. Two names are at most
one insertion, deletion or substitution apart if and only if they share a pattern. It is therefore
enough to find the top-ranked name per pattern, then the best match across each name's patterns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import join
from martkit.operators.ordering import rank_all


def most_frequent_within_one_edit(
    df: DataFrame, scope_col: str, name_col: str, weight_col: str, payload_col: str
) -> DataFrame:
    """For each name, return `payload_col` from its highest-weighted match within edit distance 1.

    Rows must be unique on (`scope_col`, `name_col`). Matches are limited to the same scope and
    include the name itself. Ties go to the name that sorts first.
    """
    ranked_df = rank_all(df, [F.desc(weight_col), name_col, scope_col], "_rank")
    text = F.col(name_col)
    wildcard_pos = F.col("_hole")
    wildcard_len = F.col("_skip")
    remaining_text = F.concat(
        F.left(text, wildcard_pos), F.substr(text, wildcard_pos + wildcard_len + 1)
    )
    # Shuffle patterns as hashes and names as ranks to keep shuffle size linear in the text length.
    patterns_df = (
        ranked_df.withColumn("_length", F.length(text))
        .withColumn("_skip", F.explode(F.lit([0, 1])))
        .withColumn("_hole", F.explode(F.sequence(F.lit(0), "_length")))
        .where(wildcard_pos + wildcard_len <= F.col("_length"))
        .select(
            "_rank", scope_col, "_hole", F.unhex(F.md5(remaining_text)).alias("_digest")
        )
    )
    # Windows stay small: a pattern matches at most one name per character of the alphabet.
    pattern_window = Window.partitionBy("_digest", "_hole", scope_col)
    targets_df = (
        patterns_df.withColumn("_target", F.min("_rank").over(pattern_window))
        .groupBy("_rank")
        .agg(F.min("_target").alias("_target"))
    )
    payloads_df = ranked_df.select(F.col("_rank").alias("_target"), payload_col)
    matched_df = ranked_df.select("_rank", scope_col, name_col).join(
        targets_df, "_rank"
    )
    return join(matched_df, payloads_df, "_target").select(
        scope_col, name_col, payload_col
    )
