"""Test that the prefiltered join matches a regular join regardless of filter saturation."""

import pytest
from pyspark.sql import functions as F

from martkit.llm import sparse
from martkit.operators.joins import join
from tests.support import assert_tables_equal, get_executed_plan


@pytest.mark.parametrize("words", [1, sparse.FILTER_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sparse, "FILTER_WORDS", words)
    left_df = spark.range(400).select(
        F.nullif(F.col("id") % 300, F.lit(7)).alias("key"), "id"
    )
    right_df = left_df.where("id % 7 = 0").toDF("key", "note")
    expected = join(left_df, right_df, "key", how, nulls_match=True)
    assert_tables_equal(sparse.sparse_join(left_df, right_df, ["key"], how), expected)


def test_text_side_is_not_broadcast_despite_small_size_estimate(spark):
    left_df = spark.range(10).withColumn("text", F.lit("copy"))
    right_df = spark.range(1000)
    assert "BuildLeft" not in get_executed_plan(
        sparse.sparse_join(left_df, right_df, ["id"], "inner")
    )
