"""Tests that build comparison shuffles full rows only for changed keys. All rows are synthetic."""

from pyspark.sql import functions as F

from martkit.operators.frames import literal_rows
from martkit.plans import comparison
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse
from tests.support import collect_sorted_rows


def test_unchanged_rows_are_counted_but_not_materialized(spark, monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    schema = "id string, a string, b string"
    monkeypatch.setattr(comparison, "materialize", materialize_spy)
    unchanged_df = spark.range(1000).select(
        F.col("id").cast("string"), F.lit("a"), F.lit("b")
    )
    old_df = literal_rows(
        spark, [(None, "x", None), ("cut", "x:y", "z")], schema
    ).union(unchanged_df)
    new_df = literal_rows(
        spark, [(None, None, "x"), ("cut", "x", "y:z")], schema
    ).union(unchanged_df)
    result = comparison.compare_builds({"t": old_df}, {"t": new_df}, Warehouse(spark))
    assert collect_sorted_rows(result) == [
        ("t", column, 0, 0, 1002, 2, "cut") for column in "ab"
    ]
    assert sum(df.count() for df in materialized_dfs) == 3
