"""Tests that skew detection avoids shuffling individual keys when a table has no hot keys."""

from martkit.operators import joins


def test_unique_keys_are_counted_by_bucket(spark, monkeypatch):
    def group_by_spy(df, *columns):
        if columns:
            groupings.append(original_group_by(df, *columns))
        return original_group_by(df, *columns)

    right_df, groupings = spark.range(50_000), []
    original_group_by = type(right_df).groupBy
    monkeypatch.setattr(type(right_df), "groupBy", group_by_spy)
    assert joins.skew_safe_left_join(spark.range(10), right_df, "id").count() == 10
    assert 0 < sum(grouping.count().count() for grouping in groupings) < 5000
