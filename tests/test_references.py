"""Verify that referential integrity checks join only to orphaned keys. All data is synthetic."""

from martkit.operators.frames import literal_rows
from martkit.operators.joins import join
from martkit.plans import release
from tests.support import collect_by_key


def test_key_validation_joins_only_to_orphaned_keys(spark, monkeypatch):
    def join_spy(left_df, right_df, join_key, how):
        joined_keys.extend(row[join_key] for row in right_df.collect())
        return join(left_df, right_df, join_key, how)

    joined_keys = []
    monkeypatch.setattr(release, "join", join_spy)
    models = {
        parent: spark.range(50).toDF(column)
        for column, parent in release.PARENT_TABLES.items()
    }
    models["fct_orders"] = literal_rows(
        spark, zip([1, 2, 99, 99, None]), "order_id bigint"
    )
    violations = collect_by_key(release.validate_model_keys(models), "table_name")
    assert violations["fct_orders"][1:] == (5, 1, 2, 2, 3, False)
    assert joined_keys == [99]
