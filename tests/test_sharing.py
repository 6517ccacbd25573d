"""Tests for co-partitioning inputs so that the marts in a build share one shuffle."""

from pyspark.sql import functions as F

from martkit.inputs import Sources
from martkit.models.catalog import MARTS, get_model_table
from martkit.operators import joins
from martkit.plans.build import build_models
from martkit.plans.sharing import shared_inputs
from martkit.sources.tables import Warehouse
from tests.support import assert_tables_equal, get_executed_plan


def test_fct_orders_needs_no_extra_shuffle_with_shared_inputs(spark, awkward_dir):
    warehouse = Warehouse(spark)
    model = MARTS["fct_orders"]
    build_models(Sources(spark, awkward_dir), warehouse, ["silver"])
    expected_df = model.build(
        [get_model_table(warehouse, name).read() for name in model.inputs]
    )
    with shared_inputs(warehouse, MARTS) as shared_dfs:
        actual_df = model.build([shared_dfs[name] for name in model.inputs])
        assert (
            "ENSURE_REQUIREMENTS"
            not in get_executed_plan(actual_df).split("\n+- == Initial Plan")[0]
        )
        assert_tables_equal(actual_df, expected_df)
    assert not any(df.storageLevel.useMemory for df in shared_dfs.values())


def test_copartition_is_skipped_for_skewed_key(spark):
    skewed_df = spark.range(joins.ROWS_PER_TASK + 1).select(
        F.lit(0).cast("bigint").alias("id")
    )
    tables = {"hot": skewed_df, "even": spark.range(10)}
    assert joins.copartition(tables, "id") == tables
