"""Tests that a batch of changes is applied without broadcast joins."""

from martkit.incremental.jobs import incremental_fct_orders
from martkit.operators.sizes import broadcast_limit
from martkit.sources.tables import StoredTable
from tests.support import assert_tables_equal, run_reference_sql, get_executed_plan


def test_fct_orders_refresh_uses_no_broadcast_joins(spark, awkward_dir, monkeypatch):
    def upsert_spy(table, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        original_upsert(table, df, *args, **kwargs)

    plans, original_upsert = [], StoredTable.upsert
    monkeypatch.setattr(StoredTable, "upsert", upsert_spy)
    fact_df = incremental_fct_orders(spark, awkward_dir, batches=1)
    assert_tables_equal(
        fact_df, run_reference_sql(awkward_dir, "incremental_fct_orders")
    )
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert broadcast_limit(spark) > 0
