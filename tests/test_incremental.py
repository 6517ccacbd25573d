"""Tests that incremental tables match a full rebuild regardless of batching, failures or reruns."""

import pytest

from martkit.incremental import jobs
from martkit.sources.tables import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    inject_commit_failure,
    write_source_tables,
)


@pytest.fixture
def before_changes(tmp_path) -> str:
    return write_source_tables(
        tmp_path / "before", **generate_edge_case_tables(seed=1) | {"order_changes": []}
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_order_changes", "orders"),
        ("order_status_history", "order_status_history"),
    ],
)
def test_resumes_with_different_batch_count_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    job = getattr(jobs, name)
    expected = run_reference_sql(awkward_dir, name)
    inject_commit_failure(monkeypatch, table, 3)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        job(spark, awkward_dir, tmp_path, batches=4)
    assert Warehouse(spark, tmp_path).table("current", table).properties()["applied"]
    assert_tables_equal(job(spark, awkward_dir, tmp_path, batches=2), expected)
    assert_tables_equal(job(spark, awkward_dir, tmp_path), expected)


@pytest.mark.parametrize(
    "name",
    [
        "merge_order_changes",
        "order_status_history",
        "incremental_fct_orders",
        "upsert_dim_sellers",
    ],
)
def test_backfills_and_late_arriving_changes_match_full_rebuild(
    spark, awkward_dir, tmp_path, name
):
    tables = generate_edge_case_tables(seed=1)
    load_dates = sorted({change["load_date"] for change in tables["order_changes"]})
    initial_changes = [
        change
        for change in tables["order_changes"]
        if change["load_date"]
        in (load_dates[::2] if change["change_id"] % 3 else load_dates[-1:])
    ]
    job = getattr(jobs, name)
    options = {} if name == "upsert_dim_sellers" else {"batches": 1}
    partial_dir = write_source_tables(
        tmp_path / "gaps", **tables | {"order_changes": initial_changes}
    )
    job(spark, partial_dir, tmp_path, **options)
    assert_tables_equal(
        job(spark, awkward_dir, tmp_path, **options),
        run_reference_sql(awkward_dir, name),
    )


def get_update_times(table, key: str) -> dict:
    return dict(table.read().select(key, "updated_at").collect())


def test_only_changed_orders_are_rewritten(
    spark, awkward_dir, before_changes, tmp_path, monkeypatch
):
    fact_table = Warehouse(spark, tmp_path).table("gold", "fct_orders")
    jobs.incremental_fct_orders(spark, before_changes, tmp_path)
    before = get_update_times(fact_table, "order_id")

    inject_commit_failure(monkeypatch, "fct_orders", 1, after=True)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        jobs.incremental_fct_orders(spark, awkward_dir, tmp_path, batches=2)
    result = jobs.incremental_fct_orders(spark, awkward_dir, tmp_path, batches=1)

    assert_tables_equal(
        result, run_reference_sql(awkward_dir, "incremental_fct_orders")
    )
    rewritten_ids = {
        key
        for key, ts in get_update_times(fact_table, "order_id").items()
        if ts != before.get(key)
    }
    assert rewritten_ids == set(
        run_reference_sql(awkward_dir, "latest_changes")["order_id"].to_pylist()
    )


def test_only_sellers_with_changed_metrics_are_rewritten(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["raw_sellers"].append({"seller_id": "idle"})
    initial_dir = write_source_tables(
        tmp_path / "start", **tables | {"order_changes": []}
    )
    changed_dir = write_source_tables(tmp_path / "changed", **tables)
    dim_table = Warehouse(spark, tmp_path).table("gold", "dim_sellers")

    jobs.upsert_dim_sellers(spark, initial_dir, tmp_path)
    before = get_update_times(dim_table, "seller_id")
    result = jobs.upsert_dim_sellers(spark, changed_dir, tmp_path)
    after = get_update_times(dim_table, "seller_id")
    updated_ids = {row.seller_id for row in result.where("was_updated").collect()}
    assert updated_ids and "idle" not in updated_ids
    assert {
        seller for seller in after if after[seller] != before[seller]
    } == updated_ids

    assert_tables_equal(jobs.upsert_dim_sellers(spark, changed_dir, tmp_path), result)
    assert get_update_times(dim_table, "seller_id") == after
