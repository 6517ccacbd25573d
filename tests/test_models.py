"""The models on a case worked out by hand, and the warehouse build."""

from pathlib import Path

import pytest
from martkit.models.catalog import MODELS, Models, get_model_table
from martkit.plans.build import BuildError
from martkit.plans.jobs import build_warehouse
from martkit.sources.exports import Export
from martkit.sources.tables import Warehouse
from tests.support import (
    get_executed_plan,
    collect_by_key,
    collect_sorted_rows,
    source,
    write_source_tables,
)


@pytest.fixture
def shop(tmp_path) -> str:
    """Write an export where customer c1 has orders o1 (two items, two reviews) and o2 (one item)."""
    base_order = {
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-01-01 23:00:00",
        "order_estimated_delivery_date": "2024-01-10 00:00:00",
    }
    delivery_times = {"o1": "2024-01-08 09:00:00", "o2": "2024-01-10 15:00:00"}
    return write_source_tables(
        tmp_path / "export",
        raw_customers=[
            {"customer_id": "c1", "customer_state": "sp"},
            {"customer_id": "c2"},
        ],
        raw_sellers=[{"seller_id": "s1"}],
        raw_products=[{"product_id": "p1"}],
        raw_orders=[
            {
                **base_order,
                "order_id": order_id,
                "order_delivered_customer_date": delivered_at,
            }
            for order_id, delivered_at in delivery_times.items()
        ],
        raw_order_items=[
            {
                "order_id": order_id,
                "product_id": "p1",
                "seller_id": "s1",
                "price": price,
            }
            for order_id, price in (("o1", 10), ("o1", 20), ("o2", 60))
        ],
        raw_payments=[
            {
                "order_id": "o1",
                "payment_type": payment_type,
                "payment_installments": 1,
                "payment_value": value,
            }
            for payment_type, value in (("VOUCHER", 5), ("voucher", 7), ("boleto", 0))
        ],
        raw_reviews=[
            {"review_id": f"r{n}", "order_id": "o1", "review_score": n} for n in (5, 2)
        ],
    )


def has(row, **expected) -> bool:
    assert {name: row[name] for name in expected} == expected
    return True


def test_fct_orders_metrics(spark, shop):
    orders = collect_by_key(Models.over(spark, shop)["fct_orders"], "order_id")
    assert has(
        orders["o1"], item_count=2, total_order_value=30, avg_rating=3.5, days_late=-2
    )
    assert has(
        orders["o1"], payment_amount=12, payment_method_count=1, max_installments=None
    )
    assert has(
        orders["o1"], customer_state="SP", customer_region="Unknown", days_to_delivery=7
    )
    assert has(orders["o2"], days_late=0, delivered_on_time=False, review_count=None)
    assert [orders[order_id].rating_category for order_id in ("o1", "o2")] == [
        "Good",
        "No Rating",
    ]


def test_item_review_join_fans_out_in_dimensions(spark, shop):
    models = Models.over(spark, shop)
    customers = collect_by_key(models["dim_customers"], "customer_id")
    assert has(
        customers["c1"], total_lifetime_value=90, avg_order_value=30, total_reviews=2
    )
    assert has(customers["c1"], on_time_pct=50, completed_orders=2)
    assert has(
        customers["c2"],
        total_orders=None,
        total_reviews=None,
        customer_segment="Low Value",
    )
    assert has(
        models["dim_products"].first(),
        total_orders=2,
        total_reviews=4,
        negative_reviews=2,
    )
    seller = models["dim_sellers"].first()
    assert has(
        seller,
        total_items_sold=3,
        total_items_reviewed=5,
        on_time_pct=80,
        avg_days_late=-1.6,
    )


def test_literal_status_predicates_do_not_match_lowercase_values(spark, shop):
    models = Models(Export(spark, shop), literal_status=True)
    assert has(
        collect_by_key(models["dim_customers"], "customer_id")["c1"],
        on_time_pct=0,
        completed_orders=0,
    )
    assert has(models["dim_sellers"].first(), delivery_performance="Needs Improvement")


def test_extreme_values_do_not_overflow(spark, shop):
    large_value = 2**62
    models = Models.over(spark, shop).with_sources(
        raw_reviews=source(
            spark, "raw_reviews", [{"order_id": "o1", "review_score": large_value}] * 3
        ),
        raw_products=source(
            spark,
            "raw_products",
            [{"product_id": "p1", "product_photos_qty": large_value}],
        ),
    )
    assert has(
        models["dim_sellers"].first(),
        avg_seller_rating=large_value,
        avg_photos_per_product=large_value,
    )


def test_staging_pushes_down_filters_and_prunes_columns(spark, shop):
    plan = get_executed_plan(
        Models.over(spark, shop)["stg_reviews"].select("sentiment")
    )
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(review_score)]" in plan
    assert "Exchange" not in plan and "review_comment" not in plan


def test_selective_build_adds_only_missing_upstream_models(spark, shop, tmp_path):
    def build_selected(selection) -> set[str]:
        return set(
            collect_by_key(
                build_warehouse(spark, shop, tmp_path / "out", selection), "table_name"
            )
        )

    upstream_models = {"stg_orders", "stg_customers", "stg_payments"}
    assert build_selected("int_orders_enhanced") == {
        "int_orders_enhanced",
        *upstream_models,
    }
    assert build_selected(["int_orders_enhanced"]) == {"int_orders_enhanced"}
    with pytest.raises(ValueError, match="neither a model nor a layer"):
        build_selected("dim_typo")


def test_model_failure_preserves_table_and_skips_downstream_models(
    spark, shop, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")

    def snapshot_tables() -> dict:
        return {
            name: collect_sorted_rows(get_model_table(warehouse, name).read())
            for name in MODELS
        }

    build_warehouse(spark, shop, tmp_path / "out")
    before = snapshot_tables()
    fact_row, staging_row = (
        get_model_table(warehouse, n).read().first()
        for n in ("fct_orders", "stg_orders")
    )
    assert staging_row.loaded_at == fact_row.loaded_at < fact_row.updated_at

    Path(shop, "raw_payments.parquet").write_text("made-up damage, not Parquet")
    with pytest.raises(BuildError) as exc_info:
        build_warehouse(spark, shop, tmp_path / "out")
    downstream_models = {
        "int_orders_enhanced",
        "fct_orders",
        "dim_customers",
        "dim_sellers",
    }
    statuses = {
        name: outcome["status"] for name, outcome in exc_info.value.outcomes.items()
    }
    assert statuses["stg_payments"] == "failed"
    assert {
        name for name, status in statuses.items() if status == "skipped"
    } == downstream_models
    unchanged_tables = {
        name for name, rows in snapshot_tables().items() if rows == before[name]
    }
    assert unchanged_tables == {"stg_payments", *downstream_models}
